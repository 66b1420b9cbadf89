"""Word shingling, tensored MinHash sketches, and exact Jaccard similarity checks."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spendstar.llm.arrays import (
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    random_uint64,
    mix64,
    concat_ranges,
)
from spendstar.llm.texts import CHUNK_BYTES, TokenizedTexts, slice_by_size

PARITY_WORDS = 16
_MAX_HALF_KEYS = 40


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    duplicate_indices = np.flatnonzero(values[1:] == values[:-1])
    return np.delete(values, duplicate_indices) if len(duplicate_indices) else values


def _choose_lsh_params(similarity: float, miss_rate: float) -> tuple[int, int]:
    """Return (half keys, minhashes per key) so that at least two keys collide with probability >= 1 - ``miss_rate``."""
    for n_minhashes in (3, 2, 1):
        p_match = similarity**n_minhashes
        for n_half_keys in range(2, _MAX_HALF_KEYS + 1):
            if (1 - p_match) ** n_half_keys + n_half_keys * p_match * (1 - p_match) ** (
                n_half_keys - 1
            ) <= miss_rate:
                return n_half_keys, n_minhashes
    raise ValueError("The similarity is too low for this miss rate.")


class ShingleMatcher:
    """Convert texts to sets of 64-bit shingle hashes and match them against a Jaccard similarity threshold.

    Each half key is a hash of a few minhashes, and each pair of half keys forms the key of one LSH table.
    ``halves`` half keys therefore give ``halves * (halves - 1) / 2`` tables, so the number of minhashes
    grows only with the square root of the number of tables (Andoni and Indyk, 2006).
    """

    def __init__(
        self, similarity: float = 0.8, width: int = 5, miss_rate: float = 1e-6
    ):
        if not 0 < similarity <= 1 or width < 1:
            raise ValueError(
                "The similarity lies above 0 and up to 1, and a shingle has at least one word."
            )
        self.numerator, self.denominator = (
            Fraction(similarity).limit_denominator(10_000).as_integer_ratio()
        )
        self.halves, self.minhashes = _choose_lsh_params(similarity, miss_rate)
        self.width = width

    def links(self, overlap, size_a, size_b):
        """Check whether two sets sharing ``overlap`` shingles meet the Jaccard threshold. Accepts numbers or columns."""
        return (
            overlap * self.denominator >= (size_a + size_b - overlap) * self.numerator
        )

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's sorted, distinct shingle hashes. A non-empty text under ``width`` words is one shingle."""
        tokens = TokenizedTexts(texts)
        starts = tokens.offsets[:-1] + self.width * np.arange(len(texts))
        padded = np.zeros(len(tokens.starts) + self.width * len(texts), np.uint64)
        padded[concat_ranges(starts, tokens.counts)] = tokens.hashes()
        n_windows = len(padded) - self.width + 1
        hashes = mix64(
            sum(
                padded[i : i + n_windows] * factor
                for i, factor in enumerate(random_uint64(self.width, 1) | 1)
            )
        )
        ends = starts + np.maximum(tokens.counts - self.width + 1, tokens.counts > 0)
        return [
            _distinct(hashes[start:end])
            for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
        ]

    def lists(self, texts: pa.Array) -> pa.Array:
        """Return the result of ``sets`` as an Arrow list array."""
        shingle_sets = self.sets(texts)
        return to_list_array(
            np.concatenate(shingle_sets).view(np.int64),
            lengths_to_offsets([len(s) for s in shingle_sets]),
        )

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Return each text's shingle count ``n``, LSH half keys ``halves``, and per-bin ``parity`` bitmap.

        The Hamming distance between two bitmaps is a lower bound on the sets' symmetric difference (Sandes et al., 2020).
        """
        shingle_sets = self.sets(texts)
        sizes = np.array([len(s) for s in shingle_sets])
        shingles = np.concatenate(shingle_sets)
        offsets = lengths_to_offsets(sizes)
        row_offsets = np.arange(len(shingle_sets) + 1)
        low_bits = np.append(shingles.astype(np.uint32), np.uint32(0))
        half_keys = np.zeros((self.halves, len(shingle_sets)), np.uint64)
        for i, factor in enumerate(random_uint64(self.halves * self.minhashes, 2) | 1):
            minhashes = np.minimum.reduceat(
                low_bits * factor.astype(np.uint32), offsets
            )[:-1]
            half_keys[i % self.halves] += minhashes * factor
        n_bins = 64 * PARITY_WORDS
        parity = np.zeros(len(shingle_sets) * n_bins, np.uint8)
        np.add.at(
            parity,
            lengths_to_segment_ids(sizes) * n_bins
            + (shingles.view(np.int64) >> 32 & n_bins - 1),
            np.uint8(1),
        )
        return to_struct_array(
            n=sizes,
            halves=to_list_array(
                half_keys.T.ravel().view(np.int64), row_offsets * self.halves
            ),
            parity=to_list_array(
                np.packbits(parity & 1).view(np.int64), row_offsets * PARITY_WORDS
            ),
        )

    def confirm(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the candidate pairs ``a``, ``b`` whose ``text_a`` and ``text_b`` pass the exact Jaccard check."""
        for batch in batches:
            for pairs in slice_by_size(
                batch, pc.binary_length(batch["text_a"]), CHUNK_BYTES
            ):
                texts = pa.concat_arrays(
                    [pairs["text_a"], pairs["text_b"]]
                ).dictionary_encode()
                shingles = self.sets(texts.dictionary)
                is_match = [
                    self.links(
                        len(
                            np.intersect1d(shingles[a], shingles[b], assume_unique=True)
                        ),
                        len(shingles[a]),
                        len(shingles[b]),
                    )
                    for a, b in texts.indices.to_numpy().reshape(2, -1).T
                ]
                yield pairs.select(["a", "b"]).filter(is_match)
