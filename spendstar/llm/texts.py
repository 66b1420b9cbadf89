"""Executor-side text processing: size-bounded chunking and vectorized tokenization with no per-word Python objects."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from spendstar.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    lengths_to_offsets,
    mix64,
    concat_ranges,
)

CHUNK_BYTES = 1 << 20
SPACE = ord(" ")

# Byte translation tables for ``TokenizedTexts``. Any byte mapped to a space is a word delimiter.
KEEP_CASE_TABLE = bytes.maketrans(
    string.whitespace.encode(), b" " * len(string.whitespace)
)
LOWER_CASE_TABLE = KEEP_CASE_TABLE.lower()

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with the replacement character."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def slice_by_size(
    values: pa.Array, sizes: pa.Array, max_size: int
) -> Iterator[pa.Array]:
    """Yield consecutive slices with a total size of at most ``max_size``. An oversized value gets its own slice."""
    offsets = lengths_to_offsets(sizes.fill_null(0).to_numpy())
    start = 0
    while start < len(values):
        end = max(
            start + 1, np.searchsorted(offsets, offsets[start] + max_size, "right") - 1
        )
        yield values[start:end]
        start = end


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Yield whole texts in chunks of about ``chunk_bytes`` bytes to keep intermediate arrays small."""
    return slice_by_size(texts, pc.binary_length(texts), chunk_bytes)


def release_memory() -> None:
    """Release unused Arrow pool memory. Workers are reused across tasks and would hold it through later stages."""
    pa.default_memory_pool().release_unused()


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to the ``text`` column in chunks, using an Arrow UDF.

    Only ``text`` is serialized to Python, and several such UDFs in one projection share a worker.
    """

    @F.arrow_udf(return_type)
    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        results = pa.concat_arrays(
            [func(chunk) for chunk in iter_text_chunks(texts, chunk_bytes)]
        )
        release_memory()
        return results

    return apply_in_chunks(sanitize_text())


def map_texts_streaming(
    func: Callable[[pa.Array], pa.Array], return_type: str, chunk_bytes: int
) -> Column:
    """Like ``map_texts``, but emit each chunk's result before processing the next, for outputs larger than the input."""

    @F.arrow_udf(return_type)
    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(func, iter_text_chunks(texts, chunk_bytes))
        release_memory()

    return apply_in_chunks(sanitize_text())


class TokenizedTexts:
    """The words in a batch of texts, stored as ``starts`` and ``lengths`` into the translated byte buffer ``data``.

    Text ``i`` has ``counts[i]`` words, starting at word index ``offsets[i]``.
    """

    def __init__(self, texts: pa.Array, translation_table: bytes = LOWER_CASE_TABLE):
        raw_texts = texts.cast(pa.large_binary()).to_pylist()
        # Pad with trailing spaces so that an 8-byte read from any position in a word stays in bounds.
        self.data = np.frombuffer(
            b" ".join([b"", *raw_texts, b" " * 8]).translate(translation_table),
            np.uint8,
        )
        is_word_byte = self.data != SPACE
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        self.starts = boundaries[::2] + 1
        self.lengths = boundaries[1::2] - boundaries[::2]
        self.offsets = np.searchsorted(
            self.starts, lengths_to_offsets([len(text) + 1 for text in raw_texts])
        )
        self.counts = np.diff(self.offsets)

    def strings(self) -> pa.Array:
        """Return the words as an Arrow string array."""
        return to_binary_array(
            self.data[self.data != SPACE], lengths_to_offsets(self.lengths)
        ).view(pa.string())

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes in 8-byte blocks."""
        windows = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        heads = windows[self.starts] & _LOW_BYTE_MASKS.take(self.lengths, mode="clip")
        hashes = mix64(heads + self.lengths.view(np.uint64) * GOLDEN_GAMMA)
        long_words = np.flatnonzero(self.lengths > 8)
        n_tail_blocks = (self.lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, n_tail_blocks)
        byte_offsets = 8 * concat_ranges(1, n_tail_blocks)
        tails = windows[self.starts[word_idx] + byte_offsets] & _LOW_BYTE_MASKS.take(
            self.lengths[word_idx] - byte_offsets, mode="clip"
        )
        np.add.at(
            hashes,
            word_idx,
            mix64(tails ^ mix64(hashes[word_idx] + byte_offsets.view(np.uint64))),
        )
        return hashes
