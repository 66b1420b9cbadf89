"""A quality classifier on word vectors from random indexing (Kanerva, Kristoferson and Holst, 2000).

Every word has a sparse random index vector, and its word vector is the sum of the index vectors of
its neighbours throughout the corpus. Words are hashed into a fixed-size vector table, so a rare word
carries little signal by itself. Word shapes, such as uppercase ending in punctuation, are therefore
embedded in the same way. A two-layer network scores the pooled vectors of all words in a document.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from spendstar.llm.arrays import to_list_array, lengths_to_segment_ids, mix64
from spendstar.llm.corpus import labelled_sample, with_scores
from spendstar.llm.learning import MlpClassifier
from spendstar.llm.sums import sum_over_texts
from spendstar.llm.texts import (
    KEEP_CASE_TABLE,
    TokenizedTexts,
    map_texts,
    release_memory,
)

THRESHOLD = 0.5

_VECTOR_BITS, _DIMENSIONS = 14, 32
_VECTOR_TABLES_SHAPE = 2, 1 << _VECTOR_BITS, _DIMENSIONS
_N_FEATURES = 4 * _DIMENSIONS + 1
_WORD_BATCH_SIZE = 1 << 16
# Pseudocount added to the word count, because a mean over only a few words is mostly noise.
_PRIOR_WORDS = 4

_BYTE_TO_SHAPE = np.frombuffer(
    bytes.maketrans(
        (string.ascii_lowercase + string.ascii_uppercase + string.digits).encode()
        + bytes(range(128, 256)),
        b"a" * 26 + b"A" * 26 + b"0" * 10 + b"a" * 128,
    ),
    np.uint8,
).astype(np.uint64)


def _word_and_shape_hashes(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Hash each word and its shape: its binned length and the character class of its first, middle and last byte."""
    shapes = np.minimum(words.lengths // 3, 5).view(np.uint64)
    for byte_offset in (0, words.lengths // 2, words.lengths - 1):
        shapes = shapes << 8 | _BYTE_TO_SHAPE.take(
            words.data.take(words.starts + byte_offset)
        )
    return words.hashes(), mix64(shapes)


def _hash_to_row_index(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - _VECTOR_BITS)).view(np.int64)


def _accumulate_context_vectors(texts: pa.Array, sums: np.ndarray) -> None:
    """Add the index vectors of each word's neighbours to ``sums`` in place.

    An index vector has one +1 and one -1, in dimensions chosen by hash, separately for left and right context.
    """
    words = TokenizedTexts(texts, KEEP_CASE_TABLE)
    same_text_mask = (np.diff(lengths_to_segment_ids(words.counts)) == 0).astype(
        np.int64
    )
    for table, hashes in zip(
        sums.reshape(2, -1), _word_and_shape_hashes(words), strict=True
    ):
        row_offsets = _hash_to_row_index(hashes) * _DIMENSIONS
        dims = hashes.astype("<u4").view(np.uint8).reshape(-1, 2, 2) & (_DIMENSIONS - 1)
        for sign_idx, weights in enumerate((same_text_mask, -same_text_mask)):
            np.add.at(table, row_offsets[:-1] + dims[1:, 0, sign_idx], weights)
            np.add.at(table, row_offsets[1:] + dims[:-1, 1, sign_idx], weights)


def build_word_vectors(docs: DataFrame) -> np.ndarray:
    """Build L2-normalised word and shape vectors from all ``docs``. Unused vectors are zero."""
    sums = sum_over_texts(
        docs, _accumulate_context_vectors, int(np.prod(_VECTOR_TABLES_SHAPE))
    ).reshape(_VECTOR_TABLES_SHAPE)
    return (sums / np.maximum(np.linalg.norm(sums, axis=2, keepdims=True), 1)).astype(
        np.float32
    )


def pool_features(vectors: np.ndarray, texts: pa.Array) -> np.ndarray:
    """Return each text's mean vectors, mean element-wise products of adjacent vectors, and log word count.

    Mean pooling ignores word order. The products capture it, and grow when a word is repeated many times.
    """
    words = TokenizedTexts(texts, KEEP_CASE_TABLE)
    sums = np.zeros((len(texts), 2, 2, _DIMENSIONS))
    for table_idx, hashes in enumerate(_word_and_shape_hashes(words)):
        row_indices = _hash_to_row_index(hashes)
        for (vector_sum, product_sum), (text_start, text_end) in zip(
            sums[:, table_idx], pairwise(words.offsets.tolist()), strict=True
        ):
            for start in range(text_start, text_end, _WORD_BATCH_SIZE):
                batch = vectors[table_idx].take(
                    row_indices[start : min(start + _WORD_BATCH_SIZE + 1, text_end)],
                    axis=0,
                )
                vector_sum += np.einsum("wd->d", batch[:_WORD_BATCH_SIZE])
                product_sum += np.einsum("wd,wd->d", batch[:-1], batch[1:])
    means = sums.reshape(len(texts), -1) / (words.counts[:, None] + _PRIOR_WORDS)
    return np.column_stack([means, np.log1p(words.counts)])


def _pool_features_to_arrow(vectors: np.ndarray, texts: pa.Array) -> pa.Array:
    return to_list_array(
        pool_features(vectors, texts).ravel(), _N_FEATURES * np.arange(len(texts) + 1)
    )


@dataclass
class QualityModel:
    """Word vectors and the classifier trained on them. Takes 4 MB regardless of corpus size."""

    vectors: np.ndarray
    network: MlpClassifier

    def _probabilities(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            self.network.probabilities(pool_features(self.vectors, texts)).round(12)
        )

    def probability(self) -> Column:
        """Return the calibrated probability that the ``text`` column is of good quality."""
        return map_texts(self._probabilities, "double")

    def score(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Add ``score`` and ``predicted`` to every row, without a shuffle.

        The score depends only on the full text, so identical texts score the same and ids may be null or
        duplicated. A null text is scored as an empty one, which has zero vectors. Empty input gives empty output.
        """
        return with_scores(docs, self.probability(), threshold)


def _collect_training_data(
    sample: DataFrame, vectors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the pooled features and labels of a bounded sample to the driver, sorted by ``doc_id``."""
    pooled = map_texts(
        partial(_pool_features_to_arrow, vectors), "array<double>"
    ).alias("pooled")
    table = sample.select("doc_id", "label", pooled).toArrow()
    order = np.argsort(table["doc_id"].to_numpy())
    features = table["pooled"].combine_chunks().flatten().to_numpy()
    return features.reshape(-1, _N_FEATURES)[order], table["label"].to_numpy()[order]


def fit_quality(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = 20_000, seed: int = 0
) -> QualityModel:
    """Build word vectors from all ``docs``, and fit the network on at most ``max_training_rows`` labelled ones.

    ``labels`` has the columns ``doc_id`` and ``quality`` (1 for good). With no labels every text scores
    0.5, and with only one class every text scores the smoothed positive rate.
    """
    vectors = build_word_vectors(docs)
    features, targets = _collect_training_data(
        labelled_sample(docs, labels, "quality", max_training_rows, seed), vectors
    )
    release_memory()
    return QualityModel(vectors, MlpClassifier.fit(features, targets, seed))
