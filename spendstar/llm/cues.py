"""Lexical toxicity cues: lowercase words such as ``idiot``, and stems such as ``idiot-`` that prefix longer words."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendstar.llm.arrays import (
    SparseMatrix,
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
)
from spendstar.llm.texts import (
    CHUNK_BYTES,
    SPACE,
    TokenizedTexts,
    iter_text_chunks,
    map_texts,
    release_memory,
)

# Cap on a cue's hits per document, so that a single repetitive text can't make a cue look predictive.
MAX_HITS = 4
# Log-likelihood ratio threshold that about one in ten thousand harmless cues, at most, reaches by chance.
MIN_EVIDENCE = 13
BASE_MIN_PRECISION = 0.6

_STEM_LENGTHS = range(3, 11)
_MAX_CUE_LENGTH = 40
_LETTERS_ONLY_TABLE = bytes(
    byte if byte > 127 or chr(byte) in string.ascii_lowercase else SPACE
    for byte in range(256)
)


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Tokenize ``texts`` and return the word count per text, the vocabulary index of each word, and the vocabulary."""
    words = TokenizedTexts(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pM]", " "),
        _LETTERS_ONLY_TABLE,
    )
    encoded = words.strings().dictionary_encode()
    return words.counts, encoded.indices.to_numpy(), encoded.dictionary


def _iter_cue_forms(
    words: pa.Array, stem_lengths: Iterable[int]
) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Yield a mask of the eligible ``words`` and their cues, first for whole words and then for each stem length."""
    word_lengths = pc.utf8_length(words).to_numpy()
    yield word_lengths <= _MAX_CUE_LENGTH, words.filter(word_lengths <= _MAX_CUE_LENGTH)
    for length in stem_lengths:
        yield word_lengths > length, pc.utf8_replace_slice(
            words.filter(word_lengths > length), length, 2**31, "-"
        )


def count_cues(texts: pa.Array, cues: Sequence[str]) -> tuple[SparseMatrix, np.ndarray]:
    """Return a text-by-cue count matrix and the word count per text. ``cues`` must be distinct."""
    n_words, word_ids, vocabulary = _words(texts)
    cue_array = pa.array(cues, pa.string())
    stem_lengths = np.where(
        pc.ends_with(cue_array, "-"), pc.utf8_length(cue_array).to_numpy() - 1, -1
    )
    distinct_lengths = np.union1d(stem_lengths, [-1]).tolist()
    matches = np.full((len(distinct_lengths), len(vocabulary)), -1, np.int32)
    for match, length, (has_form, forms) in zip(
        matches,
        distinct_lengths,
        _iter_cue_forms(vocabulary, distinct_lengths[1:]),
        strict=True,
    ):
        candidate_ids = np.flatnonzero(stem_lengths == length)
        match[has_form] = np.append(candidate_ids, -1)[
            pc.index_in(forms, cue_array.take(candidate_ids)).fill_null(-1).to_numpy()
        ]
    hit_positions = np.flatnonzero((matches.max(axis=0) >= 0).take(word_ids))
    text_ids = np.searchsorted(lengths_to_offsets(n_words), hit_positions, "right") - 1
    cue_ids = matches[:, word_ids[hit_positions]]
    pairs, counts = np.unique(
        (text_ids << 32 | cue_ids)[cue_ids >= 0], return_counts=True
    )
    return (
        SparseMatrix(pairs >> 32, pairs & 0xFFFFFFFF, counts, (len(texts), len(cues))),
        n_words,
    )


def _aggregate_cue_stats(
    texts: pa.Array, labels: np.ndarray
) -> Iterator[pa.RecordBatch]:
    n_words, token_ids, vocabulary = _words(texts)
    pairs, term_counts = np.unique(
        lengths_to_segment_ids(n_words) << 32 | token_ids, return_counts=True
    )
    text_ids = pairs >> 32
    word_ids = pairs & 0xFFFFFFFF
    for has_form, forms in _iter_cue_forms(vocabulary, _STEM_LENGTHS):
        forms = forms.dictionary_encode()
        is_eligible = has_form[word_ids]
        cue_ids = forms.indices.to_numpy()[
            np.cumsum(has_form)[word_ids[is_eligible]] - 1
        ]
        pairs, pair_ids = np.unique(
            text_ids[is_eligible] << 32 | cue_ids, return_inverse=True
        )
        hits = np.minimum(np.bincount(pair_ids, term_counts[is_eligible]), MAX_HITS)
        pair_labels = labels[pairs >> 32]
        pair_stats = {
            "hits": hits,
            "toxic_hits": hits * pair_labels,
            "toxic_docs": pair_labels,
        }
        totals = {
            name: np.bincount(pairs & 0xFFFFFFFF, values).astype(float)
            for name, values in pair_stats.items()
        }
        yield pa.record_batch({"cue": forms.dictionary} | totals)


def find_predictive_cues(sample: DataFrame) -> list[str]:
    """Return all cues in ``text`` that are associated with a high ``label`` (0 to 1), strongest evidence first."""
    toxic_share = sample.agg(F.avg("label")).first()[0]
    if toxic_share in (None, 0, 1):
        return []

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Sums of multiples of 1/1024 are exact, so they don't depend on row order.
            labels = np.round(batch["label"].to_numpy() * 1024) / 1024
            for texts in iter_text_chunks(batch["text"], 4 * CHUNK_BYTES):
                yield from _aggregate_cue_stats(texts, labels)
                labels = labels[len(texts) :]
        release_memory()

    stat_columns = "hits", "toxic_hits", "toxic_docs"
    partial_stats = sample.select("text", "label").mapInArrow(
        aggregate_partition, f"cue string, {' double, '.join(stat_columns)} double"
    )
    totals = partial_stats.groupBy("cue").agg(
        *(F.sum(name).alias(name) for name in stat_columns)
    )
    precision = F.col("toxic_hits") / F.col("hits")
    class_rates = (precision, toxic_share), (1 - precision, 1 - toxic_share)
    log_likelihood_ratio = F.col("hits") * sum(
        observed * F.log(F.greatest(observed, F.lit(1e-9)) / expected)
        for observed, expected in class_rates
    )
    predictive_cues = totals.filter(
        (F.col("toxic_docs") > 1.5) & (precision >= min_precision(toxic_share))
    )
    return [
        row.cue
        for row in predictive_cues.orderBy(log_likelihood_ratio.desc(), "cue")
        .select("cue")
        .collect()
    ]


def min_precision(toxic_share: float) -> float:
    """Return the minimum share of a cue's hits that must be in toxic texts, interpolated between the base rate and 1."""
    return toxic_share + BASE_MIN_PRECISION * (1 - toxic_share)


def collect_matrix(
    sample: DataFrame, featurize: Callable[[pa.Array], SparseMatrix], n_features: int
) -> tuple[SparseMatrix, np.ndarray]:
    """Collect the sparse feature matrix ``featurize(texts)`` and the labels of a bounded sample, ordered by id."""

    def to_sparse_rows(texts: pa.Array) -> pa.Array:
        matrix = featurize(texts)
        entries = to_struct_array(
            column=matrix.columns.astype(np.int32),
            value=matrix.values.astype(np.float32),
        )
        order = matrix.rows.argsort(kind="stable")
        return to_list_array(
            entries.take(order),
            np.searchsorted(matrix.rows[order], np.arange(len(texts) + 1)),
        )

    entries = map_texts(
        to_sparse_rows, "array<struct<column: int, value: float>>"
    ).alias("cells")
    table = sample.select("doc_id", "label", entries).toArrow().sort_by("doc_id")
    entries = table["cells"].combine_chunks()
    columns, values = (field.to_numpy() for field in entries.flatten().flatten())
    matrix = SparseMatrix(
        lengths_to_segment_ids(entries.value_lengths().to_numpy()),
        columns.astype(np.int64),
        values,
        (len(table), n_features),
    )
    return matrix, table["label"].to_numpy()
