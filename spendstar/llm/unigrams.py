"""A unigram model with add-one smoothing, used as the baseline for other language models.

Texts are split on ASCII whitespace with A-Z lowercased, and each gets one end-of-text token. Words
are identified by a 64-bit hash. The vocabulary grows with the corpus, so it stays in a DataFrame.
Only frequent words, whose number is bounded, are broadcast to the executors. Rare words are looked
up with a join, in which no word from the training texts is frequent enough to be a hot key.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendstar.llm.arrays import to_list_array, to_struct_array, lengths_to_segment_ids
from spendstar.llm.texts import (
    CHUNK_BYTES,
    TokenizedTexts,
    iter_text_chunks,
    map_texts,
    sanitize_text,
)
from spendstar.plans.staging import materialize, materialize_with_metrics


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial word counts for each batch. A null ``word`` represents the end-of-text token."""
    for batch in batches:
        for texts in iter_text_chunks(batch["text"], 16 * CHUNK_BYTES):
            hashes = np.concatenate(
                [TokenizedTexts(chunk).hashes() for chunk in iter_text_chunks(texts)]
            ).view(np.int64)
            yield pa.record_batch(
                list(np.unique(hashes, return_counts=True)), ["word", "n"]
            )
        yield pa.record_batch({"word": pa.nulls(1, pa.int64()), "n": [len(batch)]})


def _lookup_word_counts(
    frequent_hashes: np.ndarray, frequent_counts: np.ndarray, texts: pa.Array
) -> pa.Array:
    """Return each text's word count, sum of log10(count + 1) over frequent words, and remaining word hashes."""
    tokens = TokenizedTexts(texts)
    hashes = tokens.hashes().view(np.int64)
    vocab_idx = pc.index_in(hashes, pa.array(frequent_hashes)).fill_null(-1).to_numpy()
    log_sums = np.bincount(
        lengths_to_segment_ids(tokens.counts),
        np.log10(np.append(frequent_counts, 0) + 1)[vocab_idx],
        len(texts),
    )
    rare_idx = np.flatnonzero(vocab_idx < 0)
    rare_hashes = to_list_array(
        hashes[rare_idx], np.searchsorted(rare_idx, tokens.offsets)
    )
    return to_struct_array(
        words=tokens.counts, logs=log_sums.astype(float), rare=rare_hashes
    )


@dataclass
class UnigramModel:
    """Broadcast counts of ``frequent`` words, a DataFrame of ``rare`` word counts, and corpus totals."""

    frequent: Broadcast
    rare: DataFrame
    texts: int
    tokens: int
    distinct: int

    def score(self, docs: DataFrame) -> DataFrame:
        """Replace ``text`` with ``n_tokens``, ``n_known`` (tokens seen in training) and ``base_score``.

        ``base_score`` is the sum over tokens of log10((count + 1) / (tokens + distinct + 1)). Null or empty
        text has only the end-of-text token. Rows are scored independently, regardless of id, and empty
        input produces no rows.
        """
        frequent = self.frequent
        output_names = ("n_tokens", "n_known", "base_score")
        lookup_col = map_texts(
            lambda texts: _lookup_word_counts(*frequent.value, texts),
            "words long, logs double, rare array<long>",
            4 * CHUNK_BYTES,
        )
        row_without_text = F.struct("*").withField("text", F.lit(0)).alias("row")
        rows_df = (
            docs.drop(*output_names)
            .select(row_without_text, lookup_col.alias("found"))
            .select("row", "found.*")
        )
        rows_df = materialize(
            rows_df.withColumn("number", F.monotonically_increasing_id())
        )
        # Cast to decimal so that the sum does not depend on row order.
        log_count = F.log10(F.col("n") + 1).cast("decimal(18, 14)")
        rare_df = rows_df.select("number", F.explode("rare").alias("word")).join(
            self.rare, "word"
        )
        rare_df = rare_df.groupBy("number").agg(
            F.count("*").alias("rare_known"), F.sum(log_count).alias("rare_logs")
        )
        n_tokens = F.col("words") + 1
        n_known = (
            F.col("words")
            - F.size("rare")
            + F.zeroifnull("rare_known")
            + min(self.texts, 1)
        )
        log_sum = (
            F.col("logs")
            + F.zeroifnull("rare_logs").cast("double")
            + math.log10(self.texts + 1)
        )
        output_exprs = (
            n_tokens,
            n_known,
            log_sum - n_tokens * math.log10(self.tokens + self.distinct + 1),
        )
        output_cols = (
            expr.alias(name)
            for expr, name in zip(output_exprs, output_names, strict=True)
        )
        return (
            rows_df.join(rare_df, "number", "left")
            .select("row.*", *output_cols)
            .drop("text")
        )


def fit_unigrams(docs: DataFrame, max_broadcast_words: int = 2_000_000) -> UnigramModel:
    """Fit a unigram model on all ``docs``. ``max_broadcast_words`` affects only the query plan, not the scores."""
    partial_counts = docs.select(sanitize_text().alias("text")).mapInArrow(
        _count_words, "word long, n long"
    )
    counts, metrics = materialize_with_metrics(
        partial_counts.groupBy("word").agg(F.sum("n").alias("n")),
        texts=F.zeroifnull(F.sum(F.when(F.col("word").isNull(), F.col("n")))),
        tokens=F.zeroifnull(F.sum("n")),
        distinct=F.count("*"),
    )
    word_counts = counts.filter("word IS NOT NULL")
    is_frequent = F.col("n") > metrics["tokens"] // max_broadcast_words
    frequent = [
        column.to_numpy()
        for column in word_counts.filter(is_frequent).toArrow().columns
    ]
    return UnigramModel(
        docs.sparkSession.sparkContext.broadcast(frequent),
        word_counts.filter(~is_frequent),
        **metrics,
    )
