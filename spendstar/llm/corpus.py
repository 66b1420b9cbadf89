"""Corpus table schemas, training folds, and bounded samples for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendstar.llm.texts import sanitize_text
from spendstar.sources.files import without_globbing
from spendstar.sources.tables import get_table_path

CORPUS_TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>",
}


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read ``table`` from a data directory. It has at least the columns listed in ``CORPUS_TABLES``."""
    return spark.read.parquet(without_globbing(get_table_path(data_dir, table)))


def in_fold(fold: int, folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``folds``, is ``fold``. A null id is in no fold."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds).eqNullSafe(
        fold
    )


def sample_by_hash(ids: DataFrame, max_rows: int, seed: int) -> DataFrame:
    """Sample at most ``max_rows`` rows by a seeded hash of ``doc_id``, independent of partitioning."""
    return (
        ids.filter("doc_id IS NOT NULL")
        .orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id")
        .limit(max_rows)
    )


def join_texts(sampled_ids: DataFrame, docs: DataFrame) -> DataFrame:
    """Join the full ``text`` onto a bounded sample of ids. For duplicate ids, keep the lexicographically greatest text."""
    joined = docs.select("doc_id", "text").join(F.broadcast(sampled_ids), "doc_id")
    return joined.groupBy(*sampled_ids.columns).agg(
        F.max(sanitize_text()).alias("text")
    )


def labelled_sample(
    docs: DataFrame, labels: DataFrame, column: str, max_rows: int, seed: int
) -> DataFrame:
    """Return ``doc_id``, ``label`` and ``text`` for at most ``max_rows`` documents labelled in ``column`` of ``labels``.

    Valid labels are 0 and 1. Nulls, other values and ids with conflicting labels are dropped.
    """
    mean_labels = (
        labels.filter(F.col(column).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg(column).alias("label"))
    )
    labelled_ids = mean_labels.filter("label IN (0, 1)").join(
        docs.select("doc_id").distinct(), "doc_id"
    )
    return join_texts(sample_by_hash(labelled_ids, max_rows, seed), docs)


def with_scores(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    """Add a classifier's ``score``, and ``predicted``: 1 where the score is at least ``threshold``, else 0."""
    return docs.withColumn("score", score).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )
