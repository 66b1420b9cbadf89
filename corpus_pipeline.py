"""Build a tokenised training mix from raw documents: filter, deduplicate, mix and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes the full
output of the previous stage. Every stage except the last preserves its input columns.

Each stage handles null, empty and very long texts and extra columns as documented by its operator.
Empty input produces empty output. Deduplication removes duplicate rows, and mixing then intentionally
repeats rows to upsample sources. Run with ``spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendstar.llm import bpe, quality, toxicity
from spendstar.llm.corpus import read_corpus
from spendstar.llm.mixing import mix_sources
from spendstar.llm.near_duplicates import drop_near_duplicates
from spendstar.llm.queries import MIX_CONFIG, TOKENIZER, token_summary, training_labels
from spendstar.plans.staging import materialize, create_scratch_dir, scratch_scope
from spendstar.session import build_session


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = quality.fit_quality(docs, training_labels(spark, sf_dir))
    return docs.filter(model.probability() >= quality.THRESHOLD)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the toxicity classifier rejects."""
    model = toxicity.fit_toxicity(docs, training_labels(spark, sf_dir))
    return docs.filter(model.probability() < toxicity.THRESHOLD)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster, using an 80% similarity threshold on five-word shingles."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so that each source has its target share of the word count."""
    return mix_sources(docs, **MIX_CONFIG)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as ``token_ids`` (packed little-endian uint32), with a token count and digests."""
    encoded_df = bpe.round_trip(docs, bpe.tokenizer_path(TOKENIZER))
    return encoded_df.select(
        "doc_id", "source", *token_summary(), F.col("tokens.packed").alias("token_ids")
    )


STAGES = [
    ("quality", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", deduplicate),
    ("mixing", mix),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply ``STAGES`` to the documents in ``sf_dir`` and return the output of the final stage.

    Each stage is materialized as Parquet, so losing an executor only reruns that executor's tasks. Outputs
    go to one subdirectory per stage, under the new directory ``output_dir`` or a scratch directory by default.
    """
    base_dir = output_dir or create_scratch_dir(spark)
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        with scratch_scope():
            docs = materialize(stage(spark, docs, sf_dir), f"{base_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the result of each stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.data, arguments.output)
