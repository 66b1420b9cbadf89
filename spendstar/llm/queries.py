"""Ready-to-run corpus queries, each a function of ``(spark, data_dir)``.

``data_dir`` contains ``documents.parquet``, ``labels.parquet`` and ``embeddings.parquet``. Each ``<QUERY>_SQL``
constant is a DuckDB reference query for some or all of the result's columns. The tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendstar.llm import bpe, mixing, sharding, top_k
from spendstar.llm.context_mixing import fit_context_model
from spendstar.llm.corpus import in_fold, read_corpus
from spendstar.llm.near_duplicates import near_duplicates
from spendstar.llm.quality import fit_quality
from spendstar.llm.toxicity import fit_toxicity
from spendstar.llm.unigrams import fit_unigrams
from spendstar.plans.staging import materialize, create_scratch_dir

TOKENIZER = "word_bpe_49k.json"
MIX_CONFIG = {"weights": (5, 2, 1), "budget": 1.5, "max_copies": 2}

# Use translate() because DuckDB's lower() would also lowercase non-ASCII letters.
_WORDS_SQL = r"""
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words FROM documents
"""


def _is_held_out() -> Column:
    return in_fold(1, 3).alias("held_out")


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training split of the labels. One third is held out for evaluation."""
    return read_corpus(spark, data_dir, "labels").filter(~_is_held_out())


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic, and whether its label was held out."""
    docs = read_corpus(spark, data_dir)
    model = fit_toxicity(docs, training_labels(spark, data_dir))
    return model.score(docs).select("doc_id", _is_held_out(), "score", "predicted")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being of good quality, and whether its label was held out."""
    docs = read_corpus(spark, data_dir)
    model = fit_quality(docs, training_labels(spark, data_dir))
    return model.score(docs).select("doc_id", _is_held_out(), "score", "predicted")


DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE split AS ({_WORDS_SQL}), sets AS (
    SELECT doc_id, list_distinct(
        [array_to_string(words[i + 1:i + 5], ' ') FOR i IN range(greatest(len(words) - 4, least(len(words), 1)))]
    ) AS shingles FROM split
), members AS (
    SELECT doc_id, len(shingles) AS n, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT a.doc_id AS one, b.doc_id AS other FROM members a JOIN members b USING (shingle)
    GROUP BY one, other, a.n, b.n HAVING 100 * count(*) >= 85 * (a.n + b.n - count(*))
), reachable AS (
    SELECT doc_id, doc_id AS reached FROM sets
    UNION SELECT doc_id, other FROM reachable JOIN links ON reached = one
)
SELECT doc_id, len(shingles) AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sets JOIN reachable USING (doc_id) GROUP BY doc_id, n_shingles
"""


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, at a Jaccard threshold of 0.85 on five-word shingles."""
    return near_duplicates(read_corpus(spark, data_dir), similarity=0.85)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under context-mixing and unigram models trained on 6 of 7 folds."""
    docs = read_corpus(spark, data_dir).select(
        "doc_id", in_fold(2, 7).alias("held_out"), "text"
    )
    train_docs = docs.filter("NOT held_out")
    unigram_model = fit_unigrams(train_docs)
    scored_docs = unigram_model.score(fit_context_model(train_docs).score(docs))
    train_tokens = F.lit(unigram_model.tokens).cast("long").alias("train_tokens")
    count_cols = "n_tokens", "n_known", train_tokens
    return scored_docs.select(
        "doc_id", "held_out", *count_cols, "base_score", "score", "bits_per_byte"
    )


def token_summary() -> list[Column]:
    """Return columns summarising ``bpe.round_trip`` output: token count and digests of the ids and decoded text."""
    return [
        F.expr("octet_length(tokens.packed) div 4").alias("n_tokens"),
        F.sha2("tokens.packed", 256).alias("ids_sha256"),
        F.sha2("tokens.decoded", 256).alias("decoded_sha256"),
    ]


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests for comparing two tokenised copies."""
    docs = read_corpus(spark, data_dir)
    return bpe.round_trip(docs, bpe.tokenizer_path(TOKENIZER)).select(
        "doc_id", *token_summary()
    )


BEST_MATCHES_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id != v.vec_id WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 5
"""


def best_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 neighbours by inner product for every 50th embedding, quantized in steps of 1/256."""
    vectors = read_corpus(spark, data_dir, "embeddings").withColumn(
        "vector", top_k.quantize("embedding", 256)
    )
    return top_k.top_k(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to eight shuffled shards balanced by row count, and return a manifest of their contents."""
    sharded_docs = sharding.write_shards(
        read_corpus(spark, data_dir), f"{create_scratch_dir(spark)}/shards", shards=8
    )
    return sharded_docs.select(
        "doc_id",
        sharding.stored_size().alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix with a budget of 1.5 times the corpus."""
    docs = read_corpus(spark, data_dir)
    doc_sizes = materialize(
        docs.select("doc_id", "source", mixing.word_count("text").alias("size"))
    )
    plan = mixing.plan_mix(doc_sizes, size="size", **MIX_CONFIG)
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )
