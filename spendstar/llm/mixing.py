"""Mix sources to target weights by systematic sampling, using only built-in Spark functions.

Within a source, documents are assigned consecutive intervals whose length is their expected number of
copies. The first interval starts at a random offset, and a document is emitted once per integer in its
interval, which rounds its expected copies up or down. Because documents are sorted by size, a source
deviates from its target by at most the size of one document (Madow, 1949).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendstar.plans.joins import join_lookup
from spendstar.plans.ordering import add_global_row_number
from spendstar.plans.staging import materialize

Weights = Mapping[str | None, float] | Sequence[float]

_SAMPLING_GROUP_COLUMNS = ["name", "size", "lot"]
# Decimal prefix sums are exact, so adjacent intervals share exactly the same boundary.
_COPIES = "decimal(16, 12)"
_POSITION = "decimal(30, 12)"


def word_count(text: Column | str) -> Column:
    """Count words delimited by ASCII whitespace, without building an array. Null counts as 0."""
    one_char_per_word = F.regexp_replace(
        F.concat_ws(" ", F.lit("x"), text), r"\S++\s*+", "x"
    )
    return (F.octet_length(one_char_per_word) - 1).cast("long")


def _source_key(source: Column) -> Column:
    """Return a non-null key for the source that sorts by code point, with the null source last."""
    return F.coalesce(F.concat(F.lit("a"), source.cast("string")), F.lit("z"))


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        source_keys = F.array(*(_source_key(F.lit(source)) for source in weights)).cast(
            "array<string>"
        )
        weight_by_source = F.map_from_arrays(
            source_keys, F.lit([float(weight) for weight in weights.values()])
        )
        return sources.withColumn(
            "weight", F.coalesce(weight_by_source[F.col("name")], F.lit(0.0))
        )
    round_robin_weight = F.lit([float(weight) for weight in weights])[
        (F.col("turn") % len(weights)).cast("int")
    ]
    return add_global_row_number(sources, ["name"], "turn", start=0).withColumn(
        "weight", round_robin_weight
    )


def _allocate_budget(sources: DataFrame, budget: float, max_copies: int) -> DataFrame:
    """Allocate the budget by weight, redistributing the excess from capped sources (water-filling)."""
    size = F.col("source_size")
    weight = F.col("weight")
    cap, scale = size * float(max_copies), 0.0
    while True:
        is_capped = cap <= weight * scale
        remaining_budget = F.sum(size) * float(budget) - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_scale = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            return sources.select(
                "name", "source_size", F.least(cap, weight * scale).alias("target")
            )
        scale = next_scale


def _count_preceding_rows(partition_cols: Sequence[str], order_col: str) -> Column:
    return F.sum("count").over(
        Window.partitionBy(*partition_cols).orderBy(order_col)
    ) - F.col("count")


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_copies: int = 2,
    size: str | None = None,
    seed: int = 0,
    key: Sequence[str] | None = None,
) -> DataFrame:
    """Add each row's ``size``, its source's ``source_size`` and ``target``, and its number of ``copies`` in the mix.

    The total allocation is ``budget`` times the corpus size, with each source capped at ``max_copies``
    times its own size. ``weights`` is either a mapping from source to weight (0 for missing sources) or
    a sequence assigned round-robin to the sources in code point order. Sizes are word counts unless
    ``size`` names a column.

    Null is treated as a separate source and sorts last. A null or empty text, or a null or negative size,
    counts as size 0, and a source of size 0 gets no copies. Duplicate rows are sampled separately, and ids
    may be null. Ties in size are broken by a seeded hash of the ``key`` columns (by default ``doc_id`` and
    ``text``, where present), so results are reproducible regardless of partitioning. Empty input gives
    empty output. ``docs`` is scanned twice.
    """
    weight_values = (
        list(weights.values()) if isinstance(weights, Mapping) else list(weights)
    )
    if (
        not weight_values
        or min(budget, *weight_values) < 0
        or not 0 <= max_copies < 10_000
    ):
        raise ValueError(
            "Weights and budget can't be missing or negative, and max_copies lies in 0 to 9999."
        )
    key = key or [column for column in ("doc_id", "text") if column in docs.columns]
    # Split each (source, size) group into one bucket ("lot") per shuffle partition to avoid skewed windows.
    # Buckets are contiguous hash ranges, so the number of buckets doesn't affect the sort order.
    row_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key), 1)
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sized_docs = docs.select(
        F.struct("*").alias("row"),
        _source_key(F.col("source")).alias("name"),
        (
            F.greatest(F.col(size).cast("long"), F.lit(0))
            if size
            else word_count("text")
        ).alias("size"),
        F.shiftright(F.shiftright(row_hash, 32) * num_partitions, 31).alias("lot"),
        row_hash.alias("draw"),
    )
    bucket_counts = materialize(
        sized_docs.groupBy(*_SAMPLING_GROUP_COLUMNS)
        .count()
        .withColumn("in_size", _count_preceding_rows(["name", "size"], "lot"))
    )
    size_counts = bucket_counts.groupBy("name", "size").agg(
        F.sum("count").alias("count")
    )
    size_counts = materialize(
        size_counts.withColumn("smaller", _count_preceding_rows(["name"], "size"))
    )
    sources = size_counts.groupBy("name").agg(
        F.sum(F.col("size") * F.col("count")).alias("source_size")
    )
    targets = _allocate_budget(_with_weights(sources, weights), budget, max_copies)

    random_offset = F.pmod(F.xxhash64(F.lit(seed), "name"), F.lit(10**12)) / 10**12
    expected_copies = F.coalesce(F.try_divide("target", "source_size"), F.lit(0)).cast(
        _COPIES
    )
    start = random_offset.cast(_COPIES) + expected_copies * (
        F.col("smaller") + F.col("in_size")
    )
    bucket_starts = bucket_counts.join(
        join_lookup(size_counts.drop("count"), targets, ["name"]), ["name", "size"]
    ).select(
        *_SAMPLING_GROUP_COLUMNS,
        "source_size",
        "target",
        expected_copies.alias("expected"),
        start.cast(_POSITION).alias("start"),
    )
    cumulative_window = (
        Window.partitionBy(*_SAMPLING_GROUP_COLUMNS)
        .orderBy("draw")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    intervals = sized_docs.join(bucket_starts, _SAMPLING_GROUP_COLUMNS).withColumn(
        "end", F.col("start") + F.sum("expected").over(cumulative_window)
    )
    num_copies = F.floor("end") - F.floor(F.col("end") - F.col("expected"))
    passthrough_cols = docs.drop("size", "source_size", "target", "copies").columns
    return intervals.select(
        *(F.col("row")[column].alias(column) for column in passthrough_cols),
        "size",
        "source_size",
        "target",
        num_copies.cast("int").alias("copies"),
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Return the rows of ``docs`` unchanged, each repeated the number of times assigned by ``plan_mix``."""
    nested_docs = docs.select(
        "doc_id",
        "source",
        word_count("text").alias("size"),
        F.struct("*").alias("document"),
    )
    plan = plan_mix(
        nested_docs,
        weights,
        budget,
        max_copies,
        "size",
        seed,
        key=("doc_id", "document.text"),
    )
    return plan.select(
        "document", F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    ).select("document.*")
