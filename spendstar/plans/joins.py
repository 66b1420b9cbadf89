"""Lookup joins that broadcast small tables and salt hot keys for larger ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendstar.plans.staging import materialize
from spendstar.session import get_conf_bytes

# After salting this many keys, no unsalted key holds over 0.5% of the rows. Both sides of the join
# are freshly shuffled, so adaptive query execution can still split a skewed partition.
_MAX_HOT_KEYS = 200
_MAX_SALTS = 4096
_SKETCH_MERGE_GROUPS = 256
_MAX_FILTER_WORDS = 1 << 22
_SALT_COL = "_salt"


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the estimated size of ``table`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(size_bytes) <= get_conf_bytes(
        df.sparkSession, "spark.sql.autoBroadcastJoinThreshold"
    )


def _key_hash_sql(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(keys)})"


def _get_salt_count(df: DataFrame) -> int:
    return min(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), _MAX_SALTS
    )


def _find_hot_key_hashes(
    df: DataFrame, key_sets: Sequence[Sequence[str]]
) -> list[list[int]]:
    """For each set of key columns, return the hashes of keys with enough rows to fill a quarter of a task.

    Requires one pass over ``df``. Sketches are merged in two stages so that no single task
    receives one from every input partition.
    """
    if not key_sets:
        return []
    max_tracked = 10 * _MAX_HOT_KEYS
    sketch_cols = [f"sketch_{i}" for i in range(len(key_sets))]
    sketches = (
        F.expr(
            f"approx_top_k_accumulate({_key_hash_sql(keys)}, {max_tracked}) AS {name}"
        )
        for keys, name in zip(key_sets, sketch_cols, strict=True)
    )
    partial_sketches = df.groupBy(F.spark_partition_id() % _SKETCH_MERGE_GROUPS).agg(
        F.count("*").alias("n"), *sketches
    )
    top_k_exprs = (
        F.expr(
            f"approx_top_k_estimate(approx_top_k_combine({name}, {max_tracked}), {_MAX_HOT_KEYS})"
        )
        for name in sketch_cols
    )
    # Without a grouping key, the merge fails on any partition that has no sketch.
    merged = (
        partial_sketches.groupBy(F.lit("all")).agg(F.sum("n"), *top_k_exprs).first()
    )
    _, n_rows, *top_k_results = merged or (None, 0, *([] for _ in sketch_cols))
    threshold = max(n_rows / (4 * _get_salt_count(df)), 1)
    return [
        [key_hash for key_hash, count in key_counts if count > threshold]
        for key_counts in top_k_results
    ]


def _salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    hot_hashes: list[int],
    how: str,
) -> DataFrame:
    """Join with hot keys salted across tasks, replicating their lookup rows for every salt value.

    The salt is derived from the input partition id. This separates even identical rows and, unlike a
    random salt, is deterministic across task retries.
    """
    if not hot_hashes:
        return df.join(lookup_df, list(keys), how)
    n_salts = _get_salt_count(df)
    is_hot = F.expr(f"{_key_hash_sql(keys)} IN ({', '.join(map(str, hot_hashes))})")
    salted = df.withColumn(
        _SALT_COL, F.when(is_hot, F.spark_partition_id() % n_salts).otherwise(0)
    )
    replicated = lookup_df.withColumn(
        _SALT_COL,
        F.explode(F.sequence(F.lit(0), F.when(is_hot, n_salts - 1).otherwise(0))),
    )
    return salted.join(replicated, [*keys, _SALT_COL], how).drop(_SALT_COL)


def join_lookups(
    df: DataFrame,
    lookups: Sequence[tuple[DataFrame, Sequence[str]]],
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to each ``(lookup_df, keys)`` pair; ``how`` is inner, left, left_semi or left_anti.

    Lookup tables too large to broadcast share one extra pass over the key columns of ``df`` to detect
    hot keys, so ``df`` should be cheap to recompute.
    """
    joined, large_lookups = df, []
    for lookup_df, keys in lookups:
        if fits_broadcast(lookup_df):
            joined = joined.join(F.broadcast(lookup_df), list(keys), how)
        else:
            large_lookups.append((lookup_df, keys))
    for (lookup_df, keys), hot_hashes in zip(
        large_lookups,
        _find_hot_key_hashes(df, [keys for _, keys in large_lookups]),
        strict=True,
    ):
        joined = _salted_join(joined, lookup_df, keys, hot_hashes, how)
    return joined


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a single lookup table. See ``join_lookups``."""
    return join_lookups(df, [(lookup_df, keys)], how)


def join_derived(
    df: DataFrame, derived_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a derived lookup table, such as an aggregate of ``df``.

    Catalyst greatly overestimates the size of derived tables. Materializing the table first gives
    accurate size statistics, which usually avoids shuffling ``df``.
    """
    return join_lookup(
        df,
        derived_df if fits_broadcast(derived_df) else materialize(derived_df),
        keys,
        how,
    )


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Semi-join ``df`` to ``keys_df`` if only the latter can be broadcast, to avoid shuffling all of ``df``."""
    if fits_broadcast(df) or not fits_broadcast(keys_df):
        return df
    return df.join(
        F.broadcast(keys_df.select(*keys).distinct()), list(keys), "left_semi"
    )


def bloom_filter_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str], n_keys: int
) -> DataFrame:
    """Filter ``df`` with a Bloom filter of the ``n_keys`` keys in ``keys_df``. False positives are possible.

    This avoids shuffling wide rows that a selective join would discard. The broadcast filter is capped
    at 32 MB, so its false positive rate rises beyond about twenty million keys.
    """
    hash_sql = _key_hash_sql(keys)
    n_words = min(n_keys // 4 + 1, _MAX_FILTER_WORDS)
    word_index = F.expr(f"pmod({hash_sql}, {n_words})")
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftrightunsigned({hash_sql}, {shift})))"
            for shift in (40, 48, 56)
        )
    )
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    joined = df.withColumn("_word", word_index).join(F.broadcast(bloom_filter), "_word")
    return joined.filter(F.col("_bits").bitwiseAND(bitmask) == bitmask).drop(
        "_word", "_bits"
    )
