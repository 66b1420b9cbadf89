"""Write randomly ordered training shards using a two-pass external shuffle (Rao, 1961; Sandelius, 1962).

The first pass partitions the rows by a seeded hash into buckets that fit in memory. The second applies
a Fisher-Yates shuffle to each bucket and writes it. The concatenated buckets form a uniform permutation
of the corpus, which is split into shards balanced by row count.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendstar.llm.arrays import lengths_to_offsets
from spendstar.plans.joins import join_lookup
from spendstar.plans.staging import materialize, materialize_with_metrics, scratch_scope
from spendstar.sources.tables import read_parquet

# Estimated memory usage per row, excluding its text.
_ROW_OVERHEAD_BYTES = 128


def stored_size() -> Column:
    """Return a document's size in a flat file: its UTF-8 bytes plus a one-byte terminator."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1


def _assign_buckets(rows: DataFrame, bucket_bytes: int) -> tuple[DataFrame, np.ndarray]:
    """Return the rows with a ``bucket`` column, and the starting row offset of each bucket."""
    key_stats = rows.groupBy("draw").agg(
        F.count("*").alias("n"), F.sum("bytes").alias("bytes")
    )
    is_hot = (F.col("n") > 1) & (F.col("bytes") > bucket_bytes // 4)
    key_stats, metrics = materialize_with_metrics(
        key_stats, bytes=F.sum("bytes"), hot=F.count_if(is_hot)
    )
    if metrics["hot"]:
        # Hot keys can only be salted by row position, which is non-deterministic, so materialize before counting.
        hot_keys = materialize(key_stats.filter(is_hot).select("draw"))
        salted_hash = F.xxhash64("draw", F.monotonically_increasing_id())
        salted_rows = materialize(
            join_lookup(rows, hot_keys, ["draw"], "left_semi").withColumn(
                "draw", salted_hash
            )
        )
        rows = join_lookup(rows, hot_keys, ["draw"], "left_anti").unionByName(
            salted_rows
        )
        key_stats = (
            key_stats.filter(~is_hot)
            .select("draw", "n")
            .union(salted_rows.select("draw", F.lit(1)))
        )
    bucket_sizes = np.zeros(math.ceil((metrics["bytes"] or 1) / bucket_bytes), np.int64)
    bucket = F.pmod("draw", F.lit(len(bucket_sizes))).alias("bucket")
    bucket_counts = key_stats.groupBy(bucket).agg(F.sum("n").alias("n")).toArrow()
    bucket_sizes[bucket_counts["bucket"].to_numpy()] = bucket_counts["n"].to_numpy()
    return rows.select(bucket, "draw", "content", "row"), lengths_to_offsets(
        bucket_sizes
    )


def write_shards(
    docs: DataFrame,
    location: str,
    shards: int,
    seed: int = 0,
    key: Sequence[str] = ("doc_id",),
    bucket_bytes: int = 16 << 20,
) -> DataFrame:
    """Write ``docs`` in random order to the new directory ``location``, and return the written data.

    Each row gets a ``shard`` (the partition column) and a consecutive, zero-based ``slot`` within it.
    Shard row counts differ by at most one, and reading a shard's files in name order yields its rows in
    slot order. Each task holds one bucket of about ``bucket_bytes`` in memory at a time and receives one
    offset per bucket, so increase it for larger corpora: 100 TB in 1 GB buckets needs under 1 MB of offsets.

    The order depends only on the rows and the parameters. Rows with equal ``key`` columns, including
    nulls, are all kept and share a bucket. If they would exceed a quarter of it, they are salted by row
    position instead, which is the only case where input partitioning matters. Null, empty and very long
    texts are treated like any other, and empty input gives empty shards.
    """
    if shards < 1 or bucket_bytes < 1:
        raise ValueError(
            "There must be at least one shard, and buckets can't be empty."
        )
    spark = docs.sparkSession
    hashed_rows = docs.drop("shard", "slot").select(
        F.xxhash64(F.lit(seed), *key).alias("draw"),
        F.xxhash64("text").alias("content"),
        (stored_size() + _ROW_OVERHEAD_BYTES).alias("bytes"),
        F.struct("*").alias("row"),
    )
    with scratch_scope():
        bucketed_rows, offsets = _assign_buckets(hashed_rows, bucket_bytes)
        shard_starts = np.array(
            [-(-shard * int(offsets[-1]) // shards) for shard in range(shards)]
        )

        def shuffle_bucket(bucket: pa.Table) -> pa.Table:
            bucket_id = bucket["bucket"][0].as_py()
            # Rows arrive in arbitrary order, so sort first to make task retries deterministic.
            order = np.array(
                pc.sort_indices(
                    bucket, [("draw", "ascending"), ("content", "ascending")]
                )
            )
            np.random.default_rng([seed % 2**64, bucket_id]).shuffle(
                order
            )  # Fisher-Yates, in place
            positions = np.arange(offsets[bucket_id], offsets[bucket_id + 1])
            shard_ids = (np.searchsorted(shard_starts, positions, "right") - 1).astype(
                np.int32
            )
            return pa.table(
                {
                    "row": bucket["row"].take(order),
                    "slot": positions - shard_starts[shard_ids],
                    "shard": shard_ids,
                }
            )

        num_buckets = len(offsets) - 1
        num_partitions = min(
            num_buckets, int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
        assigned_rows = bucketed_rows.withColumn(
            "task", F.expr(f"int(bucket * {num_partitions} div {num_buckets})")
        )
        schema = (
            bucketed_rows.select("row")
            .schema.add("slot", "long")
            .add("shard", "integer")
        )
        shuffled = (
            assigned_rows.repartitionById(num_partitions, "task")
            .groupBy("task", "bucket")
            .applyInArrow(shuffle_bucket, schema)
        )
        shuffled = shuffled.select("row.*", "slot", "shard")
        shuffled.sortWithinPartitions("shard", "slot").write.partitionBy(
            "shard"
        ).parquet(location)
    return read_parquet(spark, shuffled.schema, location)
