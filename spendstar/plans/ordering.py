"""Row numbers, running totals and top-N queries that avoid unbounded window partitions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendstar.plans.staging import materialize_with_metrics

PARTITION, OFFSET = "_partition", "_offset"
_BUCKET_COL = "_band"
_OFFSET_BITS = 33


def with_position(rows: DataFrame) -> DataFrame:
    """Add each row's ``PARTITION`` id and ``OFFSET`` within it. Materialize the result before relying on them."""
    offset = F.monotonically_increasing_id().bitwiseAND((1 << _OFFSET_BITS) - 1)
    return rows.withColumns({PARTITION: F.spark_partition_id(), OFFSET: offset})


def add_global_row_number(
    rows: DataFrame, order: Sequence[Column | str], output_col: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers beginning at ``start``, sorted by ``order``.

    A global ``row_number`` would sort in a single task. Instead, each range partition is sorted and
    numbered independently, then offset by the row count of the preceding partitions.
    """
    partitioned = with_position(
        rows.repartitionByRange(*order).sortWithinPartitions(*order)
    )
    partitioned, metrics = materialize_with_metrics(
        partitioned, last_range=F.max(PARTITION)
    )
    row_number = F.col(OFFSET) + start
    if metrics["last_range"]:
        # One row per shuffle partition, regardless of input size.
        partition_counts = partitioned.groupBy(PARTITION).count()
        preceding_count = F.sum("count").over(Window.orderBy(PARTITION)) - F.col(
            "count"
        )
        partitioned = partitioned.join(
            F.broadcast(
                partition_counts.select(PARTITION, preceding_count.alias("_before"))
            ),
            PARTITION,
        )
        row_number += F.col("_before")
    return partitioned.select(row_number.alias(output_col), *rows.columns)


def add_running_totals(
    rows: DataFrame,
    groups: Sequence[str],
    band: Column,
    order: Sequence[Column | str],
    totals: Mapping[str, str],
) -> DataFrame:
    """Add inclusive running sums within each group; ``totals`` maps output columns to input columns.

    ``band`` splits each group into consecutive buckets of bounded size, and ``order`` sorts the rows
    within a bucket. Each bucket is summed independently and offset by the total of the preceding
    buckets, so the group-level window processes only one row per bucket. ``rows`` is read twice.
    """
    bucketed = rows.withColumn(_BUCKET_COL, band)
    keys = [*groups, _BUCKET_COL]
    offset_window = (
        Window.partitionBy(*groups)
        .orderBy(_BUCKET_COL)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    bucket_offsets = (
        bucketed.groupBy(*keys)
        .agg(*(F.sum(column).alias(name) for name, column in totals.items()))
        .withColumns(
            {
                name: F.coalesce(F.sum(name).over(offset_window), F.lit(0))
                for name in totals
            }
        )
    )
    return (
        bucketed.join(bucket_offsets, keys)
        .withColumns(
            {
                name: F.col(name) + F.sum(column).over(running_window)
                for name, column in totals.items()
            }
        )
        .drop(_BUCKET_COL)
    )


def top_n_per_group(
    rows: DataFrame, groups: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, ranked from 1 in the ``place`` column.

    For ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000), Spark also applies the limit
    before the shuffle, so even a very large group shuffles only ``n`` rows per task.
    """
    rank = F.row_number().over(Window.partitionBy(*groups).orderBy(*order))
    return rows.withColumn("place", rank).filter(F.col("place") <= n)
