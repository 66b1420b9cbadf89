"""Filtering without predicate pushdown."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter ``df`` on a condition that would be more expensive if pushed down to the scan.

    When pushing a predicate below a projection, Catalyst inlines a computed column's full expression at
    every reference. Below an aggregation, the predicate runs per row instead of per group. Catalyst does
    not move generators, so this explodes an array that has one element for matching rows and is null otherwise.
    """
    return df.withColumn(
        "_kept", F.explode(F.when(condition, F.array(F.lit(True))))
    ).drop("_kept")
