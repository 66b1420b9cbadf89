"""Repartitioning that scales the partition count with the input to keep task size bounded."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

ROWS_PER_TASK = 500_000


def repartition_by_row_count(
    df: DataFrame, keys: Sequence[str], n_rows: int
) -> DataFrame:
    """Repartition ``df`` by ``keys`` for a stage that holds about ``n_rows`` in memory across all tasks.

    Adaptive query execution sizes partitions by compressed bytes, which underestimates memory use for
    repetitive rows or rows that have yet to be exploded.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(math.ceil(n_rows / ROWS_PER_TASK), parallelism), *keys)
