"""Replay historical data through a streaming job in arrival order, for backfills or testing."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spendstar.functions.calendar import zoneless
from spendstar.plans.staging import create_scratch_dir

DEFAULT_REPLAY_BATCHES = 3


def _split_by_arrival_time(
    history_df: DataFrame, arrival_col: str, num_batches: int
) -> list[DataFrame]:
    """Split rows into about ``num_batches`` similarly sized batches by ``arrival_col``, which must not be null."""
    quantiles = F.percentile_approx(
        arrival_col, [i / num_batches for i in range(num_batches)], 100
    )
    boundaries = sorted(set((history_df.agg(quantiles).first()[0] or [])[1:]))
    batches = []
    for boundary in map(zoneless, boundaries):
        batches.append(history_df.filter(F.col(arrival_col) <= boundary))
        history_df = history_df.filter(F.col(arrival_col) > boundary)
    return [*batches, history_df]


def append_parquet(rows: DataFrame, path: str) -> None:
    """Append rows to a stream's input directory as Parquet files."""
    rows.write.mode("append").parquet(path)


def replay(
    history_df: DataFrame,
    arrival_col: str,
    start_query: Callable[[str], StreamingQuery],
    write_batch: Callable[[DataFrame, str], None] = append_parquet,
    num_batches: int = DEFAULT_REPLAY_BATCHES,
) -> None:
    """Write ``history_df`` to a new directory in batches, running ``start_query(input_dir)`` after each.

    The query runs to completion each time, so every run after the first resumes from the checkpoint.
    """
    input_dir = create_scratch_dir(history_df.sparkSession)
    for batch_df in _split_by_arrival_time(history_df, arrival_col, num_batches):
        write_batch(batch_df, input_dir)
        start_query(input_dir).awaitTermination()
