"""Audit log of the outcome of every input file in a load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendstar.functions.money import coalesce_zero
from spendstar.schema import FAILED, PARTIAL, SUCCEEDED, TOTAL
from spendstar.sources.statements import ACCEPTED, IGNORED, REJECTION_REASONS
from spendstar.sources.store import TableStore
from spendstar.sources.tables import create_empty_df

FILE_LOG = "file_log"
SKIPPED = "skipped"

_ERROR_COUNT_COLUMNS = "n_bad_date", "n_missing_amount", "n_no_holder", "n_violations"
_SCHEMA = (
    "file_name string, verdict string, status string, rows_read bigint, rows_loaded bigint, rows_rejected bigint, "
    f"{' bigint, '.join(_ERROR_COUNT_COLUMNS)} bigint, net {TOTAL.simpleString()}, note string, "
    "load_id bigint, started_at timestamp_ntz, finished_at timestamp_ntz"
)


def build_file_log_rows(file_stats_df: DataFrame, error: str | None) -> DataFrame:
    """Build a run's file log rows from per-file verdicts and line counts, plus ``error`` if the run failed.

    Files ignored because of their name, or ``skipped`` as already loaded, have a null status. Rejected files
    are marked as failed, as are all remaining files in a failed run. ``note`` holds the failure reason or a
    warning about unbalanced quotes.
    """
    is_skipped = F.expr(f"verdict = '{ACCEPTED}' AND n_records > 0 AND n_fit IS NULL")
    file_stats_df = file_stats_df.withColumn(
        "verdict", F.when(is_skipped, SKIPPED).otherwise(F.col("verdict"))
    )
    is_attempted = ~F.col("verdict").isin(IGNORED, SKIPPED)
    run_succeeded = F.lit(error is None)
    rows_read = F.when(F.col("verdict") == ACCEPTED, F.col("n_records")).otherwise(0)
    rows_loaded = F.zeroifnull(F.when(run_succeeded, F.col("n_fit")))
    rejection_reason = F.create_map(
        *(F.lit(text) for pair in REJECTION_REASONS.items() for text in pair)
    )[F.col("verdict")]
    failure_reason = F.coalesce(
        rejection_reason,
        F.lit(error and f"The run failed. {error.strip().splitlines()[0]}"),
    )
    status = (
        F.when(failure_reason.isNotNull(), FAILED)
        .when(rows_loaded < rows_read, PARTIAL)
        .otherwise(SUCCEEDED)
    )
    warning = F.expr(
        "if(n_odd_quotes > 0, n_odd_quotes || ' record(s) have unbalanced quotes.', NULL)"
    )
    return file_stats_df.select(
        F.col("source_file").alias("file_name"),
        "verdict",
        F.when(is_attempted, status).alias("status"),
        rows_read.alias("rows_read"),
        rows_loaded.alias("rows_loaded"),
        (rows_read - rows_loaded).alias("rows_rejected"),
        *(F.zeroifnull(name).alias(name) for name in _ERROR_COUNT_COLUMNS),
        coalesce_zero(F.when(run_succeeded, F.col("net"))).cast(TOTAL).alias("net"),
        F.when(is_attempted, F.coalesce(failure_reason, warning)).alias("note"),
    )


def read_file_log(warehouse: TableStore) -> DataFrame:
    """Read the file log for all runs, or return an empty DataFrame if no run has read files yet."""
    return (
        warehouse.read(FILE_LOG)
        if FILE_LOG in warehouse.names
        else create_empty_df(warehouse.spark, _SCHEMA)
    )
