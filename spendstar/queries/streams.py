"""Queries that replay a table through a streaming job, with restarts, and return the job's stored output."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spendstar.operators.audits import source_file_summary
from spendstar.operators.dimensions import denormalize_facts
from spendstar.plans.staging import create_scratch_dir
from spendstar.queries.cleaning import CLEAN_LINES, PARSED_LINES, read_raw_lines
from spendstar.queries.files import read_statement_archive
from spendstar.queries.loading import CLEAN_STATEMENT_LINES, create_empty_warehouse
from spendstar.queries.sql_parts import PURCHASES, REFUNDS, rounded_ratio_sql
from spendstar.schema import DATE, FACT_TABLE, MERCHANT, STAGED_COLUMNS
from spendstar.session import small_files_conf
from spendstar.sources.archive import unpack_archive
from spendstar.sources.store import TableStore
from spendstar.sources.tables import read_table, read_table_stream
from spendstar.streaming import ingest, monitors
from spendstar.streaming.replay import replay

__all__ = [
    "stream_statement_folder",
    "stream_load_statements",
    "stream_load_folder",
    "stream_monthly_totals",
    "stream_reject_monitor",
    "stream_new_merchants",
    "stream_card_kpis",
]


def _create_empty_store(spark: SparkSession) -> TableStore:
    return TableStore.open(spark, create_scratch_dir(spark))


def _replay_lines(
    spark: SparkSession, data_dir: str, start: Callable[[DataFrame], StreamingQuery]
) -> None:
    replay(
        read_raw_lines(spark, data_dir),
        "received_at",
        lambda input_dir: start(read_table_stream(spark, input_dir, "statement_lines")),
    )


def _replay_files(
    spark: SparkSession, data_dir: str, start: Callable[[str], StreamingQuery]
) -> None:
    with small_files_conf(spark):
        replay(
            read_statement_archive(spark, data_dir),
            "received_at",
            start,
            unpack_archive,
        )


def stream_statement_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream cleaned lines from statement files into staging and return a per-file summary."""
    store = ingest.StagingArea.open(spark, create_scratch_dir(spark))
    _replay_files(
        spark,
        data_dir,
        lambda input_dir: ingest.start_statement_staging(input_dir, store),
    )
    staged_df = store.reopen().read(ingest.STAGED_LINES)
    return staged_df.groupBy("source_file").agg(
        F.count("*").alias("n_lines"),
        F.sum("amount_brl").alias("net"),
        F.min("purchase_date").alias("first_date"),
        F.max("purchase_date").alias("last_date"),
    )


STREAM_STATEMENT_FOLDER_SQL = f"""
SELECT source_file, count(*) AS n_lines, sum(amount_brl) AS net,
    min(purchase_date) AS first_date, max(purchase_date) AS last_date
FROM {CLEAN_STATEMENT_LINES} GROUP BY ALL
"""


def stream_load_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream statement lines into a new warehouse and return the denormalized facts."""
    warehouse = create_empty_warehouse(spark)
    _replay_lines(
        spark,
        data_dir,
        lambda lines_df: ingest.start_line_ingestion(lines_df, warehouse),
    )
    star = warehouse.reopen().star
    return denormalize_facts(star, star.facts, "transaction_id")


# Omits ``transaction_id``, whose values are arbitrary.
STREAM_LOAD_STATEMENTS_SQL = f"""
SELECT {", ".join(STAGED_COLUMNS)} FROM {CLEAN_LINES} WHERE NOT breaks_rule AND holder_name IS NOT NULL
"""


def stream_load_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream statement files into a new warehouse and return a per-file summary."""
    warehouse = create_empty_warehouse(spark)
    _replay_files(
        spark,
        data_dir,
        lambda input_dir: ingest.start_statement_ingestion(input_dir, warehouse),
    )
    return source_file_summary(warehouse.reopen().star)


STREAM_LOAD_FOLDER_SQL = f"""
SELECT source_file, count(*) AS n_transactions, sum(amount_brl) AS net,
    min(purchase_date) AS first_date, max(purchase_date) AS last_date
FROM {CLEAN_STATEMENT_LINES} WHERE NOT breaks_rule AND holder_name IS NOT NULL GROUP BY ALL
"""


def stream_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spend per purchase month, updated incrementally as lines arrive."""
    store = _create_empty_store(spark)
    _replay_lines(
        spark, data_dir, lambda lines_df: monitors.track_monthly_totals(lines_df, store)
    )
    return store.reopen().read(monitors.MONTHLY_TOTALS)


STREAM_MONTHLY_TOTALS_SQL = f"""
SELECT strftime(purchase_date, '%Y-%m') AS year_month, count(*) AS n_transactions,
    {PURCHASES} AS purchases, {REFUNDS} AS refunds, sum(amount_brl) AS net
FROM {CLEAN_LINES} GROUP BY ALL
"""


def stream_reject_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of received and rejected lines, updated incrementally as lines arrive."""
    store = _create_empty_store(spark)
    _replay_lines(
        spark, data_dir, lambda lines_df: monitors.track_rejects(lines_df, store)
    )
    return store.reopen().read(monitors.DAILY_REJECTS)


STREAM_REJECT_MONITOR_SQL = f"""
SELECT CAST(received_at AS DATE) AS received_day, count(*) AS n_lines,
    count(*) FILTER (reason = 'bad_date') AS n_bad_date,
    count(*) FILTER (reason = 'missing_amount') AS n_missing_amount,
    {rounded_ratio_sql("100 * count(reason)", "count(*)", "DECIMAL(5, 2)")} AS reject_pct
FROM {PARSED_LINES} GROUP BY ALL
"""


def stream_new_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per merchant missing from the warehouse, with a source file where it was first seen."""
    store = _create_empty_store(spark)
    known_merchants_df = read_table(spark, data_dir, MERCHANT.table)
    _replay_lines(
        spark,
        data_dir,
        lambda lines_df: monitors.track_new_merchants(
            lines_df, known_merchants_df, store
        ),
    )
    return store.reopen().read(monitors.NEW_MERCHANTS)


# Omits ``source_file``, which depends on arrival order.
STREAM_NEW_MERCHANTS_SQL = f"SELECT DISTINCT merchant FROM {CLEAN_LINES} ANTI JOIN dim_merchant USING (merchant)"


def stream_card_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's balance and its largest and latest purchases, updated incrementally as facts are loaded."""
    store = _create_empty_store(spark)
    dates_df = read_table(spark, data_dir, DATE.table)

    def start(input_dir: str) -> StreamingQuery:
        return monitors.track_card_balances(
            read_table_stream(spark, input_dir, FACT_TABLE), dates_df, store
        )

    replay(read_table(spark, data_dir, FACT_TABLE), "loaded_at", start)
    return monitors.read_card_balances(store.reopen())


STREAM_CARD_KPIS_SQL = """
SELECT * EXCLUDE (latest), latest.id AS last_purchase_id, latest.day AS last_purchase_date,
    latest.amount AS last_purchase_amount
FROM (
    SELECT card_id, count(*) AS n_transactions, sum(amount_brl) AS net,
        max(amount_brl) FILTER (amount_brl > 0) AS max_purchase,
        max({'day': calendar_date, 'id': transaction_id, 'amount': amount_brl}) FILTER (amount_brl > 0) AS latest
    FROM fact_transaction JOIN dim_date USING (date_id) GROUP BY ALL
)
"""
