"""Queries that run real loads against a warehouse in a scratch directory and report the resulting state."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendstar.functions.calendar import zoneless
from spendstar.jobs.deliveries import load_deliveries
from spendstar.jobs.file_log import read_file_log
from spendstar.jobs.load import (
    FILE_ACCOUNT,
    ConstraintViolation,
    load_archive,
    load_folder,
    load_lines,
    prepare_load,
)
from spendstar.operators.audits import orphan_facts, source_file_summary, warehouse_size
from spendstar.operators.dimensions import denormalize_facts
from spendstar.plans.combine import union_by_name
from spendstar.plans.staging import create_scratch_dir
from spendstar.queries.cleaning import (
    CLEAN_LINES,
    PARSED_LINES,
    parsed_lines_sql,
    read_raw_lines,
)
from spendstar.queries.files import (
    CHECK_STATEMENT_FILES_SQL,
    READ_STATEMENTS_SQL,
    read_statement_archive,
    unpack_to_scratch_dir,
)
from spendstar.schema import CARD, DIMENSIONS, MERCHANT, STAGED_COLUMNS
from spendstar.sources.statements import read_statements
from spendstar.sources.warehouse import (
    Warehouse,
    register_external_tables,
    get_next_id,
    open_warehouse,
)

__all__ = [
    "load_statement_folder",
    "load_statement_archive",
    "load_with_file_log",
    "reload_same_statements",
    "load_restart_after_stop",
    "load_into_existing_warehouse",
    "load_log_and_rollback",
    "load_new_files_only",
    "replace_reissued_statements",
    "load_with_quarantine",
]

log = logging.getLogger(__name__)

_STAGED = ", ".join(STAGED_COLUMNS)
CLEAN_STATEMENT_LINES = (
    f"(FROM {parsed_lines_sql(f'({READ_STATEMENTS_SQL})')} WHERE reason IS NULL)"
)
_LOADABLE_FOLDER = f"""
WITH clean AS {CLEAN_STATEMENT_LINES}, loadable AS (FROM clean WHERE NOT EXISTS (FROM clean WHERE breaks_rule))"""
_SIZES = """count(DISTINCT purchase_date) AS n_dates,
    count(DISTINCT (holder_name, card_last4)) FILTER (holder_name IS NOT NULL) AS n_cards,
    count(DISTINCT category) AS n_categories, count(DISTINCT merchant) AS n_merchants"""
_NET = "coalesce(sum(amount_brl) FILTER (holder_name IS NOT NULL), 0)"


def create_empty_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in a scratch directory."""
    return open_warehouse(spark, create_scratch_dir(spark))


def create_seeded_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a warehouse in a scratch directory, seeded with the six tables in ``data_dir``."""
    return register_external_tables(create_empty_warehouse(spark), data_dir)


@contextmanager
def _log_and_suppress_load_errors() -> Iterator[None]:
    """Log and suppress missing-statement errors and constraint violations. The failed run loads no data."""
    try:
        yield
    except (FileNotFoundError, ConstraintViolation) as error:
        log.error("Nothing was loaded. %s", error)


def load_statement_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the statement files into a new warehouse in one run and return the denormalized facts."""
    warehouse = create_empty_warehouse(spark)
    try:
        load_folder(
            spark,
            unpack_to_scratch_dir(read_statement_archive(spark, data_dir)),
            warehouse.root,
        )
    except ConstraintViolation as error:
        log.error("Nothing was loaded. %s", error)
    star = warehouse.reopen().star
    return denormalize_facts(
        star, star.facts, "transaction_id", *(dimension.id for dimension in DIMENSIONS)
    )


# Omits ``transaction_id``, whose values are arbitrary.
LOAD_STATEMENT_FOLDER_SQL = f"""{_LOADABLE_FOLDER}
SELECT dense_rank() OVER (ORDER BY purchase_date) AS date_id,
    dense_rank() OVER (ORDER BY holder_name NULLS LAST, card_last4) AS card_id,
    dense_rank() OVER (ORDER BY category) AS category_id,
    dense_rank() OVER (ORDER BY merchant) AS merchant_id, {_STAGED}
FROM loadable QUALIFY holder_name IS NOT NULL
"""


def load_statement_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the statement archive into a new warehouse without unpacking it and return a per-file summary."""
    warehouse = create_empty_warehouse(spark)
    with _log_and_suppress_load_errors():
        load_archive(read_statement_archive(spark, data_dir), warehouse.root)
    return source_file_summary(warehouse.reopen().star)


LOAD_STATEMENT_ARCHIVE_SQL = f"""{_LOADABLE_FOLDER}
SELECT source_file, count(*) AS n_transactions, sum(amount_brl) AS net,
    min(purchase_date) AS first_date, max(purchase_date) AS last_date
FROM loadable WHERE holder_name IS NOT NULL GROUP BY ALL ORDER BY source_file
"""


def load_with_file_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the statement files into a new warehouse and return the stored file log, including rejected files."""
    warehouse = create_empty_warehouse(spark)
    with _log_and_suppress_load_errors():
        load_folder(
            spark,
            unpack_to_scratch_dir(read_statement_archive(spark, data_dir)),
            warehouse.root,
        )
    return read_file_log(warehouse.reopen()).drop(
        "note", "load_id", "started_at", "finished_at"
    )


LOAD_WITH_FILE_LOG_SQL = f"""
WITH parsed AS {parsed_lines_sql(f"({READ_STATEMENTS_SQL})")}, counted AS (
    SELECT file_name, verdict, failed, count(source_file) AS rows_read,
        count(holder_name) FILTER (reason IS NULL AND NOT failed) AS rows_loaded,
        rows_read - rows_loaded AS rows_rejected,
        count(*) FILTER (reason = 'bad_date') AS n_bad_date,
        count(*) FILTER (reason = 'missing_amount') AS n_missing_amount,
        count(source_file) FILTER (reason IS NULL AND holder_name IS NULL) AS n_no_holder,
        count(*) FILTER (reason IS NULL AND breaks_rule) AS n_violations,
        coalesce(sum(amount_brl) FILTER (reason IS NULL AND NOT failed AND holder_name IS NOT NULL), 0) AS net
    FROM (SELECT *, EXISTS (FROM parsed WHERE reason IS NULL AND breaks_rule) failed FROM ({CHECK_STATEMENT_FILES_SQL}))
    LEFT JOIN parsed ON source_file = file_name GROUP BY file_name, verdict, failed
)
SELECT file_name, verdict,
    CASE WHEN verdict = 'ignored' THEN NULL WHEN verdict != 'ok' OR failed THEN 'ERRO'
        WHEN rows_rejected > 0 THEN 'PARCIAL' ELSE 'SUCESSO' END AS status,
    * EXCLUDE (file_name, verdict, failed)
FROM counted
"""


def reload_same_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the warehouse size after each of three loads of one folder. The third skips already loaded files."""
    folder = unpack_to_scratch_dir(read_statement_archive(spark, data_dir))
    warehouse = create_empty_warehouse(spark)
    size_dfs = []
    for run_no, skip_loaded in enumerate([False, False, True], start=1):
        rows_loaded = 0
        with _log_and_suppress_load_errors():
            rows_loaded = load_folder(
                spark, folder, warehouse.root, skip_loaded_files=skip_loaded
            ).stats.rows_loaded
        size_df = warehouse_size(warehouse.reopen().star)
        size_dfs.append(
            size_df.selectExpr(
                f"{run_no} AS run_no", f"{rows_loaded}L AS rows_loaded", "*"
            )
        )
    return union_by_name(size_dfs)


RELOAD_SAME_STATEMENTS_SQL = f"""{_LOADABLE_FOLDER},
one_run AS (SELECT {_SIZES}, count(holder_name) AS n, {_NET} AS amount FROM loadable)
SELECT run_no, if(run_no < 3, n, 0) AS rows_loaded, n_dates, n_cards, n_categories, n_merchants,
    least(run_no, 2) * n AS n_facts, least(run_no, 2) * amount AS net
FROM (SELECT unnest([1, 2, 3]) AS run_no, * FROM one_run)
"""


def load_restart_after_stop(
    spark: SparkSession,
    data_dir: str,
    second_run_from: dt.datetime = dt.datetime(2026, 8, 1),
) -> DataFrame:
    """Simulate crash recovery and return the committed state after a first run, an interrupted run and its restart.

    The second run loads the files received at or after ``second_run_from``. It writes all its dimension
    and fact rows and is then abandoned without a commit or cleanup, as if its process had been killed.
    """
    archive = read_statement_archive(spark, data_dir)
    warehouse_dir = create_scratch_dir(spark)
    is_first_run = F.col("received_at") < zoneless(second_run_from)
    first_run_dir = unpack_to_scratch_dir(archive.filter(is_first_run))
    second_run_dir = unpack_to_scratch_dir(archive.filter(~is_first_run))

    def summarize_committed_state(stage: str) -> DataFrame:
        star = open_warehouse(spark, warehouse_dir).star
        n_orphans = orphan_facts(star).agg(F.count("*")).scalar()
        return warehouse_size(star).select(
            F.lit(stage).alias("stage"), "*", n_orphans.alias("n_orphans")
        )

    with _log_and_suppress_load_errors():
        load_folder(spark, first_run_dir, warehouse_dir)
    stage_dfs = [summarize_committed_state("first_run")]
    with _log_and_suppress_load_errors():
        prepare_load(
            open_warehouse(spark, warehouse_dir), read_statements(spark, second_run_dir)
        )
    stage_dfs.append(summarize_committed_state("stopped"))
    with _log_and_suppress_load_errors():
        load_folder(spark, second_run_dir, warehouse_dir)
    return union_by_name([*stage_dfs, summarize_committed_state("restarted")])


LOAD_RESTART_AFTER_STOP_SQL = f"""
WITH loadable AS (
    SELECT *, if(received_at < TIMESTAMP '2026-08-01', 1, 2) AS run_no
    FROM {CLEAN_STATEMENT_LINES} JOIN statement_files ON file_name = source_file
    QUALIFY NOT bool_or(breaks_rule) OVER (PARTITION BY run_no)
)
SELECT stage, {_SIZES}, count(holder_name) AS n_facts, {_NET} AS net, CAST(0 AS BIGINT) AS n_orphans
FROM (VALUES ('first_run', 1), ('stopped', 1), ('restarted', 2)) stages(stage, runs)
LEFT JOIN loadable ON run_no <= runs
GROUP BY stage
"""


def load_into_existing_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each delivery into the existing warehouse and return the inserted facts.

    ``old_card_id`` and ``old_merchant_id`` are set only for dimension members that existed before the first load.
    """
    initial_warehouse = create_seeded_warehouse(spark, data_dir)
    result = load_deliveries(initial_warehouse, read_raw_lines(spark, data_dir))
    existing_id_cols = {
        f"old_{dim.id}": F.when(
            F.col(dim.id) < get_next_id(initial_warehouse, dim.table), F.col(dim.id)
        )
        for dim in (CARD, MERCHANT)
    }
    new_facts_df = result.added_facts().withColumns(existing_id_cols)
    return denormalize_facts(
        result.warehouse.star,
        new_facts_df,
        "transaction_id",
        "delivery_date",
        *existing_id_cols,
    )


# Omits ``transaction_id``.
LOAD_INTO_EXISTING_WAREHOUSE_SQL = f"""
SELECT delivery_date, card_id AS old_card_id, merchant_id AS old_merchant_id, {_STAGED}
FROM {CLEAN_LINES} LEFT JOIN dim_card USING (holder_name, card_last4) LEFT JOIN dim_merchant USING (merchant)
QUALIFY holder_name IS NOT NULL AND NOT bool_or(breaks_rule) OVER (PARTITION BY delivery_date)
"""


def load_log_and_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each delivery into a new warehouse and return each run's log entry with the resulting row counts."""
    return load_deliveries(
        create_empty_warehouse(spark), read_raw_lines(spark, data_dir)
    ).run_log()


# Omits ``note``, which is free text.
LOAD_LOG_AND_ROLLBACK_SQL = f"""
WITH parsed AS (
    SELECT *, bool_or(reason IS NULL AND breaks_rule) OVER (PARTITION BY delivery_date) AS failed FROM {PARSED_LINES}
), runs AS (
    SELECT delivery_date, failed, count(*) FILTER (reason IS NULL AND NOT failed) AS rows_read,
        count(holder_name) FILTER (reason IS NULL AND NOT failed) AS rows_loaded
    FROM parsed GROUP BY ALL
)
SELECT runs.delivery_date, 'ETL_FULL' AS source_name,
    CASE WHEN runs.failed THEN 'ERRO' WHEN rows_loaded < rows_read THEN 'PARCIAL' ELSE 'SUCESSO' END AS status,
    rows_read, rows_loaded, rows_read - rows_loaded AS rows_rejected, {_SIZES}, count(holder_name) AS n_facts
FROM runs
LEFT JOIN (FROM parsed WHERE reason IS NULL AND NOT failed) stored ON stored.delivery_date <= runs.delivery_date
GROUP BY ALL
"""


def load_new_files_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each delivery into the existing warehouse, skipping loaded files, and return each file's outcome."""
    warehouse = create_seeded_warehouse(spark, data_dir)
    lines_df = read_raw_lines(spark, data_dir)
    return load_deliveries(warehouse, lines_df, skip_loaded_files=True).file_outcomes()


def replace_reissued_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each delivery, replacing earlier file versions, and return current and superseded totals per file."""
    warehouse = create_seeded_warehouse(spark, data_dir)
    lines_df = read_raw_lines(spark, data_dir)
    return load_deliveries(warehouse, lines_df, replace_files=True).file_versions()


REPLACE_REISSUED_STATEMENTS_SQL = f"""
WITH versions AS (
    SELECT source_file, NULL AS delivery_date, amount_brl FROM fact_transaction
    UNION ALL SELECT source_file, delivery_date, amount_brl FROM ({LOAD_INTO_EXISTING_WAREHOUSE_SQL})
)
SELECT source_file, max(delivery_date) AS delivery_date,
    count(*) FILTER (age = 1) AS n_facts, sum(amount_brl) FILTER (age = 1) AS net, max(age) - 1 AS n_replacements,
    count(*) FILTER (age > 1) AS n_superseded, coalesce(sum(amount_brl) FILTER (age > 1), 0) AS net_superseded
FROM (SELECT *, dense_rank() OVER (PARTITION BY source_file ORDER BY delivery_date DESC NULLS LAST) age FROM versions)
GROUP BY source_file
"""


def load_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid lines, quarantine the rest and return the stored per-file reconciliation."""
    result = load_lines(
        create_empty_warehouse(spark), read_raw_lines(spark, data_dir), quarantine=True
    )
    return result.warehouse.read(FILE_ACCOUNT).drop("load_id")


LOAD_WITH_QUARANTINE_SQL = f"""
SELECT source_file, count(*) AS rows_read,
    count(*) FILTER (outcome = 'bad_date') AS n_bad_date,
    count(*) FILTER (outcome = 'missing_amount') AS n_missing_amount,
    count(*) FILTER (outcome = 'violation') AS n_violation,
    count(*) FILTER (outcome = 'no_holder') AS n_no_holder,
    count(*) FILTER (outcome IS NULL) AS rows_loaded, coalesce(sum(amount_brl) FILTER (outcome IS NULL), 0) AS net
FROM (
    SELECT *,
        coalesce(reason, CASE WHEN breaks_rule THEN 'violation' WHEN holder_name IS NULL THEN 'no_holder' END) outcome
    FROM {PARSED_LINES}
)
GROUP BY source_file
"""
