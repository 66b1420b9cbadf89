"""Queries that audit the stored warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendstar.dictionary import COLUMN_DOCS
from spendstar.operators import audits, constraints
from spendstar.queries.sql_parts import N_REFUNDS, REFUNDS, sql_literal, union_all
from spendstar.schema import DIMENSIONS, STAR_TABLES, WAREHOUSE_SCHEMAS, get_id_column
from spendstar.star import Star

__all__ = [
    "data_dictionary",
    "table_row_counts",
    "orphan_keys",
    "orphan_facts",
    "source_file_summary",
    "refund_check",
    "warehouse_constraint_audit",
    "reconcile_load_log",
]


def data_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the description, source field, null count and value range of every warehouse column."""
    return audits.data_dictionary(Star.from_folder(spark, data_dir))


def _dictionary_entry_sql(table: str, column_no: int, name: str) -> str:
    entry = COLUMN_DOCS[table][name]
    data_type = WAREHOUSE_SCHEMAS[table][name].dataType.simpleString()
    text_sql, value_sql = (name, "NULL") if data_type == "string" else ("NULL", name)
    return f"""SELECT '{table}' AS table_name, {column_no} AS column_no, '{name}' AS column_name, '{data_type}' AS data_type,
    {entry.required} AS required, {sql_literal(entry.raw_field)} AS raw_field, {sql_literal(entry.meaning)} AS meaning,
    count(*) AS n_rows, count(*) - count({name}) AS n_nulls, CAST(min({value_sql}) AS VARCHAR) AS lowest,
    CAST(max({value_sql}) AS VARCHAR) AS highest, CAST(max(length({text_sql})) AS INTEGER) AS longest_text FROM {table}"""


DATA_DICTIONARY_SQL = union_all(
    _dictionary_entry_sql(table, column_no, name)
    for table in COLUMN_DOCS
    for column_no, name in enumerate(COLUMN_DOCS[table], start=1)
)


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each table of the star schema."""
    return audits.table_row_counts(Star.from_folder(spark, data_dir))


TABLE_ROW_COUNTS_SQL = union_all(
    f"SELECT '{t}' AS table_name, count(*) AS n_rows FROM {t}" for t in STAR_TABLES
)


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the facts with an orphaned foreign key for each dimension."""
    return audits.orphan_keys(Star.from_folder(spark, data_dir))


ORPHAN_KEYS_SQL = union_all(
    f"SELECT '{d.id}' AS key_column, count(*) AS n_orphans FROM fact_transaction ANTI JOIN {d.table} USING ({d.id})"
    for d in DIMENSIONS
)


def orphan_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts counted by ``orphan_keys``, listing their orphaned foreign keys so they can be repaired."""
    return audits.orphan_facts(Star.from_folder(spark, data_dir))


_MISSING = ", ".join(
    f"if({d.id} IN (SELECT {d.id} FROM {d.table}), NULL, '{d.id}')" for d in DIMENSIONS
)
ORPHAN_FACTS_SQL = f"""
FROM (SELECT *, concat_ws(',', {_MISSING}) AS missing_keys FROM fact_transaction) WHERE missing_keys != ''
"""


def source_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transaction count, net amount and date range loaded from each statement file."""
    return audits.source_file_summary(Star.from_folder(spark, data_dir))


SOURCE_FILE_SUMMARY_SQL = """
SELECT source_file, count(*) AS n_transactions, sum(amount_brl) AS net,
    min(calendar_date) AS first_date, max(calendar_date) AS last_date
FROM fact_transaction JOIN dim_date USING (date_id) GROUP BY ALL ORDER BY source_file NULLS LAST
"""


def refund_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and total amount (negative) of all refunds."""
    return audits.refund_check(Star.from_folder(spark, data_dir))


REFUND_CHECK_SQL = (
    f"SELECT {N_REFUNDS} AS n_refunds, {REFUNDS} AS refunds FROM fact_transaction"
)


def warehouse_constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that violate each key, range, format, length and status constraint."""
    return constraints.warehouse_constraint_audit(Star.from_folder(spark, data_dir))


def _key_violation_sql(*key: str) -> str:
    return " OR ".join(
        [
            f"count(*) OVER (PARTITION BY {', '.join(key)}) > 1",
            *(f"{c} IS NULL" for c in key),
        ]
    )


WAREHOUSE_CONSTRAINT_AUDIT_SQL = union_all(
    f"""SELECT '{table}' AS table_name, '{rule}' AS rule, count(*) AS n_checked,
    count(*) FILTER (broken) AS n_violations FROM (SELECT {violation_sql} AS broken FROM {table})"""
    for table, rule, violation_sql in [
        *(
            (table, "primary_key", _key_violation_sql(get_id_column(table)))
            for table in WAREHOUSE_SCHEMAS
        ),
        *(
            (dimension.table, "natural_key", _key_violation_sql(*dimension.key))
            for dimension in DIMENSIONS
        ),
        (
            "dim_date",
            "range",
            "least(day_no, month_no, quarter_no, weekday_no) < 1"
            " OR day_no > 31 OR month_no > 12 OR quarter_no > 4 OR weekday_no > 7",
        ),
        ("dim_card", "format", "NOT regexp_full_match(card_last4, '[0-9]{4}')"),
        ("dim_card", "length", "length(holder_name) > 100"),
        ("dim_category", "length", "length(category) > 150"),
        ("dim_merchant", "length", "length(merchant) > 255"),
        (
            "fact_transaction",
            "length",
            "length(installment_text) > 10 OR length(source_file) > 50",
        ),
        ("load_log", "status", "status NOT IN ('SUCESSO', 'PARCIAL', 'ERRO')"),
    ]
)


def reconcile_load_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each load log entry against the facts actually stored for that run."""
    return audits.reconcile_load_log(Star.from_folder(spark, data_dir))


RECONCILE_LOAD_LOG_SQL = """
SELECT load_id, status, rows_loaded, count(transaction_id) AS n_facts, coalesce(sum(amount_brl), 0) AS net,
    CASE WHEN rows_loaded IS NULL OR started_at IS NULL OR finished_at IS NULL THEN 'unknown'
        WHEN count(transaction_id) = rows_loaded THEN 'ok' ELSE 'mismatch' END AS verdict
FROM load_log LEFT JOIN fact_transaction ON loaded_at BETWEEN started_at AND finished_at
GROUP BY load_id, status, rows_loaded, started_at, finished_at
"""
