"""Profiling, referential integrity and load reconciliation checks for the warehouse."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from spendstar.dictionary import COLUMN_DOCS
from spendstar.functions import measures as m
from spendstar.functions.money import coalesce_zero
from spendstar.plans.combine import union_by_name
from spendstar.plans.ordering import PARTITION, add_running_totals, with_position
from spendstar.plans.staging import materialize
from spendstar.schema import (
    CARD,
    CATEGORY,
    DATE,
    DIMENSIONS,
    FACT_TABLE,
    LOAD_LOG_TABLE,
    MERCHANT,
    STAR_TABLES,
    TABLE_SCHEMAS,
    get_id_column,
)
from spendstar.star import Star

ROW_COUNT_COLUMNS = {
    DATE.table: "n_dates",
    CARD.table: "n_cards",
    CATEGORY.table: "n_categories",
    MERCHANT.table: "n_merchants",
    FACT_TABLE: "n_facts",
}


def table_profiles(star: Star, tables: Iterable[str] = STAR_TABLES) -> DataFrame:
    """Profile each table for comparing copies: row count, id range, null count, text length and net amount."""

    def profile_table(table: str) -> DataFrame:
        schema = TABLE_SCHEMAS[table]
        null_count_sql = " + ".join(
            f"count_if({name} IS NULL)" for name in schema.names
        )
        length_exprs = [
            f"coalesce(sum(length({f.name})), 0)"
            for f in schema
            if isinstance(f.dataType, StringType)
        ]
        return star.table(table).selectExpr(
            f"'{table}' AS table_name",
            "count(*) AS n_rows",
            f"min({get_id_column(table)}) AS min_id",
            f"max({get_id_column(table)}) AS max_id",
            f"{null_count_sql} AS n_nulls",
            f"{' + '.join(length_exprs)} AS text_length",
            f"CAST({'sum(amount_brl)' if table == FACT_TABLE else 'NULL'} AS decimal(22, 2)) AS net",
        )

    return union_by_name(map(profile_table, tables))


def _data_dictionary_entry(table: str, column_no: int, field: StructField) -> Column:
    """Build an aggregate over ``table`` that returns one ``data_dictionary`` row as a struct."""
    column_doc = COLUMN_DOCS[table][field.name]
    is_string = isinstance(field.dataType, StringType)
    string_col, range_col = (
        (F.col(field.name), F.lit(None))
        if is_string
        else (F.lit(None), F.col(field.name))
    )
    return F.struct(
        F.lit(table).alias("table_name"),
        F.lit(column_no).alias("column_no"),
        F.lit(field.name).alias("column_name"),
        F.lit(field.dataType.simpleString()).alias("data_type"),
        F.lit(column_doc.required).alias("required"),
        F.lit(column_doc.raw_field).cast("string").alias("raw_field"),
        F.lit(column_doc.meaning).alias("meaning"),
        F.count("*").alias("n_rows"),
        F.count_if(F.isnull(field.name)).alias("n_nulls"),
        F.min(range_col).cast("string").alias("lowest"),
        F.max(range_col).cast("string").alias("highest"),
        F.max(F.length(string_col)).alias("longest_text"),
    )


def data_dictionary(star: Star) -> DataFrame:
    """Return each column's description with its null count and its value range or maximum string length.

    Each table is scanned once. Nulls in a ``required`` column indicate a corrupt table.
    """

    def describe_columns(table: str) -> DataFrame:
        entries = (
            _data_dictionary_entry(table, column_no, field)
            for column_no, field in enumerate(TABLE_SCHEMAS[table], start=1)
        )
        return (
            star.table(table)
            .agg(F.array(*entries).alias("entries"))
            .select(F.inline("entries"))
        )

    return union_by_name(map(describe_columns, COLUMN_DOCS))


def table_row_counts(star: Star) -> DataFrame:
    """Count the rows in each of the five star tables. Parquet provides this without reading any column."""
    return table_profiles(star).select("table_name", "n_rows").orderBy("table_name")


def warehouse_size(star: Star) -> DataFrame:
    """Return one row with each table's row count and the ``net`` of all facts, or 0 if there are none."""
    counts = (
        f"max(n_rows) FILTER (WHERE table_name = '{table}') AS {alias}"
        for table, alias in ROW_COUNT_COLUMNS.items()
    )
    return table_profiles(star).agg(
        *map(F.expr, counts), coalesce_zero(F.max("net")).alias("net")
    )


def orphan_keys(star: Star) -> DataFrame:
    """For each foreign key, count the facts with no matching dimension row.

    Facts are pre-aggregated by id, so each check reads one column and joins one row per id.
    """
    return union_by_name(
        star.group_by(dimension.id)
        .agg(m.n_transactions())
        .join(star.members(dimension), dimension.id, "left_anti")
        .selectExpr(
            f"'{dimension.id}' AS key_column",
            "coalesce(sum(n_transactions), 0) AS n_orphans",
        )
        for dimension in DIMENSIONS
    )


def orphan_facts(star: Star) -> DataFrame:
    """Return the facts with any unmatched foreign key, listing those key columns in ``missing_keys``."""
    missing_keys_sql = ", ".join(
        f"if(lacks_{d.id}, '{d.id}', NULL)" for d in DIMENSIONS
    )
    return (
        star.flag_orphans(star.facts, *DIMENSIONS)
        .filter(" OR ".join(f"lacks_{d.id}" for d in DIMENSIONS))
        .selectExpr(
            *TABLE_SCHEMAS[FACT_TABLE].names,
            f"concat_ws(',', {missing_keys_sql}) AS missing_keys",
        )
    )


def source_file_summary(star: Star) -> DataFrame:
    """Return the fact count, net amount, and first and last purchase date for each source file."""
    return (
        star.cells("source_file", "calendar_date")
        .groupBy("source_file")
        .agg(
            m.n_transactions(),
            m.net(),
            F.min("calendar_date").alias("first_date"),
            F.max("calendar_date").alias("last_date"),
        )
        .orderBy(F.asc_nulls_last("source_file"))
    )


def refund_check(star: Star) -> DataFrame:
    """Count and sum the negative amounts. A count of zero suggests that a load dropped their signs."""
    return star.cells(where=m.is_refund()).agg(m.n_refunds(), m.refunds())


def reconcile_load_log(star: Star) -> DataFrame:
    """Compare each logged run's ``rows_loaded`` with the facts whose ``loaded_at`` falls within the run.

    To avoid a range join on intervals that may overlap, run boundaries and facts are merged into one
    timeline. A run's fact count is the running total at its end minus the running total at its start.
    """
    runs = star.table(LOAD_LOG_TABLE)
    fact_totals = star.facts.groupBy(F.col("loaded_at").alias("moment")).agg(
        F.lit(0).alias("side"),
        F.count("*").alias("n"),
        F.sum("amount_brl").alias("amount"),
    )
    run_bounds = runs.filter("started_at <= finished_at").selectExpr(
        "load_id",
        "stack(2, started_at, -1, finished_at, 1) AS (moment, side)",
        "0L AS n",
        "0 AS amount",
    )
    # Equal-sized range partitions avoid skew even if most runs share a start time.
    timeline = add_running_totals(
        materialize(
            with_position(
                union_by_name([fact_totals, run_bounds]).repartitionByRange(
                    "moment", "side", "load_id"
                )
            )
        ),
        groups=[],
        band=F.col(PARTITION),
        order=["moment", "side"],
        totals={"n_so_far": "n", "amount_so_far": "amount"},
    )
    run_totals = (
        timeline.filter("side != 0")
        .groupBy("load_id")
        .agg(
            F.expr("sum(side * n_so_far) AS n_facts"),
            F.expr("sum(if(side > 0, amount_so_far, -amount_so_far)) AS net"),
        )
    )
    verdict = (
        F.when(
            F.expr("rows_loaded IS NULL OR started_at IS NULL OR finished_at IS NULL"),
            "unknown",
        )
        .when(F.col("n_facts") == F.col("rows_loaded"), "ok")
        .otherwise("mismatch")
    )
    return (
        runs.join(run_totals, "load_id", "left")
        .fillna({"n_facts": 0})
        .select(
            "load_id",
            "status",
            "rows_loaded",
            "n_facts",
            coalesce_zero("net").alias("net"),
            verdict.alias("verdict"),
        )
    )
