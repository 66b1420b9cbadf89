"""Queries that build and merge dimensions and resolve foreign keys for the lines in ``statement_lines``."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendstar.functions.calendar import DAY_NAMES, MONTH_NAMES
from spendstar.operators import dimensions
from spendstar.plans.combine import union_by_name, run_concurrently
from spendstar.plans.staging import materialize, materialize_with_metrics
from spendstar.queries.cleaning import CLEAN_LINES, clean_transactions
from spendstar.queries.sql_parts import union_all
from spendstar.schema import CARD, CATEGORY, DATE, DIMENSIONS, MERCHANT, Dimension
from spendstar.sources.tables import read_table, get_table_path

__all__ = [
    "build_dim_date",
    "build_dim_card",
    "build_dim_category",
    "build_dim_merchant",
    "assign_surrogate_keys",
    "merge_dim_date",
    "merge_dim_card",
    "merge_label_dimensions",
    "resolve_foreign_keys",
]

log = logging.getLogger(__name__)

_CALENDAR = f"""CAST(day(calendar_date) AS SMALLINT) AS day_no, CAST(month(calendar_date) AS SMALLINT) AS month_no,
    {list(MONTH_NAMES)}[month(calendar_date)] AS month_name, CAST(quarter(calendar_date) AS SMALLINT) AS quarter_no,
    CAST(year(calendar_date) AS SMALLINT) AS year_no, CAST(isodow(calendar_date) AS SMALLINT) AS weekday_no,
    {list(DAY_NAMES)}[isodow(calendar_date)] AS day_name, isodow(calendar_date) > 5 AS is_weekend"""


def _distinct_keys_sql(dimension: Dimension) -> str:
    keys_not_null = " AND ".join(f"{column} IS NOT NULL" for column in dimension.key)
    lines_sql = f"(SELECT *, purchase_date AS calendar_date FROM {CLEAN_LINES})"
    return f"(SELECT DISTINCT {', '.join(dimension.key)} FROM {lines_sql} WHERE {keys_not_null})"


def _surrogate_ids_sql(dimension: Dimension) -> str:
    key_cols = ", ".join(dimension.key)
    return f"SELECT row_number() OVER (ORDER BY {key_cols}) AS {dimension.id}, {key_cols} FROM {_distinct_keys_sql(dimension)}"


def _merged_dimension_sql(dimension: Dimension) -> str:
    key_cols = ", ".join(dimension.key)
    table = dimension.table
    id_col = dimension.id
    return f"""
SELECT {key_cols}, {id_col}, {id_col} AS old_id FROM {table}
UNION ALL
SELECT {key_cols}, (SELECT greatest(max({id_col}), 0) FROM {table}) + row_number() OVER (ORDER BY {key_cols}), NULL
FROM {_distinct_keys_sql(dimension)} ANTI JOIN {table} USING ({key_cols})
"""


def _materialize_natural_keys(
    spark: SparkSession, data_dir: str, *target_dimensions: Dimension
) -> DataFrame:
    """Materialize the natural keys of the cleaned lines so that several dimensions share one cleaning pass."""
    key_cols = [
        column for dimension in target_dimensions for column in dimension.staged_key
    ]
    return materialize(clean_transactions(spark, data_dir).select(key_cols))


def _write_merged_dimension(
    staged_df: DataFrame, data_dir: str, dimension: Dimension, keep_in: str | None
) -> DataFrame:
    existing_df = read_table(staged_df.sparkSession, data_dir, dimension.table)
    output_path = get_table_path(keep_in, dimension.table) if keep_in else None
    merged_df = materialize(
        dimensions.merge_dimension(existing_df, staged_df, dimension), output_path
    )
    return merged_df.select(
        *dict.fromkeys([*dimension.key, dimension.id, "old_id", *merged_df.columns])
    )


def build_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension for an initial load."""
    return dimensions.build_dim_date(clean_transactions(spark, data_dir))


BUILD_DIM_DATE_SQL = f"SELECT *, {_CALENDAR} FROM ({_surrogate_ids_sql(DATE)})"


def build_dim_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the card dimension for an initial load."""
    return dimensions.build_dim_card(clean_transactions(spark, data_dir))


BUILD_DIM_CARD_SQL = _surrogate_ids_sql(CARD)


def build_dim_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the category dimension for an initial load."""
    return dimensions.build_dim_category(clean_transactions(spark, data_dir))


BUILD_DIM_CATEGORY_SQL = _surrogate_ids_sql(CATEGORY)


def build_dim_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the merchant dimension for an initial load."""
    return dimensions.build_dim_merchant(clean_transactions(spark, data_dir))


BUILD_DIM_MERCHANT_SQL = _surrogate_ids_sql(MERCHANT)


def assign_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign initial-load surrogate keys to all four dimensions, each starting at 1 in natural key order."""
    staged_df = _materialize_natural_keys(spark, data_dir, *DIMENSIONS)

    def build_members(dimension: Dimension) -> DataFrame:
        first_key_col, *other_key_cols = dimension.key
        return dimensions.assign_surrogate_keys(staged_df, dimension).selectExpr(
            f"'{dimension.table}' AS dimension_name",
            f"{dimension.id} AS member_id",
            f"string({first_key_col}) AS member",
            *other_key_cols,
        )

    return union_by_name(
        run_concurrently(
            spark, (partial(build_members, dimension) for dimension in DIMENSIONS)
        )
    )


ASSIGN_SURROGATE_KEYS_SQL = union_all(
    f"""SELECT '{d.table}' AS dimension_name, {d.id} AS member_id, CAST({d.key[0]} AS VARCHAR) AS member,
    {"card_last4" if d == CARD else "NULL"} AS card_last4 FROM ({_surrogate_ids_sql(d)})"""
    for d in DIMENSIONS
)


def merge_dim_date(
    spark: SparkSession, data_dir: str, keep_in: str | None = None
) -> DataFrame:
    """Merge new purchase dates into the date dimension and write the full result."""
    return _write_merged_dimension(
        clean_transactions(spark, data_dir), data_dir, DATE, keep_in
    )


MERGE_DIM_DATE_SQL = f"SELECT *, {_CALENDAR} FROM ({_merged_dimension_sql(DATE)})"


def merge_dim_card(
    spark: SparkSession, data_dir: str, keep_in: str | None = None
) -> DataFrame:
    """Merge new cards into the card dimension and write the full result."""
    return _write_merged_dimension(
        clean_transactions(spark, data_dir), data_dir, CARD, keep_in
    )


MERGE_DIM_CARD_SQL = _merged_dimension_sql(CARD)


def merge_label_dimensions(
    spark: SparkSession, data_dir: str, keep_in: str | None = None
) -> DataFrame:
    """Merge new labels into the category and merchant dimensions and write the full results."""
    staged_df = _materialize_natural_keys(spark, data_dir, CATEGORY, MERCHANT)

    def merge_labels(dimension: Dimension) -> DataFrame:
        return _write_merged_dimension(
            staged_df, data_dir, dimension, keep_in
        ).selectExpr(
            f"'{dimension.table}' AS dimension_name",
            f"{dimension.key[0]} AS label",
            f"{dimension.id} AS member_id",
            "old_id",
        )

    return union_by_name(
        run_concurrently(
            spark, [partial(merge_labels, CATEGORY), partial(merge_labels, MERCHANT)]
        )
    )


MERGE_LABEL_DIMENSIONS_SQL = union_all(
    f"SELECT '{d.table}' AS dimension_name, {d.key[0]} AS label, {d.id} AS member_id, old_id FROM ({_merged_dimension_sql(d)})"
    for d in (CATEGORY, MERCHANT)
)


def resolve_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each cleaned line's foreign keys in the existing dimensions and log the unmatched line count."""
    dimension_dfs = {
        dimension: read_table(spark, data_dir, dimension.table)
        for dimension in DIMENSIONS
    }
    # The lookup scans the lines twice when a dimension is large, so materialize them to avoid cleaning twice.
    resolved_df = dimensions.resolve_foreign_keys(
        materialize(clean_transactions(spark, data_dir)), dimension_dfs
    )
    resolved_df, metrics = materialize_with_metrics(
        resolved_df.select(
            "source_file",
            "purchase_date",
            "amount_brl",
            *(d.id for d in DIMENSIONS),
            "rejected",
        ),
        n_lines=F.count("*"),
        n_rejected=F.count_if("rejected"),
    )
    level = logging.WARNING if metrics["n_rejected"] else logging.INFO
    log.log(
        level,
        "%(n_rejected)d of %(n_lines)d lines name a member that no dimension has.",
        metrics,
    )
    return resolved_df


RESOLVE_FOREIGN_KEYS_SQL = f"""
SELECT source_file, purchase_date, amount_brl, date_id, card_id, category_id, merchant_id,
    date_id IS NULL OR card_id IS NULL OR category_id IS NULL OR merchant_id IS NULL AS rejected
FROM {CLEAN_LINES}
LEFT JOIN dim_date ON calendar_date = purchase_date
LEFT JOIN dim_card USING (holder_name, card_last4)
LEFT JOIN dim_category USING (category)
LEFT JOIN dim_merchant USING (merchant)
"""
