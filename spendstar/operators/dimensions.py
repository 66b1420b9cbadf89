"""Dimensional modelling: build dimensions, assign surrogate keys and resolve foreign keys for staged rows.

Dimensions are append-only. Natural keys are matched exactly, and surrogate keys never change once assigned.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendstar.functions.calendar import calendar_attributes
from spendstar.plans.joins import join_lookups, prefilter_by_keys
from spendstar.plans.ordering import add_global_row_number
from spendstar.schema import (
    CARD,
    CATEGORY,
    DATE,
    MERCHANT,
    STAGED_COLUMNS,
    TABLE_SCHEMAS,
    Dimension,
)
from spendstar.sources.tables import create_empty_df
from spendstar.star import Star


def _with_natural_key(staged: DataFrame, dimension: Dimension) -> DataFrame:
    """Rename the staged key columns to match the dimension and drop rows with a null in any of them."""
    column_mapping = dict(zip(dimension.staged_key, dimension.key, strict=True))
    return staged.withColumnsRenamed(column_mapping).dropna(subset=dimension.key)


def assign_surrogate_keys(
    staged: DataFrame,
    dimension: Dimension,
    existing_df: DataFrame | None = None,
    first_id: int = 1,
) -> DataFrame:
    """Return the surrogate key, natural key and ``is_new`` flag for each distinct member in ``staged``.

    Members in ``existing_df`` keep their ids. New members get consecutive ids from ``first_id`` in
    natural key order, so the result doesn't depend on input order or partitioning.
    """
    if existing_df is None:
        existing_df = create_empty_df(
            staged.sparkSession, TABLE_SCHEMAS[dimension.table]
        )
    key_cols = list(dimension.key)
    incoming_df = _with_natural_key(staged, dimension)
    existing_df = prefilter_by_keys(existing_df, incoming_df, key_cols)
    # A single aggregation deduplicates and matches incoming to existing keys, avoiding a skewed join.
    members_df = (
        incoming_df.selectExpr(
            *key_cols, "CAST(NULL AS bigint) AS old_id", "true AS is_named"
        )
        .union(existing_df.selectExpr(*key_cols, dimension.id, "false"))
        .groupBy(*key_cols)
        .agg(F.min("old_id").alias("old_id"), F.max("is_named").alias("is_named"))
        .filter("is_named")
        .drop("is_named")
    )
    numbered_df = add_global_row_number(
        members_df, [F.asc_nulls_first("old_id"), *key_cols], "new_id", first_id
    )
    return numbered_df.selectExpr(
        f"coalesce(old_id, new_id) AS {dimension.id}",
        *key_cols,
        "old_id IS NULL AS is_new",
    )


def select_new_rows(members_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the dimension rows to insert, given the output of ``assign_surrogate_keys``."""
    new_df = members_df.filter("is_new").drop("is_new")
    return (
        new_df.withColumns(calendar_attributes("calendar_date"))
        if dimension == DATE
        else new_df
    )


def build_dim_date(staged: DataFrame) -> DataFrame:
    """Build the date dimension from distinct staged dates, with calendar attributes. Gaps are not filled."""
    return select_new_rows(assign_surrogate_keys(staged, DATE), DATE)


def build_dim_card(staged: DataFrame) -> DataFrame:
    """Build the card dimension from distinct pairs of holder name and last four digits."""
    return select_new_rows(assign_surrogate_keys(staged, CARD), CARD)


def build_dim_category(staged: DataFrame) -> DataFrame:
    """Build the category dimension from distinct staged categories."""
    return select_new_rows(assign_surrogate_keys(staged, CATEGORY), CATEGORY)


def build_dim_merchant(staged: DataFrame) -> DataFrame:
    """Build the merchant dimension, with one row per distinct spelling."""
    return select_new_rows(assign_surrogate_keys(staged, MERCHANT), MERCHANT)


def merge_dimension(
    existing_df: DataFrame, staged: DataFrame, dimension: Dimension
) -> DataFrame:
    """Append new members from ``staged`` to ``existing_df``, with ``old_id`` null on the new rows."""
    max_id = existing_df.agg(F.max(dimension.id)).first()[0]
    members_df = assign_surrogate_keys(
        staged, dimension, existing_df, max(max_id or 0, 0) + 1
    )
    retained_df = existing_df.withColumn("old_id", F.col(dimension.id))
    return retained_df.unionByName(
        select_new_rows(members_df, dimension), allowMissingColumns=True
    )


def attach_surrogate_keys(
    staged: DataFrame, dim_dfs: Mapping[Dimension, DataFrame], how: str = "inner"
) -> DataFrame:
    """Join each dimension's surrogate key onto the staged rows. Each table must be unique on its natural key."""
    lookups = [
        (
            dim_df.select(dimension.id, *dimension.key).toDF(
                dimension.id, *dimension.staged_key
            ),
            dimension.staged_key,
        )
        for dimension, dim_df in dim_dfs.items()
    ]
    return join_lookups(staged, lookups, how)


def resolve_foreign_keys(
    staged: DataFrame, dim_dfs: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Look up foreign keys in the existing dimensions. Unmatched rows get a null id and are flagged ``rejected``.

    Duplicate natural keys in a dimension resolve to the lowest id, so the join never fans out.
    """
    deduped_dfs = {
        dimension: dim_df.groupBy(*dimension.key).agg(
            F.min(dimension.id).alias(dimension.id)
        )
        for dimension, dim_df in dim_dfs.items()
    }
    any_key_null = " OR ".join(f"{dimension.id} IS NULL" for dimension in dim_dfs)
    return attach_surrogate_keys(staged, deduped_dfs, "left").withColumn(
        "rejected", F.expr(any_key_null)
    )


def denormalize_facts(star: Star, facts_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Join facts to their dimensions and select ``extra_cols`` followed by the staged columns."""
    joined_df = star.describe(
        facts_df, *DATE.key, *CARD.key, *CATEGORY.key, *MERCHANT.key
    )
    return joined_df.withColumnRenamed("calendar_date", "purchase_date").select(
        *extra_cols, *STAGED_COLUMNS
    )
