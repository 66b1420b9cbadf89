"""Rollup cells: partial aggregates of facts that can be re-aggregated any number of times.

A cell summarizes ``n_facts`` facts whose amounts have the same sign. ``amount_brl`` is their sum, and
``lowest`` and ``highest`` are their minimum and maximum. Because signs are never mixed,
``amount_brl > 0`` selects purchases from both cells and facts.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendstar.schema import TOTAL


def to_rollup_cells(facts: DataFrame) -> DataFrame:
    """Convert each fact to a cell with transaction type flags. A ``1/1`` installment plan is not a split payment."""
    return facts.selectExpr(
        "*",
        "1L AS n_facts",
        "amount_brl AS lowest",
        "amount_brl AS highest",
        "installment_no IS NOT NULL AS is_installment",
        "installment_count > 1 AS is_split_payment",
        "amount_usd IS NOT NULL AS is_in_dollars",
    )


def aggregate_cells(cells: DataFrame, grain: Iterable[str]) -> DataFrame:
    """Aggregate cells by the ``grain`` columns and the sign of the amount."""
    return (
        cells.groupBy(
            *dict.fromkeys(grain), F.signum("amount_brl").cast("byte").alias("_sign")
        )
        .agg(
            F.sum("n_facts").alias("n_facts"),
            F.sum("amount_brl").cast(TOTAL).alias("amount_brl"),
            F.min("lowest").alias("lowest"),
            F.max("highest").alias("highest"),
        )
        .drop("_sign")
    )
