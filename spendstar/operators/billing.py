"""Billing reports: billing lag, missing statements and redelivered statements.

A statement's month is the ``yyyy-MM`` of the due date that follows ``Fatura_`` in its file name. Facts
from files that don't match this pattern have no statement month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendstar.functions import measures as m
from spendstar.functions.calendar import month_index, format_month_index
from spendstar.plans.filters import filter_without_pushdown
from spendstar.plans.joins import join_derived
from spendstar.plans.staging import materialize_with_metrics
from spendstar.schema import RAW_FIELDS
from spendstar.star import Star


def source_file_prefix() -> Column:
    """Return the prefix of ``source_file`` that contains the statement month, if the name has one."""
    return F.substring("source_file", 1, len("Fatura_yyyy-MM")).alias("prefix")


def with_statement_month(groups: DataFrame) -> DataFrame:
    """Add the ``month`` index to rows grouped by ``source_file_prefix``, dropping those without a valid month."""
    valid_df = filter_without_pushdown(
        groups, F.col("prefix").rlike("Fatura_[0-9]{4}-(0[1-9]|1[0-2])")
    )
    return valid_df.withColumn(
        "month", month_index(F.substring_index("prefix", "_", -1).try_cast("date"))
    )


def billing_lag(star: Star) -> DataFrame:
    """Aggregate billed amounts by statement month and purchase month.

    Reports use the purchase month and bills use the statement month, so their totals differ. This table
    rolls up to either, and shows how long a month's spending keeps growing after the month ends.
    """
    return (
        star.cells("source_file", "year_month", "is_installment")
        .groupBy(source_file_prefix(), "year_month")
        .agg(
            m.n_transactions(),
            m.sum_where(f"{m.PURCHASE} AND NOT is_installment").alias("single_total"),
            m.sum_where(f"{m.PURCHASE} AND is_installment").alias("installment_total"),
            m.refunds(),
        )
        .transform(with_statement_month)
        .select(
            format_month_index(F.col("month")).alias("statement_month"),
            F.col("year_month").alias("purchase_month"),
            (F.col("month") - month_index(F.col("year_month").cast("date"))).alias(
                "months_later"
            ),
            "n_transactions",
            "single_total",
            "installment_total",
            "refunds",
        )
    )


def missing_statements(facts: DataFrame) -> DataFrame:
    """Find gaps in each card's monthly statements, from its first statement to the latest of any card.

    A gap may just mean the card was inactive. If ``n_open_plans`` is positive, however, installments
    were outstanding before the gap, so the next statement existed but was never loaded.
    """
    is_open_plan = m.is_purchase() & F.expr(
        "installment_no >= 1 AND installment_no < installment_count"
    )
    statements = facts.groupBy("card_id", source_file_prefix()).agg(
        F.count_if(is_open_plan).alias("n_open_plans")
    )
    statements, metrics = materialize_with_metrics(
        with_statement_month(statements), latest=F.max("month")
    )
    next_month = F.lead("month", default=(metrics["latest"] or 0) + 1)
    return (
        statements.withColumn(
            "next_month",
            next_month.over(Window.partitionBy("card_id").orderBy("month")),
        )
        .filter("next_month > month + 1")
        .select(
            "card_id",
            format_month_index(F.col("month") + 1).alias("first_missing"),
            format_month_index(F.col("next_month") - 1).alias("last_missing"),
            F.expr("next_month - month - 1 AS n_months"),
            "n_open_plans",
        )
    )


def resent_statements(lines: DataFrame) -> DataFrame:
    """Diff each redelivery of a statement against its first delivery, ignoring line order.

    A load that skips already loaded files matches them by name. This is safe for an ``identical`` copy,
    but for a ``changed`` one it misses the ``n_added`` lines and retains the ``n_dropped`` ones.
    """
    resent_files = (
        lines.groupBy("source_file")
        .agg(
            F.min("delivery_date").alias("first_delivery"),
            F.max("delivery_date").alias("last_delivery"),
        )
        .filter("first_delivery < last_delivery")
    )
    delivery_keys = ["source_file", "delivery_date", "first_delivery"]

    def first_delivery_count(count_col: str, *partition_cols: str) -> Column:
        """Return ``count_col`` from the first delivery. Each window partition has one row per delivery."""
        count_if_first = F.expr(f"if(delivery_date = first_delivery, {count_col}, 0)")
        return F.max(count_if_first).over(
            Window.partitionBy("source_file", *partition_cols)
        )

    return (
        join_derived(lines, resent_files, ["source_file"])
        .groupBy(*delivery_keys, *RAW_FIELDS)
        .agg(F.count("*").alias("n"))
        .withColumn("n_kept", F.least("n", first_delivery_count("n", *RAW_FIELDS)))
        .groupBy(*delivery_keys)
        .agg(F.sum("n").alias("n_lines"), F.sum("n_kept").alias("n_kept"))
        .withColumns(
            {
                "n_added": F.expr("n_lines - n_kept"),
                "n_dropped": first_delivery_count("n_lines") - F.col("n_kept"),
            }
        )
        .filter("delivery_date > first_delivery")
        .selectExpr(
            "* EXCEPT (n_kept)",
            "if(n_added + n_dropped = 0, 'identical', 'changed') AS verdict",
        )
    )
