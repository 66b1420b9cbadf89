"""Dashboard panel queries, computed for all selections at once.

Each panel takes the result of ``apply_selection`` and returns ``selection_id`` as its first column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendstar.functions import measures as m
from spendstar.functions.money import format_brazilian_number, coalesce_zero, format_brl
from spendstar.operators.selection import SelectedFacts, apply_selection
from spendstar.plans.joins import join_derived
from spendstar.plans.ordering import top_n_per_group
from spendstar.plans.sizing import repartition_by_row_count
from spendstar.plans.staging import materialize, materialize_with_metrics
from spendstar.schema import CARD

FEWEST_MERCHANTS = 5
DEFAULT_MERCHANTS = 10
MOST_MERCHANTS = 30
_MATRIX_ROW_KEY = "selection_id", "card_label"


def _share_of_selection(column: str) -> Column:
    """Return the unrounded percentage of the selection total. Intended for panels with few rows per selection."""
    return (
        F.col(column).cast("double")
        * 100
        / F.sum(column).over(Window.partitionBy("selection_id"))
    )


def format_report(
    report_df: DataFrame, amounts: Sequence[str] = (), counts: Sequence[str] = ()
) -> DataFrame:
    """Format amount and count columns as pt-BR strings (``R$ 1.234,56`` and ``1.234``), preserving nulls."""
    return report_df.withColumns(
        {col: format_brl(col) for col in amounts}
        | {col: format_brazilian_number(col, places=0) for col in counts}
    )


def panel_kpis(selected: SelectedFacts) -> DataFrame:
    """Compute the KPIs for each selection, returning zeros for selections with no matching facts."""
    kpis_df = selected.group_by().agg(
        m.n_transactions(),
        m.n_purchases(),
        m.n_refunds(),
        m.purchases(),
        m.refunds(),
        m.net(),
    )
    return (
        selected.selections.select("selection_id")
        .join(kpis_df, "selection_id", "left")
        .fillna({"n_transactions": 0, "n_purchases": 0, "n_refunds": 0})
        .withColumns(
            {name: coalesce_zero(name) for name in ("purchases", "refunds", "net")}
        )
        .withColumn(
            "avg_ticket",
            F.expr("coalesce(double(try_divide(purchases, n_purchases)), 0)"),
        )
    )


def panel_kpi_text(selected: SelectedFacts) -> DataFrame:
    """Format the KPIs for display, with refunds as absolute values."""
    kpis_df = panel_kpis(selected).selectExpr(
        "selection_id",
        "n_transactions AS transactions_text",
        "purchases AS purchases_text",
        "abs(refunds) AS refunds_text",
        "net AS net_text",
        "purchases / greatest(n_purchases, 1) AS avg_ticket_text",
    )
    amount_cols = ["purchases_text", "refunds_text", "net_text", "avg_ticket_text"]
    return format_report(kpis_df, amount_cols, counts=["transactions_text"])


def panel_monthly(selected: SelectedFacts) -> DataFrame:
    """Aggregate purchases and refunds by month."""
    return (
        selected.group_by("year_month")
        .agg(m.purchases(), m.refunds())
        .orderBy("selection_id", "year_month")
    )


def panel_top_categories(selected: SelectedFacts, n: int = 8) -> DataFrame:
    """Return the top ``n`` categories by spend. Percentages cover only those returned and sum to 100."""
    totals_df = selected.group_by("category", where=m.is_purchase()).agg(m.purchases())
    top_df = top_n_per_group(
        totals_df, ["selection_id"], [F.desc("purchases"), "category"], n
    ).drop("place")
    return top_df.withColumn("pct_of_shown", _share_of_selection("purchases"))


def panel_cards(selected: SelectedFacts) -> DataFrame:
    """Aggregate purchases for each card with at least one selected fact."""
    return (
        selected.group_by("card_label")
        .agg(m.purchases(), m.n_purchases())
        .orderBy("selection_id", F.desc_nulls_first("purchases"), "card_label")
    )


def panel_payment_mix(selected: SelectedFacts) -> DataFrame:
    """Compare single-payment and installment purchases, with their shares by count and by value."""
    return (
        selected.group_by("is_installment", where=m.is_purchase())
        .agg(m.n_purchases(), m.purchases())
        .select(
            "selection_id",
            F.when(F.col("is_installment"), "Parcelado")
            .otherwise("À vista")
            .alias("payment_type"),
            "n_purchases",
            "purchases",
            _share_of_selection("n_purchases").alias("pct_of_count"),
            _share_of_selection("purchases").alias("pct_of_value"),
        )
    )


def panel_top_merchants(selected: SelectedFacts) -> DataFrame:
    """Return each selection's top merchants by spend, with ``top_n`` clamped to the dashboard's limits."""
    totals_df = selected.group_by("merchant", where=m.is_purchase()).agg(
        m.purchases(), m.n_purchases()
    )
    return (
        top_n_per_group(
            totals_df,
            ["selection_id"],
            [F.desc("purchases"), "merchant"],
            MOST_MERCHANTS,
        )
        .join(selected.selections, "selection_id")
        .filter(
            f"place <= greatest(coalesce(top_n, {DEFAULT_MERCHANTS}), {FEWEST_MERCHANTS})"
        )
        .select(*totals_df.columns)
    )


def panel_weekday(selected: SelectedFacts) -> DataFrame:
    """Aggregate purchases by day of the week, starting on Monday."""
    return (
        selected.group_by("weekday_no", "day_name", where=m.is_purchase())
        .agg(m.n_purchases(), m.purchases())
        .orderBy("selection_id", "weekday_no")
    )


def panel_card_month_matrix(selected: SelectedFacts) -> DataFrame:
    """Build the purchase heat map, with a row for every combination of card and month in a selection.

    Each card's monthly totals are collected into a map, which is looked up for each month in the
    selection. Both collections are bounded by the number of months. The data is partitioned by card
    and sized for the dense matrix, so ``pivot_heat_map`` can pivot within each partition.
    """
    totals_df, metrics = materialize_with_metrics(
        selected.group_by("card_label", "year_month").agg(m.purchases()),
        height=F.approx_count_distinct(F.xxhash64(*_MATRIX_ROW_KEY)),
        width=F.approx_count_distinct("year_month"),
    )
    months_df = totals_df.groupBy("selection_id").agg(
        F.collect_set("year_month").alias("months")
    )
    partitioned_df = repartition_by_row_count(
        totals_df, _MATRIX_ROW_KEY, metrics["height"] * metrics["width"]
    )
    cards_df = partitioned_df.groupBy(*_MATRIX_ROW_KEY).agg(
        F.map_from_entries(F.collect_list(F.struct("year_month", "purchases"))).alias(
            "by_month"
        )
    )
    return (
        join_derived(cards_df, months_df, ["selection_id"])
        .withColumn("year_month", F.explode("months"))
        .withColumn(
            "purchases", coalesce_zero(F.try_element_at("by_month", "year_month"))
        )
        .select(*totals_df.columns)
    )


def pivot_heat_map(matrix_df: DataFrame, selection_id: int | None = None) -> DataFrame:
    """Pivot the heat map to one column per month present, ascending, optionally filtering to one selection."""
    if selection_id is not None:
        matrix_df = matrix_df.filter(F.col("selection_id") == selection_id)
    months = sorted(
        row.year_month for row in matrix_df.select("year_month").distinct().collect()
    )
    return (
        matrix_df.groupBy(*_MATRIX_ROW_KEY)
        .pivot("year_month", months)
        .agg(F.max("purchases"))
    )


def _refunds_by(selected: SelectedFacts, column: str) -> DataFrame:
    return (
        selected.refunds_by(column)
        .agg(m.n_refunds(), m.refunds())
        .withColumn("refunds_abs", F.abs("refunds"))
        .orderBy("selection_id", "refunds", column)
    )


def panel_refunds_by_card(selected: SelectedFacts) -> DataFrame:
    """Aggregate refunds by card, ignoring the selection's category filter."""
    return _refunds_by(selected, "card_label")


def panel_refunds_by_category(selected: SelectedFacts) -> DataFrame:
    """Aggregate refunds by category, ignoring the selection's category filter."""
    return _refunds_by(selected, "category")


def _get_latest_transactions(selected: SelectedFacts, n: int) -> DataFrame:
    label_cols = (
        "calendar_date",
        *CARD.key,
        "category",
        "merchant",
        "installment_text",
    )
    transactions_df = selected.rows(
        "transaction_id", *label_cols, "amount_brl", "amount_usd", "fx_rate", few=True
    )
    return top_n_per_group(
        transactions_df,
        ["selection_id"],
        [F.desc("calendar_date"), F.desc("transaction_id")],
        n,
    )


def panel_transactions(selected: SelectedFacts, n: int = 500) -> DataFrame:
    """Return the latest ``n`` transactions per selection, breaking ties within a day by highest id.

    To avoid joining and sorting the full history, daily counts are used to find the most recent date
    range with at least ``2 * n`` facts, and only that range is read in detail. If missing cards or
    merchants leave fewer than ``n`` rows, the selection falls back to its full date range.
    """
    date_desc_window = Window.partitionBy("selection_id").orderBy(
        F.desc("calendar_date")
    )
    start_dates_df = (
        selected.most_facts_per_day()
        .withColumn("n_since", F.sum("n").over(date_desc_window))
        .filter(F.col("n_since") >= 2 * n)
        .groupBy("selection_id")
        .agg(F.max("calendar_date").alias("start"))
    )
    selections_df = materialize(
        selected.selections.join(start_dates_df, "selection_id", "left")
    )
    recent = apply_selection(
        selected.star,
        selections_df.withColumn("date_from", F.coalesce("start", "date_from")),
    )
    latest_df = materialize(_get_latest_transactions(recent, n))

    complete_df = latest_df.filter(F.col("place") == n).select("selection_id")
    incomplete_df = selections_df.filter("start IS NOT NULL").join(
        complete_df, "selection_id", "left_anti"
    )
    if not incomplete_df.isEmpty():
        fallback_df = _get_latest_transactions(
            apply_selection(selected.star, incomplete_df), n
        )
        latest_df = latest_df.join(
            incomplete_df, "selection_id", "left_anti"
        ).unionByName(fallback_df)
    return latest_df.drop("place")
