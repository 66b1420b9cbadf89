"""Queries for the dashboard's filter options and its panel data for each row of ``dashboard_selections``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendstar.jobs import publish
from spendstar.operators import panels, reports, selection
from spendstar.plans.combine import union_by_name
from spendstar.plans.staging import create_scratch_dir
from spendstar.queries.sql_parts import (
    CARD_LABEL,
    N_PURCHASES,
    N_REFUNDS,
    PURCHASES,
    REFUNDS,
    YEAR_MONTH,
    format_brl_sql,
    rounded_ratio_sql,
    format_thousands_sql,
    union_all,
)
from spendstar.sources.tables import read_table
from spendstar.star import Star

__all__ = [
    "card_options",
    "category_options",
    "date_bounds",
    "filter_options",
    "apply_selection",
    "panel_kpis",
    "panel_kpi_text",
    "panel_monthly",
    "panel_top_categories",
    "panel_cards",
    "panel_payment_mix",
    "panel_top_merchants",
    "panel_weekday",
    "panel_card_month_matrix",
    "panel_card_month_wide",
    "panel_refunds_by_card",
    "panel_refunds_by_category",
    "panel_transactions",
    "refresh_dashboard",
]


def _read_selections(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dashboard_selections")


def _get_selected_facts(spark: SparkSession, data_dir: str) -> selection.SelectedFacts:
    return selection.apply_selection(
        Star.from_folder(spark, data_dir), _read_selections(spark, data_dir)
    )


_IN_ANY_CATEGORY = f"""(
SELECT *, {CARD_LABEL} AS card_label, {YEAR_MONTH} AS year_month
FROM fact_transaction JOIN dim_date USING (date_id) JOIN dim_card USING (card_id)
JOIN dashboard_selections ON (coalesce(len(card_labels), 0) = 0 OR list_contains(card_labels, {CARD_LABEL}))
    AND coalesce(calendar_date >= date_from, true) AND coalesce(calendar_date <= date_to, true)
)"""
_SELECTED = f"""(
FROM {_IN_ANY_CATEGORY} JOIN dim_category USING (category_id)
WHERE coalesce(len(categories), 0) = 0 OR list_contains(categories, category)
)"""


def card_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the options for the card filter."""
    return selection.card_options(Star.from_folder(spark, data_dir))


CARD_OPTIONS_SQL = f"""
SELECT row_number() OVER (ORDER BY holder_name, card_last4, card_id) AS option_no, *, {CARD_LABEL} AS card_label
FROM dim_card
"""


def category_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the options for the category filter."""
    return selection.category_options(Star.from_folder(spark, data_dir))


CATEGORY_OPTIONS_SQL = "SELECT row_number() OVER (ORDER BY category, category_id) AS option_no, * FROM dim_category"


def date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date filter's bounds: the earliest and latest transaction dates."""
    return reports.date_bounds(Star.from_folder(spark, data_dir))


DATE_BOUNDS_SQL = """
SELECT min(calendar_date) AS first_date, max(calendar_date) AS last_date
FROM dim_date SEMI JOIN fact_transaction USING (date_id)
"""


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the card, category and date filter options in one DataFrame."""
    return selection.filter_options(Star.from_folder(spark, data_dir))


FILTER_OPTIONS_SQL = f"""
SELECT 'card' AS kind, option_no, card_id AS option_id, card_label AS label FROM ({CARD_OPTIONS_SQL})
UNION ALL SELECT 'category', * FROM ({CATEGORY_OPTIONS_SQL})
UNION ALL SELECT 'period', unnest([1, 2]), NULL, CAST(unnest([first_date, last_date]) AS VARCHAR)
FROM ({DATE_BOUNDS_SQL})
"""


def apply_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact rows that match each selection's filters."""
    return _get_selected_facts(spark, data_dir).rows(
        "transaction_id", "calendar_date", "card_label", "category", "amount_brl"
    )


APPLY_SELECTION_SQL = f"""
SELECT selection_id, transaction_id, calendar_date, card_label, category, amount_brl FROM {_SELECTED}
"""


def panel_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the KPIs for each selection."""
    return panels.panel_kpis(_get_selected_facts(spark, data_dir))


PANEL_KPIS_SQL = f"""
SELECT selection_id, count(transaction_id) AS n_transactions, {N_PURCHASES} AS n_purchases, {N_REFUNDS} AS n_refunds,
    coalesce({PURCHASES}, 0) AS purchases, coalesce({REFUNDS}, 0) AS refunds, coalesce(sum(amount_brl), 0) AS net,
    coalesce(avg(amount_brl) FILTER (amount_brl > 0), 0) AS avg_ticket
FROM dashboard_selections LEFT JOIN {_SELECTED} USING (selection_id) GROUP BY ALL
"""


def panel_kpi_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each selection's KPIs as text in Brazilian number format."""
    return panels.panel_kpi_text(_get_selected_facts(spark, data_dir))


PANEL_KPI_TEXT_SQL = f"""
SELECT selection_id, {format_thousands_sql("n_transactions")} AS transactions_text,
    'R$ ' || {format_brl_sql("purchases")} AS purchases_text, 'R$ ' || {format_brl_sql("abs(refunds)")} AS refunds_text,
    'R$ ' || {format_brl_sql("net")} AS net_text,
    'R$ ' || {format_brl_sql(rounded_ratio_sql("purchases", "greatest(n_purchases, 1)"))} AS avg_ticket_text
FROM ({PANEL_KPIS_SQL})
"""


def panel_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate purchases and refunds by month for each selection."""
    return panels.panel_monthly(_get_selected_facts(spark, data_dir))


PANEL_MONTHLY_SQL = f"""
SELECT selection_id, year_month, {PURCHASES} AS purchases, {REFUNDS} AS refunds FROM {_SELECTED}
GROUP BY ALL ORDER BY selection_id, year_month
"""


def panel_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each selection's top eight categories by spend, with each one's share of their combined total."""
    return panels.panel_top_categories(_get_selected_facts(spark, data_dir))


PANEL_TOP_CATEGORIES_SQL = f"""
SELECT *, 100 * purchases / sum(purchases) OVER (PARTITION BY selection_id) AS pct_of_shown
FROM (
    SELECT selection_id, category, sum(amount_brl) AS purchases
    FROM {_SELECTED} WHERE amount_brl > 0 GROUP BY selection_id, category
    QUALIFY row_number() OVER (PARTITION BY selection_id ORDER BY purchases DESC, category) <= 8
)
"""


def panel_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate purchases by card for each selection."""
    return panels.panel_cards(_get_selected_facts(spark, data_dir))


PANEL_CARDS_SQL = f"""
SELECT selection_id, card_label, {PURCHASES} AS purchases, {N_PURCHASES} AS n_purchases FROM {_SELECTED}
GROUP BY ALL ORDER BY selection_id, purchases DESC NULLS FIRST, card_label
"""


def panel_payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare single-payment and installment purchases for each selection."""
    return panels.panel_payment_mix(_get_selected_facts(spark, data_dir))


PANEL_PAYMENT_MIX_SQL = f"""
SELECT *, 100 * n_purchases / sum(n_purchases) OVER whole AS pct_of_count,
    100 * purchases / sum(purchases) OVER whole AS pct_of_value
FROM (
    SELECT selection_id, if(installment_no IS NULL, 'À vista', 'Parcelado') AS payment_type,
        count(*) AS n_purchases, sum(amount_brl) AS purchases
    FROM {_SELECTED} WHERE amount_brl > 0 GROUP BY ALL
)
WINDOW whole AS (PARTITION BY selection_id)
"""


def panel_top_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top merchants by spend, limited by each selection's ``top_n``."""
    return panels.panel_top_merchants(_get_selected_facts(spark, data_dir))


PANEL_TOP_MERCHANTS_SQL = f"""
SELECT * EXCLUDE (top_n)
FROM (
    SELECT selection_id, top_n, merchant, sum(amount_brl) AS purchases, count(*) AS n_purchases
    FROM {_SELECTED} JOIN dim_merchant USING (merchant_id) WHERE amount_brl > 0 GROUP BY ALL
)
QUALIFY row_number() OVER (PARTITION BY selection_id ORDER BY purchases DESC, merchant)
    <= least(greatest(coalesce(top_n, 10), 5), 30)
"""


def panel_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate purchases by day of the week for each selection."""
    return panels.panel_weekday(_get_selected_facts(spark, data_dir))


PANEL_WEEKDAY_SQL = f"""
SELECT selection_id, weekday_no, day_name, count(*) AS n_purchases, sum(amount_brl) AS purchases
FROM {_SELECTED} WHERE amount_brl > 0 GROUP BY ALL ORDER BY selection_id, weekday_no
"""


def panel_card_month_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each selection's card-by-month heat map in long format, filling missing cells with zero."""
    return panels.panel_card_month_matrix(_get_selected_facts(spark, data_dir))


PANEL_CARD_MONTH_MATRIX_SQL = f"""
WITH cells AS (SELECT selection_id, card_label, year_month, {PURCHASES} AS total FROM {_SELECTED} GROUP BY ALL)
SELECT selection_id, card_label, year_month, coalesce(total, 0) AS purchases
FROM (SELECT DISTINCT selection_id, card_label FROM cells)
JOIN (SELECT DISTINCT selection_id, year_month FROM cells) USING (selection_id)
LEFT JOIN cells USING (selection_id, card_label, year_month)
"""


def panel_card_month_wide(
    spark: SparkSession, data_dir: str, selection_id: int | None = None
) -> DataFrame:
    """Pivot the heat map to one column per month. Months absent from a selection are null for its cards."""
    return panels.pivot_heat_map(panel_card_month_matrix(spark, data_dir), selection_id)


PANEL_CARD_MONTH_WIDE_SQL = (
    f"PIVOT ({PANEL_CARD_MONTH_MATRIX_SQL}) ON year_month USING max(purchases)"
)

_REFUND_FIGURES = (
    "count(*) AS n_refunds, sum(amount_brl) AS refunds, -sum(amount_brl) AS refunds_abs"
)


def panel_refunds_by_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate refunds by card for each selection, ignoring the category filter."""
    return panels.panel_refunds_by_card(_get_selected_facts(spark, data_dir))


PANEL_REFUNDS_BY_CARD_SQL = f"""
SELECT selection_id, card_label, {_REFUND_FIGURES} FROM {_IN_ANY_CATEGORY} WHERE amount_brl < 0
GROUP BY ALL ORDER BY selection_id, refunds, card_label
"""


def panel_refunds_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate refunds by category for each selection, ignoring the category filter."""
    return panels.panel_refunds_by_category(_get_selected_facts(spark, data_dir))


PANEL_REFUNDS_BY_CATEGORY_SQL = f"""
SELECT selection_id, category, {_REFUND_FIGURES}
FROM {_IN_ANY_CATEGORY} JOIN dim_category USING (category_id) WHERE amount_brl < 0
GROUP BY ALL ORDER BY selection_id, refunds, category
"""


def panel_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the details of the 500 most recent transactions for each selection."""
    return panels.panel_transactions(_get_selected_facts(spark, data_dir))


PANEL_TRANSACTIONS_SQL = f"""
SELECT selection_id, transaction_id, calendar_date, holder_name, card_last4, category, merchant,
    installment_text, amount_brl, amount_usd, fx_rate
FROM {_SELECTED} JOIN dim_merchant USING (merchant_id)
QUALIFY row_number() OVER (PARTITION BY selection_id ORDER BY calendar_date DESC, transaction_id DESC) <= 500
"""


def refresh_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all dashboard data, read it back and return row counts by selection and panel."""
    selections_df = _read_selections(spark, data_dir)
    published = publish.refresh_dashboard(
        Star.from_folder(spark, data_dir), selections_df, create_scratch_dir(spark)
    )
    panel_names = [panel.__name__ for panel in publish.PANELS]
    expected_df = selections_df.select(
        "selection_id", F.explode(F.lit(panel_names)).alias("panel")
    )
    panel_dfs = (
        published.read(name).selectExpr(
            "selection_id", f"'{name}' AS panel", "true AS is_row"
        )
        for name in panel_names
    )
    return (
        union_by_name([expected_df, *panel_dfs])
        .groupBy("selection_id", "panel")
        .agg(F.count("is_row").alias("n_rows"))
    )


REFRESH_DASHBOARD_SQL = union_all(
    f"""SELECT selection_id, '{panel}' AS panel, count(found.selection_id) AS n_rows
    FROM dashboard_selections LEFT JOIN ({sql}) found USING (selection_id) GROUP BY ALL"""
    for panel, sql in {
        "panel_kpis": PANEL_KPIS_SQL,
        "panel_monthly": PANEL_MONTHLY_SQL,
        "panel_top_categories": PANEL_TOP_CATEGORIES_SQL,
        "panel_cards": PANEL_CARDS_SQL,
        "panel_payment_mix": PANEL_PAYMENT_MIX_SQL,
        "panel_top_merchants": PANEL_TOP_MERCHANTS_SQL,
        "panel_weekday": PANEL_WEEKDAY_SQL,
        "panel_card_month_matrix": PANEL_CARD_MONTH_MATRIX_SQL,
        "panel_refunds_by_card": PANEL_REFUNDS_BY_CARD_SQL,
        "panel_refunds_by_category": PANEL_REFUNDS_BY_CATEGORY_SQL,
        "panel_transactions": PANEL_TRANSACTIONS_SQL,
    }.items()
)
