"""The standard reports, run individually or as one job that persists all results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendstar.jobs.publish import ANALYTICS, run_analytics
from spendstar.operators import panels, reports
from spendstar.plans.combine import union_by_name
from spendstar.plans.staging import create_scratch_dir
from spendstar.queries import audits
from spendstar.queries.sql_parts import (
    AVG_TICKET,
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
from spendstar.star import Star

__all__ = [
    "spend_by_card",
    "format_report",
    "spend_by_card_month",
    "top_categories",
    "category_by_card",
    "monthly_totals",
    "month_over_month",
    "card_kpis",
    "monthly_holder_rank",
    "top_merchants",
    "merchant_by_holder",
    "top_merchants_per_holder",
    "payment_mix",
    "installments_by_holder",
    "spend_by_weekday",
    "weekend_vs_weekday",
    "refunds_by_card",
    "refunds_by_category",
    "monthly_refund_impact",
    "fx_transactions",
    "fx_monthly",
    "executive_summary",
    "standard_measures",
    "run_analytics_script",
]

_MONTH = "year_no, month_no, month_name"
_FIGURES = (
    f"count(*) AS n_purchases, sum(amount_brl) AS purchases, {AVG_TICKET} AS avg_ticket"
)
_DATES = "JOIN dim_date USING (date_id)"
_CARDS = "JOIN dim_card USING (card_id)"
_CATEGORIES = "JOIN dim_category USING (category_id)"
_MERCHANTS = "JOIN dim_merchant USING (merchant_id)"


def spend_by_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gross spend, refunds and net spend per card."""
    return reports.spend_by_card(Star.from_folder(spark, data_dir))


SPEND_BY_CARD_SQL = f"""
SELECT holder_name, card_last4, count(*) AS n_transactions, sum(amount_brl) AS net,
    {PURCHASES} AS purchases, {REFUNDS} AS refunds, {AVG_TICKET} AS avg_ticket
FROM fact_transaction {_CARDS} GROUP BY ALL ORDER BY purchases DESC NULLS FIRST, holder_name, card_last4
"""


def format_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``spend_by_card`` with Brazilian currency and number formatting for display."""
    currency_cols = ["net", "purchases", "refunds", "avg_ticket"]
    return panels.format_report(
        spend_by_card(spark, data_dir), currency_cols, counts=["n_transactions"]
    )


_AS_REAIS = ", ".join(
    f"'R$ ' || {format_brl_sql(c)} AS {c}"
    for c in ("net", "purchases", "refunds", "avg_ticket")
)
FORMAT_REPORT_SQL = f"""
SELECT holder_name, card_last4, {format_thousands_sql("n_transactions")} AS n_transactions, {_AS_REAIS} FROM ({SPEND_BY_CARD_SQL})
"""


def spend_by_card_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spend per card and purchase month."""
    return reports.spend_by_card_month(Star.from_folder(spark, data_dir))


SPEND_BY_CARD_MONTH_SQL = f"""
SELECT {_MONTH}, holder_name, card_last4, count(*) AS n_transactions, sum(amount_brl) AS net, {PURCHASES} AS purchases
FROM fact_transaction {_DATES} {_CARDS}
GROUP BY ALL ORDER BY year_no, month_no, purchases DESC NULLS FIRST, holder_name, card_last4
"""


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 categories by spend, with their percentage of total spend."""
    return reports.top_categories(Star.from_folder(spark, data_dir))


TOP_CATEGORIES_SQL = f"""
SELECT *, {rounded_ratio_sql("100 * purchases", "sum(purchases) OVER ()", "DECIMAL(5, 2)")} AS pct_of_total
FROM (SELECT category, {_FIGURES} FROM fact_transaction {_CATEGORIES} WHERE amount_brl > 0 GROUP BY ALL)
ORDER BY purchases DESC, category LIMIT 10
"""


def category_by_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchase counts and totals per category and card."""
    return reports.category_by_card(Star.from_folder(spark, data_dir))


CATEGORY_BY_CARD_SQL = f"""
SELECT category, holder_name, card_last4, count(*) AS n_purchases, sum(amount_brl) AS purchases
FROM fact_transaction {_CATEGORIES} {_CARDS} WHERE amount_brl > 0
GROUP BY ALL ORDER BY category, purchases DESC, holder_name, card_last4
"""


def monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchases, refunds and net spend per purchase month."""
    return reports.monthly_totals(Star.from_folder(spark, data_dir))


MONTHLY_TOTALS_SQL = f"""
SELECT {_MONTH}, {YEAR_MONTH} AS year_month, count(*) AS n_transactions,
    {PURCHASES} AS purchases, {REFUNDS} AS refunds, sum(amount_brl) AS net
FROM fact_transaction {_DATES} GROUP BY ALL ORDER BY year_month
"""


def month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month-over-month percentage change in purchases."""
    return reports.month_over_month(Star.from_folder(spark, data_dir))


MONTH_OVER_MONTH_SQL = f"""
SELECT *, {rounded_ratio_sql("100 * (purchases - previous_purchases)", "previous_purchases", "DECIMAL(22, 2)")} AS change_pct
FROM (
    SELECT {_MONTH}, purchases, lag(purchases) OVER (ORDER BY year_month) AS previous_purchases
    FROM ({MONTHLY_TOTALS_SQL})
)
ORDER BY year_no, month_no
"""


def card_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transaction counts and the total, average, maximum and minimum purchase amount per card."""
    return reports.card_kpis(Star.from_folder(spark, data_dir))


CARD_KPIS_SQL = f"""
SELECT holder_name, card_last4, count(*) AS n_transactions, {N_PURCHASES} AS n_purchases, {N_REFUNDS} AS n_refunds,
    {PURCHASES} AS purchases, {AVG_TICKET} AS avg_ticket,
    max(amount_brl) FILTER (amount_brl > 0) AS max_purchase, min(amount_brl) FILTER (amount_brl > 0) AS min_purchase
FROM fact_transaction {_CARDS} GROUP BY ALL ORDER BY purchases DESC NULLS FIRST, holder_name, card_last4
"""


def monthly_holder_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all holders by purchase total within each month."""
    return reports.monthly_holder_rank(Star.from_folder(spark, data_dir))


MONTHLY_HOLDER_RANK_SQL = f"""
SELECT *, rank() OVER (PARTITION BY year_no, month_no ORDER BY purchases DESC NULLS FIRST) AS month_rank
FROM (SELECT {_MONTH}, holder_name, {PURCHASES} AS purchases FROM fact_transaction {_DATES} {_CARDS} GROUP BY ALL)
ORDER BY year_no, month_no, month_rank, holder_name
"""


def top_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 merchants by spend."""
    return reports.top_merchants(Star.from_folder(spark, data_dir))


TOP_MERCHANTS_SQL = f"""
SELECT merchant, {_FIGURES} FROM fact_transaction {_MERCHANTS} WHERE amount_brl > 0
GROUP BY ALL ORDER BY purchases DESC, merchant LIMIT 15
"""


def merchant_by_holder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return visit counts and spend per holder and merchant."""
    return reports.merchant_by_holder(Star.from_folder(spark, data_dir))


MERCHANT_BY_HOLDER_SQL = f"""
SELECT holder_name, merchant, count(*) AS n_visits, sum(amount_brl) AS purchases
FROM fact_transaction {_CARDS} {_MERCHANTS} WHERE amount_brl > 0
GROUP BY ALL ORDER BY holder_name, purchases DESC, merchant
"""


def top_merchants_per_holder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each holder's top 10 merchants, with their percentage of that holder's spend."""
    return reports.top_merchants_per_holder(Star.from_folder(spark, data_dir))


TOP_MERCHANTS_PER_HOLDER_SQL = f"""
SELECT holder_name, CAST(row_number() OVER (holder ORDER BY purchases DESC, merchant) AS INTEGER) AS merchant_rank,
    merchant, n_visits, purchases,
    {rounded_ratio_sql("100 * purchases", "sum(purchases) OVER holder", "DECIMAL(5, 2)")} AS pct_of_holder
FROM ({MERCHANT_BY_HOLDER_SQL}) WINDOW holder AS (PARTITION BY holder_name) QUALIFY merchant_rank <= 10
"""


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare single-payment and installment purchases by count and amount."""
    return reports.payment_mix(Star.from_folder(spark, data_dir))


PAYMENT_MIX_SQL = f"""
SELECT payment_type, n_purchases,
    {rounded_ratio_sql("100 * n_purchases", "sum(n_purchases) OVER ()", "DECIMAL(5, 2)")} AS pct_of_count, purchases, avg_ticket
FROM (
    SELECT if(installment_no IS NULL, 'À vista (Única)', 'Parcelada') AS payment_type, {_FIGURES}
    FROM fact_transaction WHERE amount_brl > 0 GROUP BY ALL
)
ORDER BY n_purchases DESC, payment_type
"""


def installments_by_holder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and totals of single-payment and installment purchases per holder."""
    return reports.installments_by_holder(Star.from_folder(spark, data_dir))


INSTALLMENTS_BY_HOLDER_SQL = f"""
SELECT holder_name, count(single) AS n_single, count(installment) AS n_installment,
    sum(single) AS single_total, sum(installment) AS installment_total
FROM (
    SELECT holder_name, if(amount_brl > 0 AND installment_no IS NULL, amount_brl, NULL) AS single,
        if(amount_brl > 0 AND installment_no IS NOT NULL, amount_brl, NULL) AS installment
    FROM fact_transaction {_CARDS}
)
GROUP BY ALL ORDER BY holder_name
"""


def spend_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate purchases by day of the week."""
    return reports.spend_by_weekday(Star.from_folder(spark, data_dir))


SPEND_BY_WEEKDAY_SQL = f"""
SELECT weekday_no, day_name, {_FIGURES} FROM fact_transaction {_DATES} WHERE amount_brl > 0
GROUP BY ALL ORDER BY weekday_no
"""


def weekend_vs_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare weekend and weekday purchases."""
    return reports.weekend_vs_weekday(Star.from_folder(spark, data_dir))


WEEKEND_VS_WEEKDAY_SQL = f"""
SELECT if(is_weekend, 'Fim de semana', 'Dia útil') AS day_type, {_FIGURES}
FROM fact_transaction {_DATES} WHERE amount_brl > 0 GROUP BY ALL ORDER BY day_type
"""


def refunds_by_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the refund count, refund total and largest refund per card."""
    return reports.refunds_by_card(Star.from_folder(spark, data_dir))


REFUNDS_BY_CARD_SQL = f"""
SELECT holder_name, card_last4, count(*) AS n_refunds, sum(amount_brl) AS refunds, min(amount_brl) AS largest_refund
FROM fact_transaction {_CARDS} WHERE amount_brl < 0 GROUP BY ALL ORDER BY refunds, holder_name, card_last4
"""


def refunds_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return refund counts and totals per category."""
    return reports.refunds_by_category(Star.from_folder(spark, data_dir))


REFUNDS_BY_CATEGORY_SQL = f"""
SELECT category, count(*) AS n_refunds, sum(amount_brl) AS refunds
FROM fact_transaction {_CATEGORIES} WHERE amount_brl < 0 GROUP BY ALL ORDER BY refunds, category
"""


def monthly_refund_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly spend before and after refunds."""
    return reports.monthly_refund_impact(Star.from_folder(spark, data_dir))


MONTHLY_REFUND_IMPACT_SQL = f"SELECT {_MONTH}, purchases, refunds, net FROM ({MONTHLY_TOTALS_SQL}) ORDER BY year_month"


def fx_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all purchases made in USD."""
    return reports.fx_transactions(Star.from_folder(spark, data_dir))


FX_TRANSACTIONS_SQL = f"""
SELECT holder_name, {_MONTH}, merchant, amount_usd, fx_rate, amount_brl
FROM fact_transaction {_DATES} {_CARDS} {_MERCHANTS} WHERE amount_brl > 0 AND amount_usd IS NOT NULL
ORDER BY year_no, month_no, amount_usd DESC, transaction_id
"""


def fx_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return USD spend and exchange rate statistics per month."""
    return reports.fx_monthly(Star.from_folder(spark, data_dir))


FX_MONTHLY_SQL = f"""
SELECT {_MONTH}, count(*) AS n_purchases, {rounded_ratio_sql("sum(fx_rate)", "count(fx_rate)", "DECIMAL(10, 4)", 4)} AS avg_rate,
    min(fx_rate) AS min_rate, max(fx_rate) AS max_rate, sum(amount_usd) AS total_usd, sum(amount_brl) AS total_brl
FROM fact_transaction {_DATES} WHERE amount_brl > 0 AND amount_usd IS NOT NULL GROUP BY ALL ORDER BY year_no, month_no
"""


def executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 11 warehouse-wide KPIs, formatted for display."""
    return reports.executive_summary(Star.from_folder(spark, data_dir))


EXECUTIVE_SUMMARY_SQL = union_all(
    f"SELECT '{kpi}' AS kpi, CAST({value} AS VARCHAR) AS kpi_value FROM fact_transaction LEFT {_DATES}"
    for kpi, value in {
        "Período": "min(calendar_date) || ' a ' || max(calendar_date)",
        "Total de transações": "count(*)",
        "Total de compras (R$)": format_brl_sql(PURCHASES),
        "Total de estornos (R$)": format_brl_sql(REFUNDS),
        "Saldo líquido (R$)": format_brl_sql("sum(amount_brl)"),
        "Ticket médio por compra (R$)": format_brl_sql(AVG_TICKET),
        "Titulares distintos": "count(DISTINCT card_id)",
        "Categorias distintas": "count(DISTINCT category_id)",
        "Estabelecimentos distintos": "count(DISTINCT merchant_id)",
        "Transações parceladas": "count(installment_no) FILTER (amount_brl > 0)",
        "Transações em dólar": "count(amount_usd) FILTER (amount_brl > 0)",
    }.items()
)


def standard_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a cube of the five standard measures over month, category and holder."""
    return reports.measure_cube(
        Star.from_folder(spark, data_dir), ["year_month", "category", "holder_name"]
    )


STANDARD_MEASURES_SQL = f"""
SELECT CAST(7 - grouping(year_month, category, holder_name) AS INTEGER) AS grain, year_month, category, holder_name,
    count(*) AS n_transactions, sum(amount_brl) AS net, {rounded_ratio_sql("sum(amount_brl)", "count(*)")} AS mean_amount,
    {REFUNDS} AS refunds, sum(amount_brl) FILTER (installment_count > 1) AS installment_total
FROM (SELECT *, {YEAR_MONTH} AS year_month FROM fact_transaction {_DATES} {_CATEGORIES} {_CARDS})
GROUP BY CUBE (year_month, category, holder_name) HAVING count(*) > 0
"""


def run_analytics_script(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four audits and twenty reports, then read each back and return its row count."""
    result_store = run_analytics(
        Star.from_folder(spark, data_dir), create_scratch_dir(spark)
    )
    result_names = (report.__name__ for report in ANALYTICS)
    return union_by_name(
        result_store.read(name).selectExpr(
            f"'{name}' AS result_name",
            f"{result_no} AS result_no",
            "count(*) AS n_rows",
        )
        for result_no, name in enumerate(result_names, start=1)
    )


_RESULTS = {
    "table_row_counts": audits.TABLE_ROW_COUNTS_SQL,
    "orphan_keys": audits.ORPHAN_KEYS_SQL,
    "source_file_summary": audits.SOURCE_FILE_SUMMARY_SQL,
    "refund_check": audits.REFUND_CHECK_SQL,
    "spend_by_card": SPEND_BY_CARD_SQL,
    "spend_by_card_month": SPEND_BY_CARD_MONTH_SQL,
    "top_categories": TOP_CATEGORIES_SQL,
    "category_by_card": CATEGORY_BY_CARD_SQL,
    "monthly_totals": MONTHLY_TOTALS_SQL,
    "month_over_month": MONTH_OVER_MONTH_SQL,
    "card_kpis": CARD_KPIS_SQL,
    "monthly_holder_rank": MONTHLY_HOLDER_RANK_SQL,
    "top_merchants": TOP_MERCHANTS_SQL,
    "merchant_by_holder": MERCHANT_BY_HOLDER_SQL,
    "payment_mix": PAYMENT_MIX_SQL,
    "installments_by_holder": INSTALLMENTS_BY_HOLDER_SQL,
    "spend_by_weekday": SPEND_BY_WEEKDAY_SQL,
    "weekend_vs_weekday": WEEKEND_VS_WEEKDAY_SQL,
    "refunds_by_card": REFUNDS_BY_CARD_SQL,
    "refunds_by_category": REFUNDS_BY_CATEGORY_SQL,
    "monthly_refund_impact": MONTHLY_REFUND_IMPACT_SQL,
    "fx_transactions": FX_TRANSACTIONS_SQL,
    "fx_monthly": FX_MONTHLY_SQL,
    "executive_summary": EXECUTIVE_SUMMARY_SQL,
}
RUN_ANALYTICS_SCRIPT_SQL = union_all(
    f"SELECT '{name}' AS result_name, {result_no} AS result_no, count(*) AS n_rows FROM ({sql})"
    for result_no, (name, sql) in enumerate(_RESULTS.items(), start=1)
)
