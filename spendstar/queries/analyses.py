"""Analytical queries for installment plans, refunds, repeated charges, outliers and spelling variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendstar.operators import charges, installments, labels
from spendstar.queries.sql_parts import PURCHASES, rounded_ratio_sql
from spendstar.schema import FACT_TABLE
from spendstar.sources.tables import read_table
from spendstar.star import Star

__all__ = [
    "installment_plans",
    "future_installments",
    "match_refunds",
    "duplicate_charges",
    "recurring_charges",
    "fx_conversion_check",
    "unusual_purchases",
    "normalize_categories",
    "merchant_name_groups",
]

_DATED = "WITH dated AS (FROM fact_transaction JOIN dim_date USING (date_id))"


def installment_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each installment plan with counts of missing, duplicate and remaining installments."""
    return installments.installment_plans(read_table(spark, data_dir, FACT_TABLE))


INSTALLMENT_PLANS_SQL = """
SELECT card_id, merchant_id, date_id, installment_count, count(*) AS n_lines, sum(amount_brl) AS billed,
    min(installment_no) AS first_no, max(installment_no) AS last_no,
    CAST(last_no - first_no + 1 - count(DISTINCT installment_no) AS INTEGER) AS n_missing,
    n_lines - count(DISTINCT installment_no) AS n_repeated, CAST(installment_count - last_no AS INTEGER) AS n_remaining
FROM fact_transaction WHERE amount_brl > 0 AND installment_count > 1 AND installment_no BETWEEN 1 AND installment_count
GROUP BY card_id, merchant_id, date_id, installment_count
"""


def future_installments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the installment amount due per card and future month."""
    return installments.future_installments(read_table(spark, data_dir, FACT_TABLE))


FUTURE_INSTALLMENTS_SQL = r"""
WITH latest AS (
    SELECT *, try_strptime(regexp_extract(source_file, '^Fatura_(\d{4}-\d\d)', 1), '%Y-%m') AS statement_month
    FROM fact_transaction QUALIFY statement_month = max(statement_month) OVER ()
)
SELECT card_id, strftime(statement_month + to_months(CAST(ahead AS INTEGER)), '%Y-%m') AS due_month,
    count(*) AS n_installments, sum(amount_brl) AS amount_due
FROM (
    SELECT *, unnest(generate_series(1, installment_count - installment_no)) AS ahead
    FROM latest WHERE amount_brl > 0 AND installment_no >= 1
)
GROUP BY ALL
"""


def match_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each refund to the purchase that it most likely reverses."""
    return charges.match_refunds(Star.from_folder(spark, data_dir))


MATCH_REFUNDS_SQL = f"""{_DATED}
SELECT r.transaction_id AS refund_id, r.calendar_date AS refund_date, r.amount_brl, p.transaction_id AS purchase_id,
    p.calendar_date AS purchase_date, CAST(r.calendar_date - p.calendar_date AS INTEGER) AS days_between
FROM (FROM dated WHERE amount_brl < 0) r LEFT JOIN dated p
    ON p.card_id = r.card_id AND p.merchant_id = r.merchant_id AND p.amount_brl = -r.amount_brl
    AND p.calendar_date BETWEEN r.calendar_date - 90 AND r.calendar_date
QUALIFY row_number() OVER (PARTITION BY refund_id ORDER BY purchase_date DESC, purchase_id DESC) = 1
"""


def duplicate_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find purchases that were billed more than once."""
    return charges.duplicate_charges(read_table(spark, data_dir, FACT_TABLE))


DUPLICATE_CHARGES_SQL = """
SELECT min(transaction_id) AS first_id, card_id, merchant_id, date_id, amount_brl, count(*) AS n_charges,
    sum(amount_brl) - amount_brl AS excess
FROM fact_transaction WHERE amount_brl > 0
GROUP BY card_id, merchant_id, date_id, amount_brl, installment_no, loaded_at HAVING n_charges > 1
"""


def recurring_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find subscriptions: charges with the same card, merchant and amount in three or more consecutive months."""
    return charges.recurring_charges(Star.from_folder(spark, data_dir))


RECURRING_CHARGES_SQL = f"""{_DATED}
SELECT card_id, merchant_id, amount_brl, strftime(min(calendar_date), '%Y-%m') AS first_month,
    strftime(max(calendar_date), '%Y-%m') AS last_month, CAST(count(DISTINCT month) AS INTEGER) AS n_months,
    count(*) AS n_charges
FROM (
    SELECT *, year(calendar_date) * 12 + month(calendar_date) AS month,
        month - dense_rank() OVER (PARTITION BY card_id, merchant_id, amount_brl ORDER BY month) AS run
    FROM dated WHERE amount_brl > 0 AND installment_no IS NULL
)
GROUP BY card_id, merchant_id, amount_brl, run HAVING n_months >= 3
"""


def fx_conversion_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find USD transactions with an inconsistent BRL amount or an outlier exchange rate."""
    return charges.fx_conversion_check(read_table(spark, data_dir, FACT_TABLE))


FX_CONVERSION_CHECK_SQL = """
SELECT *, abs(amount_brl - expected_brl) > 0.01 AS wrong_amount,
    20 * abs(fx_rate - day_rate) > abs(day_rate) AS odd_rate
FROM (
    SELECT transaction_id, amount_brl, round(CAST(amount_usd AS DECIMAL(24, 2)) * fx_rate, 2) AS expected_brl, fx_rate,
        quantile_disc(fx_rate, 0.5) OVER (PARTITION BY date_id) AS day_rate
    FROM fact_transaction WHERE amount_usd IS NOT NULL AND fx_rate IS NOT NULL
)
WHERE wrong_amount OR odd_rate
"""


def unusual_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find purchases that exceed ten times the card's mean purchase over the preceding 90 days."""
    return charges.unusual_purchases(Star.from_folder(spark, data_dir))


UNUSUAL_PURCHASES_SQL = f"""{_DATED}
SELECT transaction_id, card_id, calendar_date, amount_brl, n_history, {rounded_ratio_sql("total", "n_history")} AS history_mean
FROM (
    SELECT *, count(*) OVER history AS n_history, sum(amount_brl) OVER history AS total FROM dated WHERE amount_brl > 0
    WINDOW history AS (
        PARTITION BY card_id ORDER BY calendar_date
        RANGE BETWEEN INTERVAL 90 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
    )
)
WHERE n_history >= 10 AND amount_brl * n_history > 10 * total
"""


def normalize_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each category to its canonical spelling, with total purchases across its spelling variants."""
    return labels.normalize_categories(Star.from_folder(spark, data_dir))


NORMALIZE_CATEGORIES_SQL = rf"""
SELECT category_id, match_key, n_facts, first(category_id) OVER by_use AS main_id,
    first(category) OVER by_use AS main_category, sum(purchases) OVER (PARTITION BY match_key) AS group_purchases
FROM (
    SELECT category_id, category,
        trim(regexp_replace(lower(strip_accents(category)), '[^\pL\pN]+', ' ', 'g')) AS match_key,
        count(transaction_id) AS n_facts, {PURCHASES} AS purchases
    FROM dim_category LEFT JOIN fact_transaction USING (category_id) GROUP BY ALL
)
WINDOW by_use AS (PARTITION BY match_key ORDER BY n_facts DESC, category_id)
"""


def merchant_name_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each merchant with the id, size and total purchases of its group of near-duplicate names."""
    return labels.merchant_name_groups(Star.from_folder(spark, data_dir))
