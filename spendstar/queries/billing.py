"""Statement-level queries: billing lag, missing statements and resent statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendstar.operators import billing
from spendstar.queries.cleaning import read_raw_lines
from spendstar.queries.sql_parts import REFUNDS, YEAR_MONTH
from spendstar.schema import FACT_TABLE, RAW_FIELDS
from spendstar.sources.tables import read_table
from spendstar.star import Star

__all__ = ["billing_lag", "missing_statements", "resent_statements"]

_BILLED = r"""(
SELECT *, try_strptime(regexp_extract(source_file, '^Fatura_(\d{4}-\d\d)', 1), '%Y-%m') AS billed_in
FROM fact_transaction WHERE billed_in IS NOT NULL
)"""


def billing_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate billed amounts by statement month and purchase month."""
    return billing.billing_lag(Star.from_folder(spark, data_dir))


BILLING_LAG_SQL = f"""
SELECT strftime(billed_in, '%Y-%m') AS statement_month, {YEAR_MONTH} AS purchase_month,
    CAST(date_diff('month', calendar_date, billed_in) AS INTEGER) AS months_later, count(*) AS n_transactions,
    sum(amount_brl) FILTER (amount_brl > 0 AND installment_no IS NULL) AS single_total,
    sum(amount_brl) FILTER (amount_brl > 0 AND installment_no IS NOT NULL) AS installment_total, {REFUNDS} AS refunds
FROM {_BILLED} JOIN dim_date USING (date_id) GROUP BY ALL
"""


def missing_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each card's monthly statements and count the installment plans due in each gap."""
    return billing.missing_statements(read_table(spark, data_dir, FACT_TABLE))


MISSING_STATEMENTS_SQL = f"""
WITH statements AS (
    SELECT card_id, billed_in,
        count(*) FILTER (amount_brl > 0 AND installment_no >= 1 AND installment_no < installment_count) AS n_open_plans
    FROM {_BILLED} GROUP BY ALL
), later AS (
    SELECT card_id, billed_in FROM statements
    UNION SELECT card_id, max(billed_in) OVER () + INTERVAL 1 MONTH FROM statements
)
SELECT a.card_id, strftime(a.billed_in + INTERVAL 1 MONTH, '%Y-%m') AS first_missing,
    strftime(b.billed_in - INTERVAL 1 MONTH, '%Y-%m') AS last_missing,
    CAST(date_diff('month', a.billed_in, b.billed_in) - 1 AS INTEGER) AS n_months, a.n_open_plans
FROM statements a ASOF JOIN later b ON a.card_id = b.card_id AND a.billed_in < b.billed_in
WHERE n_months > 0
"""


def resent_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the lines of each resent statement with its first delivery."""
    return billing.resent_statements(read_raw_lines(spark, data_dir))


RESENT_STATEMENTS_SQL = f"""
WITH lines AS (
    SELECT source_file, delivery_date, [{", ".join(RAW_FIELDS)}] AS fields,
        min(delivery_date) OVER (PARTITION BY source_file) AS first_delivery,
        row_number() OVER (PARTITION BY source_file, delivery_date, fields) AS nth
    FROM statement_lines
), originals AS (
    SELECT source_file, fields, nth, true AS kept FROM lines WHERE delivery_date = first_delivery
)
SELECT source_file, delivery_date, first_delivery, count(*) AS n_lines, n_lines - count(kept) AS n_added,
    min(n_original) - count(kept) AS n_dropped, if(n_added + n_dropped = 0, 'identical', 'changed') AS verdict
FROM lines LEFT JOIN originals USING (source_file, fields, nth)
JOIN (SELECT source_file, count(*) AS n_original FROM originals GROUP BY ALL) USING (source_file)
WHERE delivery_date > first_delivery
GROUP BY source_file, delivery_date, first_delivery
"""
