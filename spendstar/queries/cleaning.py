"""Queries that clean the extracted lines in ``statement_lines``."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from spendstar.operators import cleaning, constraints, profiling, recovery
from spendstar.plans.staging import materialize_with_metrics
from spendstar.queries.sql_parts import union_all
from spendstar.schema import RAW_FIELDS, STAGED_COLUMNS
from spendstar.sources.tables import read_table

__all__ = [
    "clean_dates",
    "clean_card_holders",
    "fill_missing_labels",
    "clean_amounts",
    "split_installments",
    "rejected_rows",
    "recover_rejected_rows",
    "clean_transactions",
    "check_constraints",
]

log = logging.getLogger(__name__)


def read_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw ``statement_lines`` table."""
    return read_table(spark, data_dir, "statement_lines")


def _trim_sql(column: str) -> str:
    return rf"regexp_replace({column}, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')"


def _clean_label_sql(column: str, default: str) -> str:
    return f"coalesce(nullif(nullif({_trim_sql(column)}, ''), '-'), '{default}')"


def _parse_number_sql(column: str, kind: str, keep_zero: bool = False) -> str:
    normalized = f"replace({_trim_sql(column)}, ',', '.')"
    abs_value = f"abs(TRY_CAST({normalized} AS DOUBLE))"
    is_numeric = (
        rf"regexp_full_match({normalized}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')"
    )
    return f"if({is_numeric} AND {abs_value} < 1e20 AND ({keep_zero} OR {abs_value} > 0), TRY_CAST({normalized} AS {kind}), NULL)"


_DAY = f"CAST(try_strptime({_trim_sql('purchase_date_text')}, '%d/%m/%Y') AS DATE)"
_DATE = rf"""if(regexp_full_match({_trim_sql("purchase_date_text")}, '\d\d?/\d\d?/\d\d\d\d')
    AND {_DAY} BETWEEN DATE '1677-09-22' AND DATE '2262-04-11', {_DAY}, NULL) AS purchase_date"""
_CARD = rf"""list_reduce(
        list_transform(regexp_extract_all({_trim_sql("holder_name")}, '\pL+|\PL*'),
            lambda w: upper(w[1]) || lower(w[2:])),
        lambda a, b: a || b) AS holder_name,
    repeat('0', greatest(4 - length({_trim_sql("card_last4")}), 0)) || {_trim_sql("card_last4")} AS card_last4"""
_LABELS = f"{_clean_label_sql('category', 'Não Categorizado')} AS category, {_clean_label_sql('merchant', 'Não Informado')} AS merchant"
_AMOUNTS = f"""{_parse_number_sql("amount_brl_text", "DECIMAL(24, 2)", keep_zero=True)} AS amount_brl,
    {_parse_number_sql("amount_usd_text", "DECIMAL(24, 2)")} AS amount_usd,
    {_parse_number_sql("fx_rate_text", "DECIMAL(26, 4)")} AS fx_rate"""
_PAIR = rf"{_trim_sql('installment_text')}, '^(\d{{1,9}})/(\d{{1,9}})$'"
_INSTALLMENT = f"""nullif({_trim_sql("installment_text")}, '') AS installment_text,
    TRY_CAST(regexp_extract({_PAIR}, 1) AS INTEGER) AS installment_no,
    TRY_CAST(regexp_extract({_PAIR}, 2) AS INTEGER) AS installment_count"""
_REASON = "CASE WHEN purchase_date IS NULL THEN 'bad_date' WHEN amount_brl IS NULL THEN 'missing_amount' END"
_RULES = {
    "card_last4": r"NOT regexp_full_match(coalesce(card_last4, ''), '\d{4}')",
    "holder_name": "length(holder_name) > 100",
    "category": "length(category) > 150",
    "merchant": "length(merchant) > 255",
    "installment_text": "length(installment_text) > 10",
    "source_file": "length(source_file) > 50",
    "amount_brl": "abs(amount_brl) >= 10000000000",
    "amount_usd": "abs(amount_usd) >= 10000000000",
    "fx_rate": "abs(fx_rate) >= 1000000",
    "installment_numbers": "installment_no > 32767 OR installment_count > 32767",
}


def parsed_lines_sql(source: str) -> str:
    """Build a subquery that cleans all raw lines in ``source``, adding a reject ``reason`` and ``breaks_rule`` flag."""
    return f"""(
SELECT *, {_REASON} AS reason, coalesce({" OR ".join(_RULES.values())}, false) AS breaks_rule
FROM (SELECT * EXCLUDE ({", ".join(RAW_FIELDS)}), {_DATE}, {_CARD}, {_LABELS}, {_AMOUNTS}, {_INSTALLMENT} FROM {source})
)"""


PARSED_LINES = parsed_lines_sql("statement_lines")
CLEAN_LINES = f"(FROM {PARSED_LINES} WHERE reason IS NULL)"


def clean_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw purchase date with its parsed date and line count."""
    return profiling.date_spellings(read_raw_lines(spark, data_dir))


CLEAN_DATES_SQL = f"SELECT purchase_date_text, {_DATE}, count(*) AS n_lines FROM statement_lines GROUP BY ALL"


def clean_card_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw holder name and last four digits with their normalized values and line count."""
    return profiling.card_spellings(read_raw_lines(spark, data_dir))


CLEAN_CARD_HOLDERS_SQL = f"""
SELECT *, count(*) AS n_lines
FROM (SELECT holder_name AS raw_holder, card_last4 AS raw_last4, {_CARD} FROM statement_lines)
GROUP BY ALL
"""


def fill_missing_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines filled with a default label for each cleaned category and merchant pair."""
    return profiling.filled_labels(read_raw_lines(spark, data_dir))


FILL_MISSING_LABELS_SQL = f"""
SELECT category, merchant, count(*) AS n_lines,
    count(*) FILTER (no_category) AS n_category_filled, count(*) FILTER (no_merchant) AS n_merchant_filled
FROM (
    SELECT {_clean_label_sql("category", "")} = '' AS no_category, {_clean_label_sql("merchant", "")} = '' AS no_merchant, {_LABELS}
    FROM statement_lines
)
GROUP BY ALL
"""


def clean_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's BRL amount, USD amount and exchange rate as raw text and as parsed decimals."""
    return profiling.typed_amounts(read_raw_lines(spark, data_dir))


CLEAN_AMOUNTS_SQL = f"""
SELECT source_file, amount_brl_text, amount_usd_text, fx_rate_text, {_AMOUNTS} FROM statement_lines
"""


def split_installments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw installment value with its parsed number, total installments and line count."""
    return profiling.installment_spellings(read_raw_lines(spark, data_dir))


SPLIT_INSTALLMENTS_SQL = f"""
SELECT *, count(*) AS n_lines
FROM (SELECT installment_text AS raw_text, {_INSTALLMENT} FROM statement_lines)
GROUP BY ALL
"""


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw lines rejected during cleaning with their reasons, and log the count per reason."""
    rejected_df, counts = materialize_with_metrics(
        cleaning.rejected_rows(read_raw_lines(spark, data_dir).drop("received_at")),
        **cleaning.reason_counts(cleaning.BAD_DATE, cleaning.MISSING_AMOUNT),
    )
    log.log(
        logging.WARNING if any(counts.values()) else logging.INFO,
        "Discarded lines: %s.",
        counts,
    )
    return rejected_df


REJECTED_ROWS_SQL = f"""
SELECT {_REASON} AS reason, source_file, delivery_date, {", ".join(RAW_FIELDS)}
FROM (SELECT *, {_DATE}, {_AMOUNTS} FROM statement_lines)
WHERE reason IS NOT NULL
"""


def recover_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover rejected lines that use an alternative date or amount format, as staged transactions."""
    return recovery.recover_rejected_rows(read_raw_lines(spark, data_dir))


_RESPELLED = rf"""(
SELECT * REPLACE (
    CASE WHEN regexp_full_match(day, '\d\d\d\d-\d\d?-\d\d?') THEN array_to_string(list_reverse(split(day, '-')), '/')
        ELSE regexp_replace(day, '/(\d\d)$', '/20\1') END AS purchase_date_text,
    CASE WHEN regexp_full_match({_trim_sql("printed_amount")}, '[+-]? *R\$ *[+-]?\d\d?\d?[.,]\d\d\d') THEN NULL
        WHEN regexp_full_match(reais, '[+-]?\d\d?\d?(\.\d\d\d){{1,3}},\d+') THEN replace(reais, '.', '')
        ELSE reais END AS amount_brl_text)
FROM (
    SELECT * EXCLUDE (reason), purchase_date_text AS printed_date, amount_brl_text AS printed_amount,
        regexp_replace({_trim_sql("printed_date")}, '(\d)[ T]\d\d?:\d\d(:\d\d)?$', '\1') AS day,
        regexp_replace({_trim_sql("printed_amount")}, '^(?:([+-]) *R\$ *(\d)|R\$ *)', '\1\2') AS reais
    FROM ({REJECTED_ROWS_SQL})
))"""
RECOVER_REJECTED_ROWS_SQL = f"""
SELECT {", ".join(STAGED_COLUMNS)}, printed_date, printed_amount FROM {parsed_lines_sql(_RESPELLED)}
WHERE reason IS NULL AND (purchase_date <= delivery_date OR {_trim_sql("printed_date")} LIKE '%/____')
"""


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert parseable lines to typed, staged transactions without deduplicating them."""
    return cleaning.clean_transactions(read_raw_lines(spark, data_dir))


CLEAN_TRANSACTIONS_SQL = f"SELECT {', '.join(STAGED_COLUMNS)} FROM {CLEAN_LINES}"


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cleaned lines that a load would reject, by delivery and constraint."""
    return constraints.check_constraints(
        read_raw_lines(spark, data_dir), by=["delivery_date"]
    )


CHECK_CONSTRAINTS_SQL = f"WITH parsed AS {PARSED_LINES}\n" + union_all(
    f"""SELECT delivery_date, '{rule}' AS rule, count(*) FILTER (reason IS NULL) AS n_checked,
    count(*) FILTER (reason IS NULL AND ({violation_sql})) AS n_violations FROM parsed GROUP BY delivery_date"""
    for rule, violation_sql in _RULES.items()
)
