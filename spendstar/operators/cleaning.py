"""Clean raw statement lines into typed, staged transactions.

Every step is a projection of built-in expressions, so cleaning runs in the scan stage without a
shuffle. Identical lines are separate charges and are never deduplicated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendstar.functions.parsing import (
    has_nonzero_digit,
    parse_date,
    parse_decimal,
    parse_installment,
)
from spendstar.functions.text import strip, title_case, zero_fill
from spendstar.plans.filters import filter_without_pushdown
from spendstar.schema import (
    STAGED_AMOUNT,
    STAGED_COLUMNS,
    STAGED_RATE,
    UNKNOWN_CATEGORY,
    UNKNOWN_MERCHANT,
)

BAD_DATE = "bad_date"
MISSING_AMOUNT = "missing_amount"
DEFAULT_LABELS = {"category": UNKNOWN_CATEGORY, "merchant": UNKNOWN_MERCHANT}


def clean_dates(lines: DataFrame) -> DataFrame:
    """Add ``purchase_date``, which is null if the text is not a valid day/month/year date."""
    return lines.withColumn("purchase_date", parse_date(F.col("purchase_date_text")))


def clean_holder_names(lines: DataFrame) -> DataFrame:
    """Trim and title-case ``holder_name``, so that names differing only in case map to the same holder."""
    return lines.withColumn("holder_name", title_case(strip("holder_name")))


def clean_card_suffixes(lines: DataFrame) -> DataFrame:
    """Trim ``card_last4`` and restore the leading zeros that spreadsheets drop."""
    return lines.withColumn("card_last4", zero_fill(strip("card_last4"), 4))


def label_or_null(column: str) -> Column:
    """Return the trimmed category or merchant, or null if it is blank or ``-``."""
    label = strip(column)
    return F.when((label != "") & (label != "-"), label)


def fill_missing_labels(lines: DataFrame) -> DataFrame:
    """Trim ``category`` and ``merchant``, and fill missing values with defaults so the lines can be loaded."""
    return lines.withColumns(
        {
            column: F.coalesce(label_or_null(column), F.lit(default))
            for column, default in DEFAULT_LABELS.items()
        }
    )


def clean_amounts(lines: DataFrame) -> DataFrame:
    """Add ``amount_brl``, ``amount_usd`` and ``fx_rate`` as exact decimals, or null if parsing fails."""
    dtypes = {
        "amount_brl": STAGED_AMOUNT,
        "amount_usd": STAGED_AMOUNT,
        "fx_rate": STAGED_RATE,
    }
    return lines.withColumns(
        {
            name: parse_decimal(F.col(f"{name}_text"), dtype)
            for name, dtype in dtypes.items()
        }
    )


def null_zero_fx(lines: DataFrame) -> DataFrame:
    """Replace the zero USD amount and zero FX rate on domestic lines with null, each independently.

    This checks the raw strings before ``clean_amounts``, so a value that only rounds to zero is kept.
    """
    text_cols = ("amount_usd_text", "fx_rate_text")
    return lines.withColumns(
        {
            name: F.when(has_nonzero_digit(F.col(name)), F.col(name))
            for name in text_cols
        }
    )


def split_installments(lines: DataFrame) -> DataFrame:
    """Trim ``installment_text`` and parse its number and count, which are null for a single payment."""
    trimmed = lines.withColumn(
        "installment_text", F.nullif(strip("installment_text"), F.lit(""))
    )
    number, count = parse_installment(F.col("installment_text"))
    return trimmed.withColumns({"installment_no": number, "installment_count": count})


def with_reason(lines: DataFrame) -> DataFrame:
    """Add the typed date and amounts, and a rejection ``reason`` that is null for valid lines."""
    reason = F.when(F.isnull("purchase_date"), BAD_DATE).when(
        F.isnull("amount_brl"), MISSING_AMOUNT
    )
    return (
        lines.transform(clean_dates)
        .transform(clean_amounts)
        .withColumn("reason", reason)
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Apply all cleaning steps, keeping invalid lines with their rejection ``reason``."""
    return (
        lines.transform(null_zero_fx)
        .transform(with_reason)
        .transform(clean_holder_names)
        .transform(clean_card_suffixes)
        .transform(fill_missing_labels)
        .transform(split_installments)
    )


def clean_transactions(lines: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the lines with a valid date and amount, selecting the staged columns followed by ``extra_cols``."""
    return filter_without_pushdown(parse_lines(lines), F.isnull("reason")).select(
        *STAGED_COLUMNS, *extra_cols
    )


def rejected_rows(lines: DataFrame) -> DataFrame:
    """Return the raw lines that ``clean_transactions`` rejects, with ``reason`` as the first column."""
    return filter_without_pushdown(with_reason(lines), F.isnotnull("reason")).select(
        "reason", *lines.columns
    )


def reason_counts(*reasons: str) -> dict[str, Column]:
    """Return aggregates that count the lines with each rejection reason, keyed by ``n_<reason>``."""
    return {f"n_{reason}": F.count_if(F.col("reason") == reason) for reason in reasons}
