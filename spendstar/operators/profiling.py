"""Profile how each cleaning rule transforms the raw values in a delivery.

Rows are counted by raw value first, so a rule runs once per distinct value instead of once per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendstar.operators import cleaning


def _count_raw_values(raw_df: DataFrame, *columns: str) -> DataFrame:
    return raw_df.groupBy(*columns).agg(F.count("*").alias("n_lines"))


def date_spellings(raw_df: DataFrame) -> DataFrame:
    """Return each distinct date string with its parsed date, or null if it is unparseable."""
    parsed_df = cleaning.clean_dates(_count_raw_values(raw_df, "purchase_date_text"))
    return parsed_df.select("purchase_date_text", "purchase_date", "n_lines")


def card_spellings(raw_df: DataFrame) -> DataFrame:
    """Return each distinct pair of raw holder name and card suffix with its cleaned values."""
    return (
        _count_raw_values(raw_df, "holder_name", "card_last4")
        .selectExpr("holder_name AS raw_holder", "card_last4 AS raw_last4", "*")
        .transform(cleaning.clean_holder_names)
        .transform(cleaning.clean_card_suffixes)
    )


def installment_spellings(raw_df: DataFrame) -> DataFrame:
    """Return each distinct installment string with its parsed installment number and count."""
    return (
        _count_raw_values(raw_df, "installment_text")
        .withColumn("raw_text", F.col("installment_text"))
        .transform(cleaning.split_installments)
        .select(
            "raw_text",
            "installment_text",
            "installment_no",
            "installment_count",
            "n_lines",
        )
    )


def filled_labels(raw_df: DataFrame) -> DataFrame:
    """Count rows per cleaned category and merchant, including how many needed a default for each label."""
    fill_counts = {
        f"n_{column}_filled": F.when(
            cleaning.label_or_null(column).isNull(), F.col("n_lines")
        ).otherwise(0)
        for column in cleaning.DEFAULT_LABELS
    }
    return (
        _count_raw_values(raw_df, "category", "merchant")
        .withColumns(fill_counts)
        .transform(cleaning.fill_missing_labels)
        .groupBy("category", "merchant")
        .agg(*(F.sum(name).alias(name) for name in ("n_lines", *fill_counts)))
    )


def typed_amounts(raw_df: DataFrame) -> DataFrame:
    """Return the raw and parsed BRL amount, USD amount and exchange rate for each row."""
    numeric_cols = ("amount_brl", "amount_usd", "fx_rate")
    raw_values = F.struct(*(f"{name}_text" for name in numeric_cols))
    df = (
        raw_df.withColumn("printed", raw_values)
        .transform(cleaning.null_zero_fx)
        .transform(cleaning.clean_amounts)
    )
    return df.select("source_file", "printed.*", *numeric_cols)
