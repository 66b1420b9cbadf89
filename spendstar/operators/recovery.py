"""Recover rows that cleaning rejects only because of their date or amount format.

These rejections are biased toward the largest charges, since ``1.234,56`` fails to parse. Only
unambiguous formats are rewritten. Signs are never inferred, so ``(5,00)`` and ``5,00D`` remain rejected.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendstar.functions.calendar import utc_now
from spendstar.functions.parsing import parse_date
from spendstar.functions.text import strip
from spendstar.operators.cleaning import clean_transactions, rejected_rows

# Regex patterns and replacements, applied in order. None matches a value that already parses.
_DATE_REWRITE_RULES = {
    r"\A([0-9/-]+)[ T][0-9]{1,2}:[0-9]{2}(?::[0-9]{2})?\z": "$1",
    r"\A([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})\z": "$3/$2/$1",
}
_SHORT_YEAR_PATTERN = r"\A([0-9]{1,2}/[0-9]{1,2})/([0-9]{2})\z"
_AMOUNT_REWRITE_RULES = {
    r"\A([+-]) *+R\$ *+(?=[0-9])": r"R\$$1",
    # Skip values like R$ 1.234, which could have either a thousands or a decimal separator.
    r"\AR\$ *+(?![+-]?[0-9]{1,3}[.,][0-9]{3}\z)": "",
    r"\A([+-]?[0-9]{1,3})\.([0-9]{3})(?:\.([0-9]{3}))?(?:\.([0-9]{3}))?(,[0-9]+)\z": "$1$2$3$4$5",
}


def _apply_rewrite_rules(column: str, rules: Mapping[str, str]) -> Column:
    return reduce(
        lambda text, rule: F.regexp_replace(text, *rule), rules.items(), strip(column)
    )


def respell(raw_df: DataFrame) -> DataFrame:
    """Normalize raw dates and BRL amounts to the formats that cleaning can parse.

    Handles ``05/03/2026 14:30``, ``2026-03-05``, ``05/03/26``, ``-R$ 5,00`` and ``1.234,56``.
    A date is left unchanged if the result would be after the row's ``delivery_date`` (today if missing):
    ``31/12/99`` might be 1999 or a placeholder, so it remains unparseable.
    """
    date_text = _apply_rewrite_rules("purchase_date_text", _DATE_REWRITE_RULES)
    today = F.lit(utc_now().date())
    max_date = (
        F.coalesce("delivery_date", today)
        if "delivery_date" in raw_df.columns
        else today
    )
    expanded_date = F.regexp_replace(date_text, _SHORT_YEAR_PATTERN, "$1/20$2")
    date_text = F.when(parse_date(expanded_date) <= max_date, expanded_date).otherwise(
        F.col("purchase_date_text")
    )
    amount_text = _apply_rewrite_rules("amount_brl_text", _AMOUNT_REWRITE_RULES)
    return raw_df.withColumns(
        {"purchase_date_text": date_text, "amount_brl_text": amount_text}
    )


def recover_rejected_rows(raw_df: DataFrame) -> DataFrame:
    """Return the staged transactions recovered by ``respell``, with their original date and amount strings."""
    original_cols = {
        "printed_date": F.col("purchase_date_text"),
        "printed_amount": F.col("amount_brl_text"),
    }
    return clean_transactions(
        respell(rejected_rows(raw_df).withColumns(original_cols)), *original_cols
    )
