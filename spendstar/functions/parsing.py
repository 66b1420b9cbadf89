"""Parse statement fields into typed values. Malformed input returns null instead of raising an error.

Spark's subexpression elimination only applies to expressions repeated outside conditional branches. So the
condition that references an expensive value twice comes first, and the branches reuse the computed value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Date range of a nanosecond timestamp. Dates outside it are placeholders such as 31/12/9999.
FIRST_DATE, LAST_DATE = "1677-09-22", "2262-04-11"

_OVERFLOW_THRESHOLD = 1e20
_UNDERFLOW_THRESHOLD = 1e-9
_EXPONENT_PATTERN = "(?:[eE][+-]?[0-9]++)?"


def _anchor_pattern(pattern: str) -> str:
    """Anchor ``pattern`` to match an entire field, allowing surrounding Unicode whitespace."""
    return rf"(?U)\A\s*+{pattern}\s*+\z"


def parse_date(text: Column) -> Column:
    """Parse a day/month/year date with a four-digit year, such as ``5/3/2026``."""
    date_pattern = _anchor_pattern("([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})")
    # The second regex alternative replaces any other text with "--", so the cast won't accept ISO dates.
    date = F.regexp_replace(text, f"{date_pattern}|(?s:.+)", "$3-$2-$1").try_cast(
        "date"
    )
    return F.when(date.between(FIRST_DATE, LAST_DATE), date)


def parse_decimal(text: Column, decimal_type: DecimalType) -> Column:
    """Parse a number with magnitude below 1e20 and round it once, half away from zero, to ``decimal_type``.

    Comma and point are both decimal separators, so ``1.234,56`` is invalid. The result is cast directly from
    the string; the floating-point magnitude is only used to guard against exponents outside the decimal range.
    """
    pattern = _anchor_pattern(
        f"([+-]?(?:[0-9]++[.,]?[0-9]*+|[.,][0-9]++){_EXPONENT_PATTERN})"
    )
    number = F.replace(F.regexp_extract(text, pattern, 1), F.lit(","), F.lit("."))
    magnitude = F.abs(number.try_cast("double"))
    in_range = (magnitude < _OVERFLOW_THRESHOLD) | (
        (magnitude == _OVERFLOW_THRESHOLD) & number.rlike(r"\A[+-]?[0.]*9")
    )
    return F.when(
        in_range, F.when(magnitude < _UNDERFLOW_THRESHOLD, "0").otherwise(number)
    ).try_cast(decimal_type)


def has_nonzero_digit(text: Column) -> Column:
    """Return whether a numeric string is nonzero, even if it would round to zero."""
    return text.rlike(r"\A[^1-9eE]*+[1-9]")


def parse_installment(text: Column) -> tuple[Column, Column]:
    """Parse text such as ``2/10`` into the installment number and installment count."""
    is_valid = text.rlike(r"\A[0-9]{1,9}/[0-9]{1,9}\z")
    number, count = (
        F.when(is_valid, F.substring_index(text, "/", index).cast("int"))
        for index in (1, -1)
    )
    return number, count
