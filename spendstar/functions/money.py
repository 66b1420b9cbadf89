"""Exact decimal ratios and Brazilian number formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from spendstar.schema import AMOUNT, SHARE, TOTAL


def mean(total: Column, count: Column, decimal_type: DecimalType = AMOUNT) -> Column:
    """Return ``total / count`` rounded half away from zero to ``decimal_type``, or null if ``count`` is 0.

    ``round(avg(x), 2)`` can be off by a cent, because ``avg`` has already rounded to six decimal places.
    This division keeps eighteen.
    """
    return F.try_divide(total, count).cast(decimal_type)


def percentage(
    part: Column, total: Column, decimal_type: DecimalType = SHARE
) -> Column:
    """Return ``100 * part / total`` rounded half away from zero to two places, or null if ``total`` is 0.

    Dividing two wide decimals leaves too little scale to avoid double rounding errors. Subtracting the
    remainder first truncates the result exactly at the third decimal place, which determines the rounding.
    """
    scaled_part = part.cast(TOTAL) * 100_000
    divisor = total.cast(TOTAL)
    return (
        F.try_divide(scaled_part - F.try_mod(scaled_part, divisor), divisor) / 1000
    ).cast(decimal_type)


def coalesce_zero(total: Column | str) -> Column:
    """Replace a null monetary total, such as a sum over no rows, with 0."""
    return F.coalesce(total, F.lit(0)).cast(TOTAL)


def format_brazilian_number(value: Column | str, places: int = 2) -> Column:
    """Format a number like ``-1.234,50``. Rounds first, because ``format_number`` rounds half to even."""
    return F.translate(F.format_number(F.round(value, places), places), ",.", ".,")


def format_brl(value: Column | str) -> Column:
    """Format an amount as Brazilian currency, such as ``R$ 1.234,50``."""
    return F.concat(F.lit("R$ "), format_brazilian_number(value))
