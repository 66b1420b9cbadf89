"""Calendar expressions that are independent of the session and system time zones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Portuguese month and weekday names, starting from January and Monday.
MONTH_NAMES = (
    "Janeiro",
    "Fevereiro",
    "Março",
    "Abril",
    "Maio",
    "Junho",
    "Julho",
    "Agosto",
    "Setembro",
    "Outubro",
    "Novembro",
    "Dezembro",
)
DAY_NAMES = (
    "Segunda-feira",
    "Terça-feira",
    "Quarta-feira",
    "Quinta-feira",
    "Sexta-feira",
    "Sábado",
    "Domingo",
)
_SATURDAY = 6


def calendar_attributes(date: Column | str) -> dict[str, Column]:
    """Return the attribute columns of the date dimension. Weekdays run from Monday (1) to Sunday (7)."""
    month = F.month(date)
    weekday = F.weekday(date) + 1
    return {
        "day_no": F.dayofmonth(date).cast("smallint"),
        "month_no": month.cast("smallint"),
        "month_name": F.element_at(F.lit(list(MONTH_NAMES)), month),
        "quarter_no": F.quarter(date).cast("smallint"),
        "year_no": F.year(date).cast("smallint"),
        "weekday_no": weekday.cast("smallint"),
        "day_name": F.element_at(F.lit(list(DAY_NAMES)), weekday),
        "is_weekend": weekday >= _SATURDAY,
    }


def month_index(date: Column | str) -> Column:
    """Return the number of months since January of year zero, so that consecutive months differ by one."""
    return F.year(date) * 12 + F.month(date) - 1


def format_month_index(index: Column) -> Column:
    """Format a ``month_index`` as ``yyyy-MM``."""
    return F.format_string("%04d-%02d", F.floor(index / 12), index % 12 + 1)


def zoneless(moment: dt.datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. Plain ``lit`` would interpret ``moment`` in the system time zone."""
    return F.lit(moment.isoformat()).cast("timestamp_ntz")


def year_month(date: str) -> Column:
    """Format a date column as ``yyyy-MM``."""
    return F.substring_index(F.col(date).cast("string"), "-", 2)


def utc_now() -> dt.datetime:
    """Return the current UTC time as a naive datetime, as stored in the log tables."""
    return dt.datetime.now(dt.UTC).replace(tzinfo=None)
