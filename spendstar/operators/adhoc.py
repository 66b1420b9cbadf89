"""Ad hoc SQL queries against the warehouse."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendstar.dictionary import with_column_comments
from spendstar.schema import WAREHOUSE_SCHEMAS
from spendstar.star import Star


def register_views(star: Star, tables: Iterable[str] = WAREHOUSE_SCHEMAS) -> None:
    """Register tables as temporary views, replacing existing views with the same names."""
    for table in tables:
        with_column_comments(star.table(table), table).createOrReplaceTempView(table)


def run_query(
    star: Star,
    sql: str,
    parameters: Mapping[str, Any] | None = None,
    tables: Iterable[str] = WAREHOUSE_SCHEMAS,
) -> DataFrame:
    """Run ``sql`` with its ``:name`` parameters bound to strings, numbers, dates, or lists of them.

    Values are bound as literals rather than interpolated, which prevents SQL injection. Test for
    membership in a list with ``array_contains(:name, column)``.
    """
    register_views(star, tables)
    literals = {
        name: F.lit(
            list(value) if isinstance(value, (tuple, set, frozenset)) else value
        )
        for name, value in (parameters or {}).items()
    }
    return star.spark.sql(sql, args=literals)
