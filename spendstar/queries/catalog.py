"""Registry of runnable queries by name, for the CLI and schedulers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from spendstar.queries import (
    analyses,
    audits,
    billing,
    cleaning,
    dashboard,
    dimensions,
    estimates,
    files,
    loading,
    reports,
    streams,
    warehouse,
)

_MODULES = (
    files,
    cleaning,
    dimensions,
    loading,
    warehouse,
    audits,
    reports,
    dashboard,
    billing,
    analyses,
    streams,
    estimates,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: getattr(module, name) for module in _MODULES for name in module.__all__
}
