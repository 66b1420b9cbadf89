"""Intermediate tables materialized on shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from spendstar.session import is_local_mode
from spendstar.sources.files import ManagedPath
from spendstar.sources.tables import write_table

_scope: ContextVar[list[ManagedPath] | None] = ContextVar("scratch_scope", default=None)


def _get_scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if is_local_mode(spark):
        return f"file:{tempfile.gettempdir()}"
    raise RuntimeError(
        "Set spark.checkpoint.dir to a folder that every executor can reach."
    )


def create_scratch_dir(spark: SparkSession) -> str:
    """A new folder under ``spark.checkpoint.dir``.

    It lasts until the enclosing ``scratch_scope`` ends, or else until the application does.
    """
    scratch_dir = ManagedPath(spark, _get_scratch_root(spark), "spendstar")
    scratch_dir.make_temporary()
    if (scope := _scope.get()) is not None:
        scope.append(scratch_dir)
    return scratch_dir.location


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete scratch directories created in the block so they don't accumulate in long-running jobs."""
    created_dirs: list[ManagedPath] = []
    token = _scope.set(created_dirs)
    try:
        yield
    finally:
        _scope.reset(token)
        for scratch_dir in created_dirs:
            scratch_dir.remove()


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and return the result along with aggregate metrics collected during the write."""
    return write_table(rows, f"{create_scratch_dir(rows.sparkSession)}/rows", **metrics)


def materialize(rows: DataFrame, keep_in: str | None = None) -> DataFrame:
    """Compute ``rows`` once and truncate its lineage by writing to a scratch directory or the new path ``keep_in``.

    Unlike a checkpoint, a Parquet table supports column pruning and gives Catalyst accurate size statistics.
    """
    return (write_table(rows, keep_in) if keep_in else materialize_with_metrics(rows))[
        0
    ]
