"""Spark session setup and configuration tuned for this workload."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

# None of these settings affects results, so the library also runs in an externally created session.
DEFAULT_SPARK_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Loads write much smaller files than the 4 MB default assumes.
    "spark.sql.files.openCostInBytes": "512k",
    # Above this many sketch groups per task (default 128), Spark falls back to sorting the task's entire input.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2048",
    # A report run or dashboard refresh generates far more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The JVM does not JIT-compile larger methods, and interpreting them is slower than skipping whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # No job adds its own JARs, and isolation triggers remote lookups for every generated class.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("spendstar").config(
        map={**DEFAULT_SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Override session settings and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_conf_bytes(spark: SparkSession, key: str) -> int:
    """Return a size setting, such as ``128m``, in bytes."""
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", spark.conf.get(key).strip().lower()
    ).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


def small_files_conf(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily tune the session for listing and reading many small statement files.

    A statement is a few kilobytes. By default, Spark packs only 32 of them into a read task, and a stream
    launches one listing task per file just to get its size. Opening a file costs about as much as cleaning
    1 KB of data; a higher open cost would skew most lines into the tasks that read the larger files.
    """
    overrides = {
        "spark.sql.files.openCostInBytes": "1k",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": spark.sparkContext.defaultParallelism,
    }
    return temporary_settings(spark, overrides)


def long_expressions_conf(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap generated method size at the JIT compilation limit, even in an externally created session."""
    key = "spark.sql.codegen.hugeMethodLimit"
    return temporary_settings(spark, {key: DEFAULT_SPARK_CONF[key]})


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, where tasks share the driver's process and disk."""
    master = spark.conf.get("spark.master")
    return master == "local" or master.startswith("local[")
