"""Read and write Parquet tables with the schemas declared in ``spendstar.schema``."""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from spendstar.schema import TABLE_SCHEMAS
from spendstar.sources.files import without_globbing

# By default a file stream ignores files over a week older than the newest one, which could drop late arrivals.
FILE_STREAM_OPTIONS = {"maxFilesPerTrigger": 100_000, "maxFileAge": "36500d"}


def get_table_path(data_dir: str, table: str) -> str:
    """Return the path of ``table`` under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def read_parquet(
    spark: SparkSession, schema: StructType | str, *locations: str
) -> DataFrame:
    """Read Parquet from literal paths. The explicit schema avoids a schema inference job."""
    return spark.read.schema(schema).parquet(*map(without_globbing, locations))


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``table`` from a data folder."""
    return read_parquet(spark, TABLE_SCHEMAS[table], get_table_path(data_dir, table))


def read_table_stream(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Stream the Parquet files that arrive in ``folder``, using the schema of ``table``.

    Their paths must not contain glob characters, or Spark reads some files twice.
    """
    return (
        spark.readStream.schema(TABLE_SCHEMAS[table])
        .options(**FILE_STREAM_OPTIONS)
        .parquet(folder)
    )


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a typed DataFrame that Catalyst knows is empty, so joins and unions with it are optimized away."""
    return spark.createDataFrame([], schema).filter("false")


def conform_to_schema(rows: DataFrame, table: str) -> DataFrame:
    """Select, order and cast the columns of ``rows`` to match the schema of ``table``."""
    return rows.selectExpr(
        *(
            f"CAST({field.name} AS {field.dataType.simpleString()}) AS {field.name}"
            for field in TABLE_SCHEMAS[table]
        )
    )


def write_table(
    rows: DataFrame, location: str, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Write ``rows`` to a new folder. Returns a DataFrame over the written data, and the values of ``metrics``.

    The metrics are aggregates observed during the write. They need no second pass, and retried
    tasks are counted only once.
    """
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    (rows.observe(observation, *metric_exprs) if metric_exprs else rows).write.parquet(
        location
    )
    return read_parquet(rows.sparkSession, rows.schema, location), (
        observation.get if metric_exprs else {}
    )
