"""Warehouse storage: four dimension tables, the fact table and the load log, versioned together."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendstar.plans.combine import union_by_name, run_concurrently
from spendstar.plans.joins import join_lookup
from spendstar.plans.staging import materialize_with_metrics
from spendstar.schema import FACT_TABLE, WAREHOUSE_SCHEMAS, get_id_column
from spendstar.sources.store import Transaction, TableStore
from spendstar.sources.tables import read_parquet, get_table_path
from spendstar.star import Star


class Warehouse(TableStore):
    """A snapshot of a warehouse. Before the first load, its six tables are empty but have their declared schemas."""

    DECLARED = WAREHOUSE_SCHEMAS

    @property
    def star(self) -> Star:
        """The star schema at this version, for audits, reports and panels."""
        return Star(self.read)


def open_warehouse(
    spark: SparkSession, location: str, version: int | None = None
) -> Warehouse:
    """Open the warehouse at ``location``, or an empty one if none exists yet. Writes nothing."""
    return Warehouse.open(spark, location, version)


def get_next_id(store: TableStore, table: str) -> int:
    """Return the next available id for ``table`` from the high-water marks, without scanning it.

    It also exceeds every id referenced by a fact, so a new dimension row never matches an orphaned fact.
    """
    return (
        max(
            store.marks.get(f"last_id.{table_name}.{get_id_column(table)}", 0)
            for table_name in (table, FACT_TABLE)
        )
        + 1
    )


def _max_id_metrics(table: str) -> dict[str, Column]:
    return {
        name: F.max(name)
        for name in WAREHOUSE_SCHEMAS[table].names
        if name.endswith("_id")
    }


def _update_id_high_water_marks(
    txn: Transaction, table: str, max_ids: Mapping[str, int | None]
) -> None:
    for column in _max_id_metrics(table):
        mark_key = f"last_id.{table}.{column}"
        txn.marks[mark_key] = max(txn.marks.get(mark_key, 0), max_ids[column] or 0)


def insert_rows(txn: Transaction, table: str, rows: DataFrame) -> tuple[DataFrame, int]:
    """Append rows that already have ids to a warehouse table. Returns the written rows and their count."""
    written_rows, metrics = txn.extend(table, rows, **_max_id_metrics(table))
    _update_id_high_water_marks(txn, table, metrics)
    return written_rows, metrics["n_rows"]


def pop_matching_facts(txn: Transaction, keys: DataFrame) -> DataFrame:
    """Delete and return the facts that match a row of the materialized ``keys`` on all of its columns.

    Only the parts that contain matching facts are rewritten, and the deleted ids are never reused.
    """
    schema = txn.schema(FACT_TABLE)
    parts = txn.parts(FACT_TABLE)
    if not parts:
        return txn.read(FACT_TABLE)
    facts = union_by_name(
        read_parquet(txn.spark, schema, part).withColumn("part", F.lit(part))
        for part in parts
    )
    matched_facts, metrics = materialize_with_metrics(
        join_lookup(facts, keys, keys.columns, "left_semi"), parts=F.collect_set("part")
    )
    if affected_parts := metrics["parts"]:
        txn.rewrite(
            FACT_TABLE,
            affected_parts,
            lambda df: join_lookup(df, keys, keys.columns, "left_anti").select(
                df.columns
            ),
        )
    return matched_facts.select(schema.names)


def import_tables(warehouse: Warehouse, tables: Mapping[str, DataFrame]) -> Warehouse:
    """Import existing rows unchanged, including their ids. A schema mismatch in any table aborts the import."""
    with warehouse.draft() as txn:
        run_concurrently(
            warehouse.spark,
            (partial(insert_rows, txn, name, rows) for name, rows in tables.items()),
        )
        return txn.commit()


def register_external_tables(
    warehouse: Warehouse, data_dir: str, tables: Iterable[str] = WAREHOUSE_SCHEMAS
) -> Warehouse:
    """Initialize a new warehouse from the tables in ``data_dir``, without copying or modifying their files."""
    if warehouse.version:
        raise ValueError(
            f"Only a new warehouse can adopt tables, and {warehouse.root} is in use."
        )

    def register_table(table: str) -> None:
        txn.attach(table, get_table_path(data_dir, table))
        max_id_exprs = (
            expr.alias(column) for column, expr in _max_id_metrics(table).items()
        )
        _update_id_high_water_marks(
            txn, table, txn.read(table).agg(*max_id_exprs).first().asDict()
        )

    with warehouse.draft() as txn:
        run_concurrently(
            warehouse.spark, (partial(register_table, table) for table in tables)
        )
        return txn.commit()
