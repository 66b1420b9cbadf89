"""Repair and compaction jobs. Each commits a new warehouse version, and earlier versions remain readable."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendstar.operators.audits import orphan_facts, orphan_keys
from spendstar.plans.combine import run_concurrently
from spendstar.plans.joins import join_lookup
from spendstar.plans.staging import materialize, materialize_with_metrics, scratch_scope
from spendstar.schema import (
    CARD,
    CATEGORY,
    DATE,
    FACT_TABLE,
    MERCHANT,
    TOTAL,
    UNKNOWN_CATEGORY,
    UNKNOWN_MERCHANT,
    Dimension,
)
from spendstar.sources.store import Transaction
from spendstar.sources.tables import conform_to_schema
from spendstar.sources.warehouse import (
    Warehouse,
    insert_rows,
    get_next_id,
    pop_matching_facts,
)
from spendstar.star import Star

QUARANTINED_FACTS = "quarantined_facts"
RELABELLED_FACTS = "relabelled_facts"
_DEFAULT_MEMBERS = {CATEGORY: UNKNOWN_CATEGORY, MERCHANT: UNKNOWN_MERCHANT}


def find_reloaded_files(facts: DataFrame) -> DataFrame:
    """Return the statements loaded more than once, with the count and net amount of their duplicate facts."""
    return (
        facts.filter("source_file IS NOT NULL")
        .groupBy("source_file", "loaded_at")
        .agg(F.count("*").alias("n"), F.sum("amount_brl").alias("net"))
        .groupBy("source_file")
        .agg(
            F.count("*").alias("n_loads"),
            F.min("loaded_at").alias("first_loaded_at"),
            (F.sum("n") - F.min_by("n", "loaded_at")).alias("n_removed"),
            (F.sum("net") - F.min_by("net", "loaded_at"))
            .cast(TOTAL)
            .alias("net_removed"),
        )
        .filter("n_loads > 1")
    )


def remove_reloaded_facts(warehouse: Warehouse) -> tuple[Warehouse, DataFrame]:
    """Keep only the first load of each statement. Return the repaired warehouse and the ``find_reloaded_files`` result.

    Identical charges within one load are legitimate and are kept, as are facts with a null ``source_file``.
    """
    facts = warehouse.read(FACT_TABLE)
    reloaded_files = materialize(find_reloaded_files(facts))
    if reloaded_files.isEmpty():
        return warehouse, reloaded_files
    joined = join_lookup(
        facts,
        reloaded_files.select("source_file", "first_loaded_at"),
        ["source_file"],
        "left",
    )
    deduplicated = joined.filter(
        "first_loaded_at IS NULL OR loaded_at = first_loaded_at"
    )
    with warehouse.draft() as txn:
        txn.replace(FACT_TABLE, deduplicated.select(facts.columns))
        return txn.commit(), reloaded_files


def _get_or_create_default_member(txn: Transaction, dimension: Dimension) -> int:
    """Return the ID of the dimension's "unknown" member, inserting it if it does not exist."""
    label = F.lit(_DEFAULT_MEMBERS[dimension])
    member_id = (
        txn.read(dimension.table)
        .filter(F.col(dimension.key[0]) == label)
        .agg(F.min(dimension.id))
        .first()[0]
    )
    if member_id is None:
        member_id = get_next_id(txn, dimension.table)
        row = txn.spark.range(member_id, member_id + 1, numPartitions=1).select(
            "id", label
        )
        insert_rows(txn, dimension.table, row.toDF(dimension.id, *dimension.key))
    return member_id


def repair_orphan_facts(warehouse: Warehouse) -> Warehouse:
    """Restore referential integrity so that all reports count the same facts.

    Facts with a missing date or card cannot be repaired and are moved to ``QUARANTINED_FACTS``. Other orphans
    get the default member for a missing category or merchant, and their original rows are saved in
    ``RELABELLED_FACTS``. Both tables record the reason in ``missing_keys``. A warehouse with no orphans
    is returned unchanged.
    """

    def is_missing(dimension: Dimension) -> Column:
        return F.col("missing_keys").contains(dimension.id)

    is_unrepairable = is_missing(DATE) | is_missing(CARD)
    with scratch_scope(), warehouse.draft() as txn:
        repair_counts = {
            dimension.id: F.count_if(is_missing(dimension) & ~is_unrepairable)
            for dimension in _DEFAULT_MEMBERS
        }
        orphans, metrics = materialize_with_metrics(
            orphan_facts(warehouse.star), n=F.count("*"), **repair_counts
        )
        if not metrics["n"]:
            return warehouse
        pop_matching_facts(txn, orphans.select("transaction_id"))
        txn.extend(QUARANTINED_FACTS, orphans.filter(is_unrepairable))
        txn.extend(RELABELLED_FACTS, orphans.filter(~is_unrepairable))
        repaired_keys = {
            dimension.id: F.when(
                is_missing(dimension), _get_or_create_default_member(txn, dimension)
            ).otherwise(F.col(dimension.id))
            for dimension in _DEFAULT_MEMBERS
            if metrics[dimension.id]
        }
        insert_rows(
            txn,
            FACT_TABLE,
            conform_to_schema(
                orphans.filter(~is_unrepairable).withColumns(repaired_keys), FACT_TABLE
            ),
        )
        if (
            remaining_orphans := orphan_keys(Star(txn.read))
            .filter("n_orphans > 0")
            .collect()
        ):
            raise RuntimeError(
                f"The repair was undone, as it left broken references: {remaining_orphans}."
            )
        return txn.commit()


def _repartition_for_compaction(warehouse: Warehouse, table: str) -> DataFrame:
    """Range-partition facts by date for file skipping, then by ID to split skewed dates. Rebalance other tables."""
    df = warehouse.read(table)
    sort_cols = (DATE.id, "transaction_id")
    return (
        df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
        if table == FACT_TABLE
        else df.hint("rebalance")
    )


def compact(warehouse: Warehouse, tables: Iterable[str] | None = None) -> Warehouse:
    """Rewrite each table that has been appended to by multiple runs as one folder of evenly sized files."""
    fragmented_tables = [
        name for name in tables or warehouse.names if len(warehouse.parts(name)) > 1
    ]
    if not fragmented_tables:
        return warehouse
    with warehouse.draft() as txn:
        run_concurrently(
            warehouse.spark,
            (
                partial(txn.replace, name, _repartition_for_compaction(warehouse, name))
                for name in fragmented_tables
            ),
        )
        return txn.commit()
