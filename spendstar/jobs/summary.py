"""A materialized summary by card and month, updated incrementally from new facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendstar.functions import measures as m
from spendstar.plans.rollup import to_rollup_cells
from spendstar.plans.staging import materialize, scratch_scope
from spendstar.schema import TOTAL
from spendstar.sources.keyed import CHANGE_VERSION_COL, read_latest_rows, upsert
from spendstar.sources.store import TableStore
from spendstar.star import Star

_TABLE = "monthly_summary"
_MERGE_KEY = ["card_id", "year_month"]
_AMOUNT_COLUMNS = ("purchases", "refunds", "net")


def merge_into_summary(
    store: TableStore, star: Star, facts: DataFrame, batch_id: str
) -> TableStore:
    """Merge ``facts`` into the summary. Idempotent: a ``batch_id`` that was already merged is skipped.

    All measures are additive, so late-arriving facts simply update earlier months, previous facts are
    never reread, and only changed rows are written. ``star`` provides the date dimension.
    """
    merged_batches = store.marks.get("batches", [])
    if batch_id in merged_batches:
        return store
    with store.draft() as txn, scratch_scope():
        changes = (
            star.describe_cells(to_rollup_cells(facts), *_MERGE_KEY)
            .groupBy(*_MERGE_KEY)
            .agg(
                m.n_transactions(),
                m.purchases(),
                m.refunds(),
                m.net(),
                F.lit("inserted").alias("merge_action"),
            )
        )
        if _TABLE in store.names:
            changes = materialize(changes)
            existing_rows = read_latest_rows(
                store, _TABLE, _MERGE_KEY, among=changes
            ).drop(CHANGE_VERSION_COL)
            changes = (
                changes.unionByName(existing_rows)
                .groupBy(*_MERGE_KEY)
                .agg(
                    F.sum("n_transactions").alias("n_transactions"),
                    *(F.sum(name).cast(TOTAL).alias(name) for name in _AMOUNT_COLUMNS),
                    F.when(F.count("*") > 1, "updated")
                    .otherwise("inserted")
                    .alias("merge_action"),
                )
            )
        upsert(txn, _TABLE, _MERGE_KEY, changes)
        txn.marks["batches"] = [*merged_batches, batch_id]
        txn.marks["last_merge"] = txn.version
        return txn.commit()


def read_summary(store: TableStore) -> DataFrame:
    """Return the current summary. ``merge_action`` shows whether the last merge inserted, updated or kept each row."""
    action = F.when(
        F.col(CHANGE_VERSION_COL) == store.marks["last_merge"], F.col("merge_action")
    ).otherwise("kept")
    return (
        read_latest_rows(store, _TABLE, _MERGE_KEY)
        .withColumn("merge_action", action)
        .drop(CHANGE_VERSION_COL)
    )
