"""Merge-on-read upserts, whose cost scales with the size of the change rather than the table.

Changed rows are appended with the store's version, and readers select the latest row for each
key. After several upserts the table is compacted to one row per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendstar.plans.ordering import top_n_per_group
from spendstar.sources.store import Transaction, TableStore

CHANGE_VERSION_COL = "changed_in_version"
MAX_PARTS = 8


def read_latest_rows(
    store: TableStore,
    name: str,
    key_cols: Sequence[str],
    among: DataFrame | None = None,
) -> DataFrame:
    """Return the latest row for each key, optionally restricted to the keys in ``among``.

    ``CHANGE_VERSION_COL`` holds the version that wrote each row.
    """
    df = store.read(name)
    if among is not None:
        df = df.join(among, list(key_cols), "left_semi")
    if len(store.parts(name)) <= 1:
        return df
    return top_n_per_group(df, key_cols, [F.desc(CHANGE_VERSION_COL)], 1).drop("place")


def upsert(
    txn: Transaction, name: str, key_cols: Sequence[str], updates: DataFrame
) -> None:
    """Insert or update rows by key. ``updates`` must have at most one row per key."""
    txn.append(
        name, updates.withColumn(CHANGE_VERSION_COL, F.lit(txn.version).cast("long"))
    )
    if len(txn.parts(name)) > MAX_PARTS:
        txn.replace(name, read_latest_rows(txn, name, key_cols))
