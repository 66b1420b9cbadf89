"""Tests for versioned tables: what is visible to readers before, during and after a transaction."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from spendstar.plans.staging import materialize, create_scratch_dir, scratch_scope
from spendstar.schema import WAREHOUSE_SCHEMAS
from spendstar.sources.keyed import MAX_PARTS, read_latest_rows, upsert
from spendstar.sources.store import ConcurrentWrite, SchemaMismatch, TableStore
from spendstar.sources.warehouse import import_tables, get_next_id, open_warehouse
from tests.helpers import make_df, to_tuples


def _read_ids(store, table="numbers"):
    return sorted(row.id for row in store.read(table).collect())


def _append_and_commit(store, df):
    txn = store.draft()
    txn.append("numbers", df)
    return txn.commit()


def test_commit_is_atomic_and_preserves_old_versions(spark, tmp_path):
    first = _append_and_commit(TableStore.open(spark, tmp_path), spark.range(2))
    txn = first.draft()
    txn.replace("numbers", spark.range(5, 6))
    txn.append("others", spark.range(1))
    assert (first.reopen().names, _read_ids(first.reopen())) == (["numbers"], [0, 1])
    txn.commit()
    assert (_read_ids(first.reopen()), _read_ids(first.reopen(), "others")) == (
        [5],
        [0],
    )
    assert (
        _read_ids(first)
        == _read_ids(TableStore.open(spark, tmp_path, version=1))
        == [0, 1]
    )


def test_conflicting_write_fails_and_cleans_up(spark, tmp_path):
    snapshot = TableStore.open(spark, tmp_path)
    _append_and_commit(snapshot, spark.range(1))
    with pytest.raises(ConcurrentWrite):
        _append_and_commit(snapshot, spark.range(7, 8))
    assert (_read_ids(snapshot.reopen()), snapshot.reopen().unused_folders()) == (
        [0],
        [],
    )


def test_store_can_be_moved(spark, tmp_path):
    _append_and_commit(TableStore.open(spark, tmp_path / "{here}"), spark.range(2))
    (tmp_path / "{here}").rename(tmp_path / "over [there]")
    assert _read_ids(TableStore.open(spark, tmp_path / "over [there]")) == [0, 1]


def test_new_warehouse_opens_with_empty_typed_tables_and_writes_nothing(
    spark, tmp_path
):
    warehouse = open_warehouse(spark, tmp_path)
    assert {
        name: warehouse.read(name).schema for name in warehouse.names
    } == WAREHOUSE_SCHEMAS
    assert all(warehouse.read(name).isEmpty() for name in warehouse.names)
    assert not list(tmp_path.iterdir())


def test_schema_mismatch_in_one_table_aborts_entire_import(spark, tmp_path):
    categories = make_df(spark, "dim_category", [{"category_id": 41, "category": "A"}])
    warehouse = open_warehouse(spark, tmp_path)
    with pytest.raises(SchemaMismatch):
        import_tables(
            warehouse, {"dim_category": categories, "dim_merchant": categories}
        )
    assert (warehouse.reopen().version, warehouse.unused_folders()) == (0, [])
    assert (
        get_next_id(
            import_tables(warehouse, {"dim_category": categories}), "dim_category"
        )
        == 42
    )


def test_tiered_compaction_limits_part_count_without_rewriting_large_part(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("spendstar.sources.store.PARTS_PER_TIER", 3)
    first = store = _append_and_commit(
        TableStore.open(spark, tmp_path), spark.range(50_000)
    )
    for start in range(50_000, 62_000, 1000):
        txn = store.draft()
        txn.extend("numbers", spark.range(start, start + 1000, numPartitions=1))
        store = txn.commit()
        assert len(store.parts("numbers")) <= 6
    assert store.parts("numbers")[0] == first.parts("numbers")[0] and _read_ids(
        store
    ) == list(range(62_000))
    assert (
        first.reopen().version
        == TableStore.open(spark, tmp_path, 11).reopen().version
        == 13
    )


def test_dimension_parts_are_compacted_and_empty_insert_adds_no_part(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("spendstar.sources.store.PARTS_PER_TIER", 2)
    warehouse = open_warehouse(spark, tmp_path)
    part_counts = []
    for ids in ([1], [], [2], [3]):
        categories = make_df(
            spark, "dim_category", [{"category_id": i, "category": str(i)} for i in ids]
        )
        warehouse = import_tables(warehouse, {"dim_category": categories})
        part_counts.append(len(warehouse.parts("dim_category")))
    assert part_counts == [1, 1, 2, 2]
    assert sorted(to_tuples(warehouse.read("dim_category"))) == [
        (1, "1"),
        (2, "2"),
        (3, "3"),
    ]


def test_upsert_keeps_latest_row_per_key_and_compacts_parts(spark, tmp_path):
    store = TableStore.open(spark, tmp_path)
    expected = {}
    for step in range(MAX_PARTS + 2):
        txn = store.draft()
        updates = spark.range(step, step + 2, numPartitions=1).selectExpr(
            "id", f"{step} AS step"
        )
        upsert(txn, "values", ["id"], updates)
        store = txn.commit()
        expected |= {step: step, step + 1: step}
    assert sorted(
        to_tuples(read_latest_rows(store, "values", ["id"]).select("id", "step"))
    ) == sorted(expected.items())
    assert len(store.parts("values")) == 2


def test_scratch_dir_on_cluster_requires_checkpoint_dir():
    cluster_session = Mock(
        conf={"spark.master": "yarn"},
        **{"sparkContext.getCheckpointDir.return_value": None},
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_dir(cluster_session)


def test_scratch_scope_removes_only_its_own_folders(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope():
        scoped_dir = Path(create_scratch_dir(spark).removeprefix("file:"))
        assert scoped_dir.is_dir()
    assert not scoped_dir.exists()
    assert unscoped_df.count() == 3
