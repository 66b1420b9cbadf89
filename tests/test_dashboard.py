"""Tests for dashboard selections and the jobs that publish all panels and reports."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from spendstar.jobs import publish
from spendstar.operators import charges, panels
from spendstar.operators.selection import Selection, apply_selection, selections_table
from spendstar.session import temporary_settings
from spendstar.star import Star
from tests.helpers import (
    BASE_DATE,
    to_comparable_tuples,
    make_fact,
    run_sql,
    make_star_schema,
    get_reference_sql,
    texts,
    to_tuples,
)


def test_pivots_heat_map_for_single_selection(spark):
    facts = [
        make_fact(1, "5"),
        make_fact(2, "7", card_id=2, date_id=70),
        make_fact(3, "-1", date_id=100),
        make_fact(4, "9", card_id=3),
    ]
    selection = Selection(card_labels=("Holder 1 (****0001)", "Holder 2 (****0001)"))
    pivoted = panels.pivot_heat_map(
        panels.panel_card_month_matrix(
            apply_selection(make_star_schema(spark, facts), selection)
        ),
        1,
    )
    assert pivoted.columns == [
        "selection_id",
        "card_label",
        "2025-01",
        "2025-03",
        "2025-04",
    ]
    assert sorted(texts(pivoted)) == [
        "1 | Holder 1 (****0001) | 5.00 | 0.00 | 0.00",
        "1 | Holder 2 (****0001) | 0.00 | 7.00 | 0.00",
    ]


def test_sparse_matrix_pivot_sizes_partitions_for_dense_output(spark, monkeypatch):
    monkeypatch.setattr("spendstar.plans.sizing.ROWS_PER_TASK", 100)
    star = make_star_schema(
        spark, [make_fact(i, "1", card_id=i, date_id=31 * (i % 10)) for i in range(400)]
    )
    pivoted = panels.pivot_heat_map(
        panels.panel_card_month_matrix(apply_selection(star, Selection()))
    )
    cards_per_partition = Counter(
        row[-1] for row in to_tuples(pivoted.withColumn("task", F.spark_partition_id()))
    )
    assert (
        cards_per_partition.total() == 400 and max(cards_per_partition.values()) <= 25
    )


def test_kpis_with_one_selection_per_card(spark):
    star = make_star_schema(
        spark, [make_fact(i, i, card_id=i % 300) for i in range(1, 901)]
    )
    selections = selections_table(
        spark, {i: Selection([f"Holder {i} (****0001)"]) for i in range(1, 300)}
    )
    kpis = panels.panel_kpis(apply_selection(star, selections)).select(
        "selection_id", "purchases"
    )
    assert dict(to_tuples(kpis)) == {i: 3 * i + 900 for i in range(1, 300)}


def test_latest_transactions_extend_lookback_when_recent_rows_lack_merchant(spark):
    facts = [
        make_fact(
            day, "1", date_id=day, merchant_id=1 if day < 20 or day == 39 else 404
        )
        for day in range(40)
    ]
    star = make_star_schema(
        spark, facts, dim_merchant=[{"merchant_id": 1, "merchant": "Shop"}]
    )
    selections = {
        1: Selection(),
        2: Selection(date_to=BASE_DATE + dt.timedelta(15)),
        3: Selection(date_to=BASE_DATE),
    }
    latest = panels.panel_transactions(
        apply_selection(star, selections_table(spark, selections)), n=3
    )
    expected = [(1, 18), (1, 19), (1, 39), (2, 13), (2, 14), (2, 15), (3, 0)]
    assert (
        sorted(to_tuples(latest.select("selection_id", "transaction_id"))) == expected
    )


def _assert_store_matches_reference_sql(store, data_dir):
    for name in store.names:
        expected = run_sql(data_dir, get_reference_sql(name))
        assert Counter(to_comparable_tuples(store.read(name))) == Counter(
            to_comparable_tuples(expected)
        ), name


def test_analytics_rerun_overwrites_all_reports(
    spark, tmp_path, empty_dir, awkward_dir
):
    for data_dir in (awkward_dir, empty_dir):
        store = publish.run_analytics(
            Star.from_folder(spark, data_dir), tmp_path
        ).reopen()
        assert len(store.names) == 24
        _assert_store_matches_reference_sql(store, data_dir)


def test_dashboard_refresh_overwrites_all_panels(
    spark, tmp_path, empty_dir, awkward_dir
):
    for data_dir in (awkward_dir, empty_dir):
        selections = spark.read.parquet(f"{data_dir}/dashboard_selections.parquet")
        store = publish.refresh_dashboard(
            Star.from_folder(spark, data_dir), selections, tmp_path
        ).reopen()
        assert len(store.names) == 12
        _assert_store_matches_reference_sql(store, data_dir)


def test_fact_scans_are_bounded_when_cards_exceed_broadcast_threshold(
    spark, tmp_path, data_root
):
    data_dir = str(data_root / "sf0.1")
    rows_read = spark.sparkContext.accumulator(0)

    @F.arrow_udf("long")
    def count_rows(ids):
        rows_read.add(len(ids))
        return ids

    star = Star.from_folder(spark, data_dir)
    n_facts = star.facts.count()
    star = star.with_facts(
        star.facts.filter(count_rows.asNondeterministic()("transaction_id").isNotNull())
    )
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        actual = charges.recurring_charges(star).toArrow()
        assert rows_read.value == n_facts
        selections = spark.read.parquet(f"{data_dir}/dashboard_selections.parquet")
        store = publish.refresh_dashboard(star, selections, tmp_path)
    assert rows_read.value <= (1 + 6) * n_facts
    assert Counter(to_tuples(actual)) == Counter(
        to_tuples(run_sql(data_dir, get_reference_sql("recurring_charges")))
    )
    _assert_store_matches_reference_sql(store, data_dir)
