"""Tests for query plans and plan helpers: equivalence to standard Spark operations, skew handling and pushdown."""

import datetime as dt
import random
import re
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from spendstar.jobs.load import validate_lines, exclude_files
from spendstar.operators import panels, reports
from spendstar.operators.selection import Selection, apply_selection
from spendstar.plans.components import connected_components
from spendstar.plans.joins import fits_broadcast, join_lookup, bloom_filter_by_keys
from spendstar.plans.ordering import add_global_row_number, add_running_totals
from spendstar.queries.catalog import QUERIES
from spendstar.schema import CARD
from spendstar.session import temporary_settings
from spendstar.star import Star
from tests.helpers import BASE_DATE, to_tuples


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def sample_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with one hot key in a third of the rows and null keys in another ninth."""
    key = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 9 > 1 THEN id END AS key"
    return spark.range(0, 72_000, numPartitions=8).selectExpr(key)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_standard_join(spark, as_if_large, skewed, how):
    lookup = spark.range(0, 72_000, 2).selectExpr("id AS key", "-id AS value")
    assert Counter(to_tuples(join_lookup(skewed, lookup, ["key"], how))) == Counter(
        to_tuples(skewed.join(lookup, "key", how))
    )


def test_salted_join_spreads_hot_and_null_keys_across_partitions(
    spark, as_if_large, skewed
):
    joined = join_lookup(
        skewed,
        spark.range(72_000).selectExpr("id AS key", "id AS value"),
        ["key"],
        "left",
    )
    partition_sizes = Counter(
        partition
        for partition, _ in to_tuples(joined.select(F.spark_partition_id(), "value"))
    )
    assert max(partition_sizes.values()) < 72_000 / 4


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark, skewed):
    keys = skewed.filter("key IS NULL OR key % 50 = 1")
    filtered = bloom_filter_by_keys(skewed, keys, ["key"], keys.distinct().count())
    assert (
        filtered.columns == ["key"]
        and keys.exceptAll(filtered).isEmpty()
        and filtered.count() < keys.count() + 1000
    )


def test_fits_broadcast_respects_session_threshold(spark):
    for threshold, expected in [
        ("-1", False),
        ("1k", False),
        ("1MB", True),
        ("10485760b", True),
    ]:
        with temporary_settings(
            spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}
        ):
            assert fits_broadcast(spark.range(1000)) == expected


def test_row_numbers_are_consecutive_and_ordered_across_partitions(spark, as_if_large):
    keys = spark.range(5000).selectExpr("md5(string(id)) AS key")
    numbered = sorted(to_tuples(add_global_row_number(keys, ["key"], "n", start=10)))
    assert numbered == list(
        enumerate(sorted(key for (key,) in to_tuples(keys)), start=10)
    )


def test_running_totals_match_window_sum(spark, as_if_large):
    df = spark.range(-500, 500).selectExpr(
        "id", "id % 3 AS team", "id * id % 17 AS value"
    )
    actual = add_running_totals(
        df, ["team"], F.floor(F.col("id") / 37), ["id"], {"total": "value"}
    )
    expected = df.withColumn(
        "total", F.sum("value").over(Window.partitionBy("team").orderBy("id"))
    )
    assert sorted(to_tuples(actual.select(expected.columns))) == sorted(
        to_tuples(expected)
    )


def test_connected_components_of_chain_star_and_pairs(spark):
    chain = random.Random(2).sample(range(400), 400)
    star_nodes = range(1000, 1300)
    edges = [
        *zip(chain, chain[1:]),
        *((star_nodes[-1], node) for node in star_nodes),
        (-1, -2),
        (-2, -1),
        (-5, -5),
    ]
    components = {}
    for node, component in to_tuples(
        connected_components(spark.createDataFrame(edges, "a long, b long"))
    ):
        components.setdefault(component, []).append(node)
    assert sorted(map(sorted, components.values())) == [
        [-5],
        [-2, -1],
        list(range(400)),
        list(star_nodes),
    ]


def test_cleaning_plan_has_no_shuffle_or_python_udf(spark, sample_dir, plan_of):
    assert not re.search(
        "Exchange|Python", plan_of(QUERIES["clean_transactions"](spark, sample_dir))
    )


def test_validation_codegen_stays_below_jit_method_size_limit(
    spark, sample_dir, plan_of
):
    lines = exclude_files(
        QUERIES["read_statements"](spark, sample_dir),
        spark.sql("SELECT 'x' AS source_file"),
    )
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        method_sizes = re.findall(
            r"maxMethodCodeSize:(\d+)", plan_of(validate_lines(lines), "codegen")
        )
    assert max(map(int, method_sizes)) < 8000


def test_report_uses_column_pruning_and_predicate_pushdown(spark, sample_dir, plan_of):
    plan = plan_of(
        reports.top_merchants(Star.from_folder(spark, sample_dir)), "formatted"
    )
    assert "ReadSchema: struct<merchant_id:bigint,amount_brl:decimal(12,2)>" in plan
    assert "GreaterThan(amount_brl,0.00)" in plan
    assert "TakeOrderedAndProject" in plan


def test_executive_summary_scans_no_fact_column_twice(spark, sample_dir, plan_of):
    plan = plan_of(
        reports.executive_summary(Star.from_folder(spark, sample_dir)), "formatted"
    )
    scans = re.findall(r"fact_transaction.*?ReadSchema: struct<(.*?)>", plan, re.DOTALL)
    assert set(Counter(re.findall(r"(\w+):", ",".join(scans))).values()) == {1}


def test_facts_are_aggregated_before_joining_large_dimension(
    spark, as_if_large, sample_dir, plan_of
):
    plan = plan_of(reports.spend_by_card(Star.from_folder(spark, sample_dir)))
    assert "Broadcast" not in plan
    assert plan.index("SortMergeJoin") < plan.index("HashAggregate(keys=[card_id")


def test_panel_without_card_columns_avoids_shuffle_join_with_large_card_dimension(
    spark, data_root, plan_of
):
    star = Star.from_folder(spark, str(data_root / "sf0.1"))
    last_month = Selection(date_from=dt.date(2026, 2, 1))
    expected = to_tuples(panels.panel_weekday(apply_selection(star, last_month)))
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        assert not fits_broadcast(star.members(CARD))
        panel = panels.panel_weekday(apply_selection(star, last_month))
        assert "hashpartitioning(card_id" not in plan_of(panel)
        assert to_tuples(panel) == expected


def test_short_date_range_is_pushed_down_as_in_filter_regardless_of_id_order(
    spark, awkward_dir, plan_of
):
    star = Star.from_folder(spark, awkward_dir)
    date_range = (dt.date(2025, 9, 1), dt.date(2025, 9, 30))
    candidates = apply_selection(star, Selection((), (), *date_range)).candidates
    facts_with_date = star.describe(star.facts, "calendar_date")
    assert "In(date_id," in plan_of(candidates, "formatted")
    assert (
        candidates.count()
        == facts_with_date.filter(F.col("calendar_date").between(*date_range)).count()
        > 0
    )


def test_selection_is_pushed_down_without_cross_join(spark, sample_dir, plan_of):
    selected = apply_selection(
        Star.from_folder(spark, sample_dir), Selection(date_from=BASE_DATE)
    )
    plan = plan_of(panels.panel_top_merchants(selected), "formatted")
    assert "GreaterThanOrEqual(date_id," in plan
    assert not re.search("Cartesian|NestedLoop", plan)
    assert re.search(r"row_number\(\), 30, Partial", plan)
