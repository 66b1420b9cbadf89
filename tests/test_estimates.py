"""Compare sketches with exact results and evaluate models on held-out data. All spending data is synthetic."""

import datetime as dt
import math
import random
from collections import Counter, defaultdict
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from spendstar.models import forecast, merchant_category
from spendstar.models.segments import segment_cards
from spendstar.operators import sketches
from spendstar.queries import estimates
from tests.helpers import make_fact, make_df, run_sql, make_star_schema, to_tuples


@pytest.fixture(scope="module")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


def test_distinct_counts_roll_up_without_double_counting(spark):
    facts = [
        make_fact(i, "0", card_id=i % 3000 - 5, merchant_id=0, date_id=40 * (i // 4000))
        for i in range(12_000)
    ]
    distinct_sketches = sketches.build_distinct_sketches(make_star_schema(spark, facts))
    for period, n_facts in [
        (F.col("year_month"), 4000),
        (F.substring("year_month", 1, 4), 12_000),
    ]:
        for row in sketches.estimate_distinct(distinct_sketches, period).collect():
            assert (row.n_transactions, row.approx_merchants) == (n_facts, 1)
            assert row.approx_cards == pytest.approx(3000, rel=0.03)


def test_distinct_counts_on_sample_data(spark, sample_dir):
    sql = """SELECT category, coalesce(month, 'all'), count(*), count(DISTINCT card_id), count(DISTINCT merchant_id)
        FROM (SELECT *, strftime(calendar_date, '%Y-%m') AS month FROM dim_date)
        JOIN fact_transaction USING (date_id) JOIN dim_category USING (category_id) GROUP BY category, ROLLUP (month)"""
    actual = sorted(to_tuples(estimates.approx_distinct_by_month(spark, sample_dir)))
    for estimated, exact in zip(
        actual, sorted(to_tuples(run_sql(sample_dir, sql))), strict=True
    ):
        assert estimated[:3] == exact[:3]
        assert estimated[3:] == pytest.approx(exact[3:], rel=0.03, abs=1)


def test_quantiles_are_observed_amounts_within_rank_error(spark):
    rng = random.Random(4)
    amounts = {
        1: [rng.choice([7, rng.randint(1, 10**6)]) for _ in range(30_000)],
        2: [9_999_999_999],
        3: [-5, 0],
    }
    facts = [
        make_fact(0, amount, category_id=key)
        for key, values in amounts.items()
        for amount in values
    ]
    rows = (
        sketches.approx_ticket_quantiles(make_star_schema(spark, facts))
        .orderBy("category")
        .collect()
    )
    assert [row.n_purchases for row in rows] == [30_000, 1]
    for row, values in zip(rows, amounts.values(), strict=False):
        for name, q in sketches.TICKET_QUANTILES.items():
            assert row[name] in values
            assert (
                sum(value < row[name] for value in values)
                <= (q + 0.001) * len(values) + 1
            )
            assert (
                sum(value <= row[name] for value in values)
                >= (q - 0.001) * len(values) - 1
            )


def test_detects_frequent_merchants_in_long_tailed_data(spark, as_if_large):
    merchant_expr = "CASE WHEN id % 1000 < 333 THEN -1 WHEN id % 1000 < 338 THEN -2 WHEN id % 1000 < 340 THEN -3 ELSE id END"
    facts = spark.range(0, 500_000, numPartitions=3).selectExpr(
        f"{merchant_expr} AS merchant_id", "1 AS amount_brl"
    )
    rows = sketches.approx_frequent_merchants(facts).collect()
    assert {row.merchant_id: row.approx_purchases for row in rows} == pytest.approx(
        {-1: 166_500, -2: 2500}, abs=200
    )
    assert {row.n_total for row in rows} == {500_000}


def test_category_model_learns_only_from_training_split(spark):
    business_types = ["PADARIA", "Farmácia", "posto"]
    merchants = [
        {
            "merchant_id": i,
            "merchant": f"PAG*{business_types[i % 3]} {chr(0x4E00 + i)} LTDA",
        }
        for i in range(60)
    ]
    merchants += [
        {"merchant_id": 61 + i, "merchant": name}
        for i, name in enumerate(["FARMACIA NOVA", "", "😀"])
    ]
    # Give held-out merchants a separate label to detect leakage: the model must never see it in training.
    facts = [
        make_fact(i, "1", merchant_id=i, category_id=i % 3 if i % 5 else 9)
        for i in range(60)
    ]
    labelled = merchant_category.labelled_merchants(
        make_star_schema(spark, facts, dim_merchant=merchants)
    )
    predicted = merchant_category.predict(merchant_category.train(labelled), labelled)
    expected = {i: f"Category {i % 3}" for i in range(60)} | {
        61: "Category 1",
        62: "Category 0",
        63: "Category 0",
    }
    assert (
        dict(to_tuples(predicted.select("merchant_id", "predicted_category")))
        == expected
    )


def test_known_categories_and_held_out_accuracy_on_sample_data(spark, sample_dir):
    sql = """SELECT merchant_id, first(category ORDER BY n DESC, category_id) FROM dim_merchant LEFT JOIN (
            SELECT merchant_id, category_id, category, count(*) AS n
            FROM fact_transaction JOIN dim_category USING (category_id)
            WHERE category != 'Não Categorizado' GROUP BY ALL
        ) USING (merchant_id) GROUP BY ALL"""
    rows = estimates.predict_merchant_category(spark, sample_dir).collect()
    assert {row.merchant_id: row.known_category for row in rows} == dict(
        to_tuples(run_sql(sample_dir, sql))
    )
    majority_class = Counter(
        row.known_category for row in rows if row.split_name == "train"
    ).most_common(1)[0][0]
    held_out = [row for row in rows if row.split_name == "test"]
    accuracy = fmean(row.predicted_category == row.known_category for row in held_out)
    baseline = fmean(row.known_category == majority_class for row in held_out)
    assert accuracy > baseline + 0.5
    metrics = estimates.merchant_category_accuracy(spark, sample_dir)
    assert to_tuples(metrics) == [pytest.approx((len(held_out), accuracy, baseline))]


def test_segments_recover_known_clusters_regardless_of_partitioning(spark):
    rng = random.Random(6)
    card_categories = {
        card: rng.choices(
            range(6), [30 if c == card % 6 else 1 for c in range(6)], k=40
        )
        for card in range(60)
    }
    card_categories |= {60: card_categories[0] * 3, 61: [0] * 19}
    rows = [
        make_fact(0, "1", card_id=card, category_id=c)
        for card, categories in card_categories.items()
        for c in categories
    ]
    facts = make_df(
        spark,
        "fact_transaction",
        [*rows, make_fact(0, "-1", card_id=61), make_fact(0, "0", card_id=62)],
    )
    input_dfs = (facts, facts.repartition(5))
    segments, repartitioned_segments = (
        dict(to_tuples(segment_cards(df).cards.select("card_id", "segment")))
        for df in input_dfs
    )
    assert segments == repartitioned_segments
    assert segments.pop(61) is None
    assert segments == {card: segments[card % 6] for card in range(61)}
    assert set(segments.values()) == {1, 2, 3, 4, 5, 6}


def test_uses_all_six_segments_when_most_profiles_are_nearly_identical(spark):
    category_counts = (
        [{1: 20}] * 900
        + [{2: 20}] * 50
        + [{1: 18, 3: 2}] * 50
        + [{1: 200 + i, 4: 1} for i in range(30)]
    )
    purchases = [
        (card, c)
        for card, counts in enumerate(category_counts)
        for c in Counter(counts).elements()
    ]
    facts = make_df(
        spark,
        "fact_transaction",
        [make_fact(0, "1", card_id=card, category_id=c) for card, c in purchases],
    )
    segments = dict(to_tuples(segment_cards(facts).cards.select("card_id", "segment")))
    assert (
        set(segments.values()) == {1, 2, 3, 4, 5, 6}
        and len({segments[card] for card in range(900)}) == 1
    )


def test_identical_profiles_form_single_segment(spark):
    result = segment_cards(
        make_df(
            spark,
            "fact_transaction",
            [make_fact(i, "1", card_id=i % 2) for i in range(40)],
        )
    )
    assert sorted(to_tuples(result.cards)) == [(0, 20, 1, 0), (1, 20, 1, 0)]
    assert to_tuples(result.segments) == [(1, 2, [(1, 1.0)])]


def test_segments_are_compact_and_converged_on_sample_data(spark, sample_dir):
    counts = defaultdict(Counter)
    purchases = run_sql(
        sample_dir,
        "SELECT card_id, category_id FROM fact_transaction WHERE amount_brl > 0",
    )
    for card, category in to_tuples(purchases):
        counts[card][category] += 1
    category_ids = sorted(set().union(*counts.values()))
    profiles = {
        card: [n[category_id] / n.total() for category_id in category_ids]
        for card, n in counts.items()
        if n.total() >= 20
    }
    cards = (
        estimates.card_segments(spark, sample_dir)
        .filter("segment IS NOT NULL")
        .collect()
    )
    assert {row.card_id for row in cards} == set(profiles)

    def compute_centroid(members):
        return [
            fmean(shares)
            for shares in zip(*(profiles[row.card_id] for row in members), strict=True)
        ]

    centroids = {
        segment: compute_centroid(row for row in cards if row.segment == segment)
        for segment in range(1, 7)
    }
    global_centroid = compute_centroid(cards)
    assert all(
        row.distance
        == pytest.approx(math.dist(profiles[row.card_id], centroids[row.segment]))
        for row in cards
    )
    assert (
        fmean(
            r.segment
            == min(
                centroids, key=lambda s: math.dist(profiles[r.card_id], centroids[s])
            )
            for r in cards
        )
        > 0.97
    )
    assert sum(row.distance**2 for row in cards) < 0.8 * sum(
        math.dist(p, global_centroid) ** 2 for p in profiles.values()
    )


def test_forecast_does_not_leak_future_data(spark):
    def run_forecast(facts):
        histories = forecast.build_card_histories(
            make_star_schema(spark, facts), dt.date(2026, 1, 1)
        )
        return sorted(to_tuples(forecast.predict(forecast.fit(histories), histories)))

    steady_facts = [
        make_fact(month, "100", date_id=15 + 30 * month) for month in range(12)
    ]
    sparse_facts = [
        make_fact(20, "50", card_id=2, date_id=364),
        make_fact(21, "70", card_id=3, date_id=-900),
    ]
    ignored_facts = [
        make_fact(22, "-9", date_id=360),
        make_fact(23, "9", date_id=360, installment_no=1),
    ]
    future_facts = [
        make_fact(30, "5000", date_id=365),
        make_fact(31, "5000", date_id=400),
        make_fact(32, "5", card_id=4, date_id=365),
    ]
    baseline = run_forecast(steady_facts + sparse_facts + ignored_facts)
    assert baseline[:2] == [
        (1, 100, 0, pytest.approx(100)),
        (2, 50, 0, pytest.approx(50)),
    ]
    # Card 3's last purchase was 30 months ago and still carries a small weight.
    assert baseline[2][:3] == (3, 0, 0) and 0 < baseline[2][3] <= 70 / 30
    assert run_forecast(steady_facts + sparse_facts + future_facts) == [
        (1, 100, 5000, baseline[0][3]),
        *baseline[1:],
    ]


def test_forecast_beats_naive_baseline_on_sample_data(spark, sample_dir):
    rows = estimates.forecast_card_spend(spark, sample_dir).collect()
    assert all(0 <= row.forecast < math.inf for row in rows)
    forecast_mae, naive_mae = (
        fmean(abs(float(r[name]) - float(r.actual)) for r in rows)
        for name in ("forecast", "last_month")
    )
    assert forecast_mae < naive_mae
    assert to_tuples(estimates.forecast_errors(spark, sample_dir)) == [
        pytest.approx((len(rows), forecast_mae, naive_mae))
    ]
