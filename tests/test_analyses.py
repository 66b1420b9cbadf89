"""Boundary tests for the analyses, and merchant grouping checked against a brute-force implementation."""

import random
import re
import unicodedata
from decimal import Decimal
from itertools import combinations

import pytest

from spendstar.jobs.summary import merge_into_summary, read_summary
from spendstar.operators import charges, installments, labels
from spendstar.sources.store import TableStore
from tests.helpers import make_fact, make_star_schema, texts, to_tuples


def test_refund_matches_latest_purchase_within_90_days(spark):
    purchases = [
        make_fact(1, "5"),
        make_fact(2, "5"),
        make_fact(3, "5", date_id=200),
        make_fact(4, "5", date_id=50, merchant_id=2),
    ]
    refunds = [make_fact(10 + day, "-5", date_id=day) for day in (-1, 0, 90, 91, 201)]
    matches = charges.match_refunds(make_star_schema(spark, purchases + refunds))
    expected = [
        (9, None, None),
        (10, 2, 0),
        (100, 2, 90),
        (101, None, None),
        (211, 3, 1),
    ]
    assert (
        sorted(to_tuples(matches.select("refund_id", "purchase_id", "days_between")))
        == expected
    )


def test_unusual_purchases_use_90_day_lookback_window(spark):
    def make_card_facts(card_id, n_history, day, amount):
        history = [
            make_fact(100 * card_id + i, "1", card_id=card_id) for i in range(n_history)
        ]
        return [*history, make_fact(card_id, amount, card_id=card_id, date_id=day)]

    cases = [
        (10, 90, "10.01"),
        (10, 91, "99"),
        (10, 0, "99"),
        (9, 1, "99"),
        (10, 1, "10"),
        (10, 1, "10.01"),
    ]
    facts = [
        row
        for card_id, case in enumerate(cases, start=1)
        for row in make_card_facts(card_id, *case)
    ]
    unusual = charges.unusual_purchases(make_star_schema(spark, facts)).select(
        "transaction_id", "n_history", "history_mean"
    )
    assert sorted(to_tuples(unusual)) == [(1, 10, 1), (6, 10, 1)]


def test_recurring_charge_spans_year_boundary_and_ends_at_gap(spark):
    days = [-45, -15, -14, 15, 75, 105]
    long_run = [make_fact(100 + step, "7", date_id=28 * step) for step in range(80)]
    star = make_star_schema(
        spark,
        [make_fact(i, "9.90", date_id=day) for i, day in enumerate(days)] + long_run,
    )
    assert sorted(texts(charges.recurring_charges(star))) == [
        "1 | 1 | 7.00 | 2025-01 | 2031-01 | 73 | 80",
        "1 | 1 | 9.90 | 2024-11 | 2025-01 | 3 | 4",
    ]


def test_recurring_charges_finds_runs_with_single_aggregation(spark):
    days = [0, 1, 31, 59, 120, 181, 212, 213, 214, 243, 273]
    star = make_star_schema(
        spark, [make_fact(i, "5", date_id=day) for i, day in enumerate(days)]
    )
    runs = charges.recurring_charges(star, min_months=1)
    assert sorted(texts(runs)) == [
        "1 | 1 | 5.00 | 2025-01 | 2025-03 | 3 | 4",
        "1 | 1 | 5.00 | 2025-05 | 2025-05 | 1 | 1",
        "1 | 1 | 5.00 | 2025-07 | 2025-10 | 4 | 6",
    ]
    assert (
        runs._jdf.queryExecution().optimizedPlan().toString().count("Aggregate [") == 1
    )


def test_daily_fx_rate_is_lower_median(spark):
    rates = map(Decimal, ["4.99", "5", "5.25", "5.2501"])
    facts = [
        make_fact(i, round(rate, 2), amount_usd=Decimal(1), fx_rate=rate)
        for i, rate in enumerate(rates)
    ]
    assert texts(charges.fx_conversion_check(make_star_schema(spark, facts).facts)) == [
        "3 | 5.25 | 5.25 | 5.2501 | 5.0000 | False | True"
    ]


def test_future_installments_use_only_latest_statement_month(spark):
    plan = {"installment_no": 1, "installment_count": 3}
    file_names = [
        "Fatura_2025-11-10.csv",
        "Fatura_2025-12.csv",
        "Fatura_2026-13-01.csv",
        "x_Fatura_2027-01-01.csv",
    ]
    facts = make_star_schema(
        spark,
        [
            make_fact(i, "10", source_file=name, **plan)
            for i, name in enumerate(file_names)
        ],
    ).facts
    projected = installments.future_installments(facts)
    assert sorted(texts(projected)) == [
        "1 | 2026-01 | 1 | 10.00",
        "1 | 2026-02 | 1 | 10.00",
    ]


def test_summary_merge_is_idempotent_and_writes_only_changed_rows(spark, tmp_path):
    star = make_star_schema(
        spark,
        [
            make_fact(1, "5"),
            make_fact(2, "7", card_id=2),
            make_fact(3, "-1"),
            make_fact(4, "2", date_id=40),
        ],
    )
    first = merge_into_summary(
        TableStore.open(spark, tmp_path),
        star,
        star.facts.filter("transaction_id < 3"),
        "a",
    )
    second = merge_into_summary(
        first, star, star.facts.filter("transaction_id >= 3"), "b"
    )
    assert (
        merge_into_summary(second.reopen(), star, star.facts, "a").version
        == second.version
    )
    assert sorted(texts(read_summary(second))) == [
        "1 | 2025-01 | 2 | 5.00 | -1.00 | 4.00 | updated",
        "1 | 2025-02 | 1 | 2.00 | None | 2.00 | inserted",
        "2 | 2025-01 | 1 | 7.00 | None | 7.00 | kept",
    ]
    assert spark.read.parquet(second.parts("monthly_summary")[-1]).count() == 2


def _is_one_edit_apart(a, b):
    shorter, longer = sorted((a, b), key=len)
    if len(shorter) == len(longer):
        return sum(x != y for x, y in zip(a, b, strict=True)) <= 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def _brute_force_groups(names):
    normalized = [
        re.sub("[^A-Z]", "", unicodedata.normalize("NFD", name.split("*")[-1]).upper())
        for name in names
    ]
    groups = [{i} for i in range(len(names))]
    for i, j in combinations(
        (i for i, text in enumerate(normalized) if len(text) >= 10), 2
    ):
        if groups[i] is not groups[j] and _is_one_edit_apart(
            normalized[i], normalized[j]
        ):
            merged = groups[i] | groups[j]
            for member in merged:
                groups[member] = merged
    return groups


@pytest.mark.parametrize("large", [False, True])
def test_merchant_groups_match_brute_force(spark, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    rng = random.Random(5)
    names = [
        "".join(rng.choices("AB", k=rng.randint(9, 12))) + f" {i}" for i in range(250)
    ]
    names += [
        "PAG*X*Padaria São João 12",
        "PADARIA SAO JOA",
        "padaria  sao joão",
        "curto",
        "CURTO",
        "",
        "*",
        "茶屋",
    ]
    names += [
        "Straße Central",
        "STRASSE CENTRAL",
        *("Q" * length for length in (63, 64, 65, 66, 68, 700, 701)),
    ]
    rng.shuffle(names)
    facts = [make_fact(i, i - 50, merchant_id=i) for i in range(0, len(names), 2)]
    star = make_star_schema(
        spark,
        facts,
        dim_merchant=[
            {"merchant_id": i, "merchant": name} for i, name in enumerate(names)
        ],
    )

    expected = [
        (
            i,
            min(group),
            len(group),
            sum(j - 50 for j in group if j > 50 and j % 2 == 0) or None,
        )
        for i, group in enumerate(_brute_force_groups(names))
    ]
    assert sorted(to_tuples(labels.merchant_name_groups(star))) == expected
