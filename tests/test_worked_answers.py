"""Test reports, panels and analyses against hand-computed results on a small synthetic fact table."""

import datetime as dt
from decimal import Decimal

import pytest

from spendstar.operators import charges, installments, labels, panels, reports
from spendstar.operators.selection import Selection, apply_selection, selections_table
from tests.helpers import make_fact, make_df, make_star_schema, texts, to_tuples

# Day 0 is Wednesday 1 January 2025, and day 31 is Saturday 1 February. Cards 1 and 2 tie on purchases
# and cards 1 and 3 on refunds. Card 3 has no purchases, and card 4 has only a zero-amount transaction.
FACTS = [
    make_fact(1, "10.00"),
    make_fact(
        2,
        "20.01",
        date_id=31,
        category_id=2,
        merchant_id=2,
        installment_no=1,
        installment_count=3,
    ),
    make_fact(3, "-5.00", date_id=31),
    make_fact(
        4,
        "25.01",
        card_id=2,
        merchant_id=3,
        amount_usd=Decimal(5),
        fx_rate=Decimal("5.002"),
    ),
    make_fact(
        5,
        "5.00",
        card_id=2,
        merchant_id=2,
        amount_usd=Decimal(5),
        installment_no=1,
        installment_count=1,
    ),
    make_fact(6, "-1.00", card_id=3, category_id=2),
    make_fact(7, "-4.00", card_id=3, category_id=2),
    make_fact(8, "0.00", card_id=4),
]

EXPECTED_REPORTS = {
    reports.spend_by_card: [
        "Holder 3 | 0001 | 2 | -5.00 | None | -5.00 | None",
        "Holder 4 | 0001 | 1 | 0.00 | None | None | None",
        "Holder 1 | 0001 | 3 | 25.01 | 30.01 | -5.00 | 15.01",
        "Holder 2 | 0001 | 2 | 30.01 | 30.01 | None | 15.01",
    ],
    reports.spend_by_card_month: [
        "2025 | 1 | Janeiro | Holder 3 | 0001 | 2 | -5.00 | None",
        "2025 | 1 | Janeiro | Holder 4 | 0001 | 1 | 0.00 | None",
        "2025 | 1 | Janeiro | Holder 2 | 0001 | 2 | 30.01 | 30.01",
        "2025 | 1 | Janeiro | Holder 1 | 0001 | 1 | 10.00 | 10.00",
        "2025 | 2 | Fevereiro | Holder 1 | 0001 | 2 | 15.01 | 20.01",
    ],
    reports.card_kpis: [
        "Holder 3 | 0001 | 2 | 0 | 2 | None | None | None | None",
        "Holder 4 | 0001 | 1 | 0 | 0 | None | None | None | None",
        "Holder 1 | 0001 | 3 | 2 | 1 | 30.01 | 15.01 | 20.01 | 10.00",
        "Holder 2 | 0001 | 2 | 2 | 0 | 30.01 | 15.01 | 25.01 | 5.00",
    ],
    reports.category_by_card: [
        "Category 1 | Holder 2 | 0001 | 2 | 30.01",
        "Category 1 | Holder 1 | 0001 | 1 | 10.00",
        "Category 2 | Holder 1 | 0001 | 1 | 20.01",
    ],
    reports.top_merchants: [
        "Shop 2 | 2 | 25.01 | 12.51",
        "Shop 3 | 1 | 25.01 | 25.01",
        "Shop 1 | 1 | 10.00 | 10.00",
    ],
    reports.merchant_by_holder: [
        "Holder 1 | Shop 2 | 1 | 20.01",
        "Holder 1 | Shop 1 | 1 | 10.00",
        "Holder 2 | Shop 3 | 1 | 25.01",
        "Holder 2 | Shop 2 | 1 | 5.00",
    ],
    reports.installments_by_holder: [
        "Holder 1 | 1 | 1 | 10.00 | 20.01",
        "Holder 2 | 1 | 1 | 25.01 | 5.00",
        "Holder 3 | 0 | 0 | None | None",
        "Holder 4 | 0 | 0 | None | None",
    ],
    reports.refunds_by_card: [
        "Holder 1 | 0001 | 1 | -5.00 | -5.00",
        "Holder 3 | 0001 | 2 | -5.00 | -4.00",
    ],
    reports.refunds_by_category: ["Category 1 | 1 | -5.00", "Category 2 | 2 | -5.00"],
    reports.monthly_refund_impact: [
        "2025 | 1 | Janeiro | 40.01 | -5.00 | 35.01",
        "2025 | 2 | Fevereiro | 20.01 | -5.00 | 15.01",
    ],
    reports.fx_transactions: [
        "Holder 2 | 2025 | 1 | Janeiro | Shop 3 | 5.00 | 5.0020 | 25.01",
        "Holder 2 | 2025 | 1 | Janeiro | Shop 2 | 5.00 | None | 5.00",
    ],
    reports.standard_measures: ["8 | 50.02 | 6.25 | -10.00 | 20.01"],
}

# Expected output when filtered to Category 1. The two refund panels ignore this filter.
EXPECTED_PANELS = {
    panels.panel_kpi_text: ["1 | 5 | R$ 40,01 | R$ 5,00 | R$ 35,01 | R$ 13,34"],
    panels.panel_monthly: ["1 | 2025-01 | 40.01 | None", "1 | 2025-02 | None | -5.00"],
    panels.panel_top_categories: ["1 | Category 1 | 40.01 | 100.0"],
    panels.panel_cards: [
        "1 | Holder 4 (****0001) | None | 0",
        "1 | Holder 2 (****0001) | 30.01 | 2",
        "1 | Holder 1 (****0001) | 10.00 | 1",
    ],
    panels.panel_weekday: ["1 | 3 | Quarta-feira | 3 | 40.01"],
    panels.panel_refunds_by_card: [
        "1 | Holder 1 (****0001) | 1 | -5.00 | 5.00",
        "1 | Holder 3 (****0001) | 2 | -5.00 | 5.00",
    ],
    panels.panel_refunds_by_category: [
        "1 | Category 1 | 1 | -5.00 | 5.00",
        "1 | Category 2 | 2 | -5.00 | 5.00",
    ],
}


@pytest.fixture(scope="module")
def star(spark):
    return make_star_schema(spark, FACTS)


@pytest.fixture(scope="module")
def selected(star):
    return apply_selection(star, Selection(categories=["Category 1"]))


@pytest.mark.parametrize("report", EXPECTED_REPORTS, ids=lambda report: report.__name__)
def test_reports(star, report):
    assert texts(report(star)) == EXPECTED_REPORTS[report]


@pytest.mark.parametrize("panel", EXPECTED_PANELS, ids=lambda panel: panel.__name__)
def test_panels(selected, panel):
    assert texts(panel(selected)) == EXPECTED_PANELS[panel]


def test_payment_mix_percentages_for_selection(selected):
    assert sorted(to_tuples(panels.panel_payment_mix(selected))) == [
        (1, "Parcelado", 1, 5, pytest.approx(100 / 3), pytest.approx(500 / 40.01)),
        (
            1,
            "À vista",
            2,
            Decimal("35.01"),
            pytest.approx(200 / 3),
            pytest.approx(3501 / 40.01),
        ),
    ]


def test_top_merchants_breaks_ties_by_name(star):
    assert texts(reports.top_merchants(star, n=1).select("merchant")) == ["Shop 2"]


def test_top_merchants_panel_clamps_top_n(spark):
    star = make_star_schema(
        spark, [make_fact(i, "1", merchant_id=i) for i in range(10, 50)]
    )
    requested = [None, -1, 4, 5, 17, 30, 31]
    expected = [10, 5, 5, 5, 17, 30, 30]
    selections = selections_table(
        spark, {key: Selection(top_n=top_n) for key, top_n in enumerate(requested)}
    )
    actual = panels.panel_top_merchants(apply_selection(star, selections)).select(
        "selection_id", "merchant"
    )
    assert sorted(to_tuples(actual)) == [
        (key, f"Shop {10 + i}") for key, n in enumerate(expected) for i in range(n)
    ]


def test_installment_plan_with_missing_and_duplicate_installments(spark):
    billed = [
        make_fact(i, "10", installment_no=no, installment_count=6)
        for i, no in enumerate([2, 2, 5, 7, 0])
    ]
    excluded = [
        make_fact(8, "-1", installment_no=3, installment_count=6),
        make_fact(9, "1", installment_no=1, installment_count=1),
    ]
    plans = installments.installment_plans(
        make_df(spark, "fact_transaction", billed + excluded)
    )
    assert texts(plans) == ["1 | 1 | 0 | 6 | 3 | 30.00 | 2 | 5 | 2 | 1 | 1"]


def test_only_identical_charges_in_same_load_are_duplicates(spark):
    excluded = [
        make_fact(4, "9", loaded_at=dt.datetime(2025, 7, 1)),
        make_fact(5, "9", installment_no=2),
    ]
    excluded += [make_fact(6, "-9"), make_fact(7, "-9")]
    facts = make_df(
        spark,
        "fact_transaction",
        [make_fact(3, "9"), make_fact(1, "9"), make_fact(2, "9"), *excluded],
    )
    assert texts(charges.duplicate_charges(facts)) == [
        "1 | 1 | 1 | 0 | 9.00 | 3 | 18.00"
    ]


def test_canonical_category_is_most_frequent_spelling_with_ties_broken_by_lowest_id(
    spark,
):
    names = ["PÃES/CAFÉS", "paes  cafes", "Pães & Cafés", "Posto"]
    categories = [{"category_id": i, "category": name} for i, name in enumerate(names)]
    star = make_star_schema(
        spark,
        [make_fact(1, "3", category_id=1), make_fact(2, "4", category_id=2)],
        dim_category=categories,
    )
    assert sorted(texts(labels.normalize_categories(star))) == [
        "0 | paes cafes | 0 | 1 | paes  cafes | 7.00",
        "1 | paes cafes | 1 | 1 | paes  cafes | 7.00",
        "2 | paes cafes | 1 | 1 | paes  cafes | 7.00",
        "3 | posto | 0 | 3 | Posto | None",
    ]
