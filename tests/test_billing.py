"""Tests for billing, rejected row recovery and the data dictionary, using synthetic rows and hand-computed results."""

import datetime as dt

from spendstar.dictionary import COLUMN_DOCS
from spendstar.jobs.load import load_folder
from spendstar.operators import billing, recovery
from spendstar.operators.adhoc import run_query
from spendstar.operators.cleaning import clean_transactions
from spendstar.schema import FACT_TABLE, RAW_FIELDS, WAREHOUSE_SCHEMAS
from spendstar.sources.tables import read_table
from spendstar.star import Star
from tests.helpers import (
    make_fact,
    make_df,
    make_line,
    make_star_schema,
    texts,
    to_tuples,
    write_statements,
)


def _make_billed_fact(month, transaction_id, amount, **overrides):
    return make_fact(
        transaction_id, amount, source_file=f"Fatura_{month}-10.csv", **overrides
    )


def test_billing_lag_counts_months_from_purchase_to_statement(spark):
    facts = [
        _make_billed_fact("2025-02", 1, "7"),
        _make_billed_fact("2025-02", 2, "10", installment_no=1),
        _make_billed_fact("2026-01", 3, "10", installment_no=12),
        _make_billed_fact("2026-01", 4, "-3", date_id=365),
        _make_billed_fact("2026-13", 5, "99"),
    ]
    assert sorted(texts(billing.billing_lag(make_star_schema(spark, facts)))) == [
        "2025-02 | 2025-01 | 1 | 2 | 7.00 | 10.00 | None",
        "2026-01 | 2025-01 | 12 | 1 | None | 10.00 | None",
        "2026-01 | 2026-01 | 0 | 1 | None | None | -3.00",
    ]


def test_open_installment_plan_distinguishes_missing_statement_from_inactive_card(
    spark,
):
    facts = [
        _make_billed_fact("2025-11", 1, "5", installment_no=1, installment_count=6),
        _make_billed_fact("2026-02", 2, "5", installment_no=4, installment_count=6),
        _make_billed_fact("2026-03", 3, "5", installment_no=5, installment_count=6),
        _make_billed_fact(
            "2025-11", 4, "5", card_id=2, installment_no=2, installment_count=2
        ),
        _make_billed_fact("2026-01", 5, "5", card_id=2),
        make_fact(6, "5", card_id=2),
        _make_billed_fact(
            "2025-12", 7, "5", card_id=3, installment_no=1, installment_count=2
        ),
    ]
    assert sorted(
        texts(billing.missing_statements(make_df(spark, FACT_TABLE, facts)))
    ) == [
        "1 | 2025-12 | 2026-01 | 2 | 1",
        "2 | 2025-12 | 2025-12 | 1 | 0",
        "2 | 2026-02 | 2026-03 | 2 | 0",
        "3 | 2026-01 | 2026-03 | 3 | 1",
    ]


def test_resent_statement_comparison_counts_duplicates_and_ignores_order(spark):
    def make_delivery(month, file_name, *merchants):
        return [
            make_line(
                delivery_date=dt.date(2026, month, 1),
                source_file=file_name,
                merchant=merchant,
            )
            for merchant in merchants
        ]

    lines = [
        *make_delivery(1, "a", "X", "X", None),
        *make_delivery(2, "a", None, "X", "X"),
        *make_delivery(3, "a", "X", "Y"),
        *make_delivery(3, "b", "X"),
    ]
    assert sorted(
        texts(billing.resent_statements(make_df(spark, "statement_lines", lines)))
    ) == [
        "a | 2026-02-01 | 2026-01-01 | 3 | 0 | 0 | identical",
        "a | 2026-03-01 | 2026-01-01 | 2 | 1 | 2 | changed",
    ]


def test_recovers_only_unambiguous_formats(spark):
    amounts = {
        "1.234,56": "1234.56",
        " -1.000.000,5": "-1000000.50",
        "R$ 5": "5.00",
        "R$-2.500,00": "-2500.00",
    }
    amounts |= {
        "-R$ 5,00": "-5.00",
        "- R$1.000,00": "-1000.00",
        "-R$ 1.234": None,
        "-R$ -5": None,
    }
    amounts |= dict.fromkeys(
        ["(5,00)", "5,00D", "R$ 1.234", "1,234.56", "12.34,56", "1.234.567", "R$", None]
    )
    dates = dict.fromkeys(
        ["2026-3-5", "05/03/26", "5/3/2026 14:30", "2026-03-05T00:00:00\t"],
        "2026-03-05",
    )
    dates |= dict.fromkeys(
        [
            "2026-02-29",
            "26-03-05",
            "05/03/026",
            "31/12/9999 00:00",
            "31/12/99",
            "1/4/26",
            None,
        ]
    )
    lines = [
        *(make_line(amount_brl_text=text) for text in amounts),
        *(make_line(purchase_date_text=text) for text in dates),
    ]
    recovered = recovery.recover_rejected_rows(
        make_df(spark, "statement_lines", [make_line(), *lines])
    ).collect()
    assert len(recovered) == 10
    parsed_amounts = {row.printed_amount: str(row.amount_brl) for row in recovered}
    parsed_dates = {row.printed_date: str(row.purchase_date) for row in recovered}
    assert {text: parsed_amounts.get(text) for text in amounts} == amounts
    assert {text: parsed_dates.get(text) for text in dates} == dates


def test_respell_adds_recovered_rows_and_leaves_others_unchanged(spark, data_root):
    lines = read_table(spark, data_root / "sf0.01", "statement_lines")
    strict = clean_transactions(lines)
    recovered = recovery.recover_rejected_rows(lines).select(strict.columns)
    assert not recovered.isEmpty()
    assert sorted(texts(clean_transactions(recovery.respell(lines)))) == sorted(
        texts(strict.union(recovered))
    )


def test_load_normalizes_formats_only_when_respell_is_enabled(spark, tmp_path):
    folder = write_statements(
        tmp_path / "in",
        {"Fatura_1.csv": ["2026-03-05;ANA;1;Mercado;LOJA;;0;0;1.234,56"]},
    )
    assert load_folder(spark, folder, tmp_path / "strict").facts.isEmpty()
    assert texts(
        load_folder(spark, folder, tmp_path / "other", respell=True).facts.select(
            "amount_brl"
        )
    ) == ["1234.56"]


def test_data_dictionary_matches_warehouse_schemas():
    assert {table: list(COLUMN_DOCS[table]) for table in COLUMN_DOCS} == {
        t: s.names for t, s in WAREHOUSE_SCHEMAS.items()
    }
    assert {
        entry.raw_field for table in COLUMN_DOCS.values() for entry in table.values()
    } == {*RAW_FIELDS, None}


def test_describe_shows_column_docs_as_comments(spark, awkward_dir):
    column_comments = run_query(
        Star.from_folder(spark, awkward_dir), f"DESCRIBE {FACT_TABLE}"
    ).select("col_name", "comment")
    assert to_tuples(column_comments) == [
        (name, entry.meaning) for name, entry in COLUMN_DOCS[FACT_TABLE].items()
    ]
