"""Edge case tests for column expressions. The malformed inputs are synthetic."""

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from spendstar.functions import calendar, money, parsing, text
from spendstar.schema import STAGED_AMOUNT, TOTAL
from spendstar.session import temporary_settings
from tests.helpers import make_date_row, to_tuples


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def apply(spark, request):
    """Yield a function that maps each input to an expression's result, with ANSI mode on and off."""

    def evaluate(expression, inputs):
        df = spark.createDataFrame(pa.table({"value": list(inputs)}))
        return dict(
            to_tuples(df.repartition(1).select("value", expression(F.col("value"))))
        )

    with temporary_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield evaluate


def test_strip_trims_unicode_whitespace(apply):
    expected = {
        "\t a  b\xa0 \r\n": "a  b",
        "\u3000": "",
        "\u200ba": "\u200ba",
        None: None,
    }
    assert apply(text.strip, expected) == expected


def test_title_case_matches_python(apply):
    rng = random.Random(1)
    names = ["rosa-lina D'ÉVORA", "j.p. DA  SILVA", "a| b|c", ""]
    names += ["".join(rng.choices("aBçÃé '-.|3\t\n", k=12)) for _ in range(300)]
    assert apply(text.title_case, names) == {name: name.title() for name in names}


def test_zero_fill_does_not_truncate(apply):
    expected = {"42": "0042", "": "0000", "12345": "12345", "1234": "1234", None: None}
    assert apply(lambda value: text.zero_fill(value, 4), expected) == expected


def test_removes_composed_and_decomposed_accents(apply):
    expected = {"Açaí": "Acai", "Açaí": "Acai", "Øß茶": "Øß茶", None: None}
    assert apply(text.without_accents, expected) == expected


def test_parse_date(apply):
    valid = {
        "5/3/2026": dt.date(2026, 3, 5),
        "\t29/02/2024\xa0": dt.date(2024, 2, 29),
        "30/12/2011": dt.date(2011, 12, 30),
        "22/09/1677": dt.date(1677, 9, 22),
        "11/04/2262": dt.date(2262, 4, 11),
    }
    invalid = [
        "29/02/2026",
        "05/03/26",
        "2026-03-05",
        "2026",
        "05/03/2026 10:00",
        "21/09/1677",
        "12/04/2262",
    ]
    invalid += [
        "0/1/2026",
        "1/13/2026",
        "001/01/2026",
        "٥/3/2026",
        "x\n5/3/2026",
        "",
        None,
    ]
    assert apply(parsing.parse_date, [*valid, *invalid]) == valid | dict.fromkeys(
        invalid
    )


def test_parse_decimal(apply):
    valid = {
        " 12,50\xa0": "12.50",
        ",75": "0.75",
        "12.": "12.00",
        "+3": "3.00",
        "1,234": "1.23",
        "2.675": "2.68",
        "-0,005": "-0.01",
        "0.00499999999999999999999999999999999999999999": "0.00",
        "2E2": "200.00",
        "1.e-2": "0.01",
        "0e999999999999": "0.00",
        "1e-99999999": "0.00",
        "0" * 60 + "7": "7.00",
        "99999999999999999999.999": "100000000000000000000.00",
    }
    invalid = [
        "1.234,56",
        "R$ 5",
        "5D",
        "inf",
        "NaN",
        "1_000",
        "0x10",
        "-",
        ".",
        "e5",
        "1e",
        "1 0",
        "１",
        "",
        None,
    ]
    invalid += ["1e20", "-100000000000000000000", "1e999999999999"]
    expected = {raw: Decimal(value) for raw, value in valid.items()} | dict.fromkeys(
        invalid
    )
    assert (
        apply(lambda value: parsing.parse_decimal(value, STAGED_AMOUNT), expected)
        == expected
    )


def test_parse_installment(apply):
    valid = {
        "02/10": [2, 10],
        "5/3": [5, 3],
        "0/0": [0, 0],
        "999999999/1": [999999999, 1],
    }
    invalid = ["Única", "2 / 3", "1/", "1/2/3", "1/2\n", "1234567890/1", "-1/2", None]
    actual = apply(
        lambda value: F.array(*parsing.parse_installment(value)), [*valid, *invalid]
    )
    assert actual == valid | dict.fromkeys(invalid, [None, None])


def test_calendar_attributes(apply):
    dates = [dt.date(2011, 12, 30) + dt.timedelta(11 * step) for step in range(40)]
    actual = apply(
        lambda date: F.struct(
            *(c.alias(n) for n, c in calendar.calendar_attributes(date).items())
        ),
        dates,
    )
    assert all(actual[date].items() <= make_date_row(0, date).items() for date in dates)
    months = apply(
        lambda date: calendar.format_month_index(calendar.month_index(date)), dates
    )
    assert months == {date: f"{date:%Y-%m}" for date in dates}


def test_format_brl_rounds_half_away_from_zero(apply):
    expected = {
        "1234567.805": "R$ 1.234.567,81",
        "-7.5": "R$ -7,50",
        "0.125": "R$ 0,13",
        "-0.004": "R$ 0,00",
    }
    assert (
        apply(lambda value: money.format_brl(value.cast("decimal(20, 3)")), expected)
        == expected
    )


def test_mean_avoids_double_rounding(spark):
    amounts = spark.range(20_001).selectExpr(
        "CAST(if(id < 10000, 0.01, 0) AS decimal(12, 2)) AS amount"
    )
    assert amounts.agg(money.mean(F.sum("amount"), F.count("*"))).first()[0] == 0


def test_percentage_is_exact_near_rounding_boundary(apply):
    pairs = [
        "1 3",
        "-2 3",
        "1 800",
        "-1 800",
        "49999999999999.99 1000000000000000000",
        "9999999999.99 0.01",
    ]

    def compute_expected(pair):
        numerator, denominator = map(Decimal, pair.split())
        with localcontext(prec=80):
            return (100 * numerator / denominator).quantize(
                Decimal("0.01"), ROUND_HALF_UP
            )

    actual = apply(
        lambda pair: money.percentage(*(F.split(pair, " ")[i] for i in (0, 1)), TOTAL),
        [*pairs, "1 0"],
    )
    assert actual == {pair: compute_expected(pair) for pair in pairs} | {"1 0": None}
