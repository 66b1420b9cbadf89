"""A small synthetic edge-case dataset: skewed keys, ties, nulls, extreme values, orphan ids and malformed text."""

import datetime as dt
import random
from decimal import Decimal

from spendstar.schema import RAW_FIELDS
from tests.helpers import HEADER_LINE, make_date_row, make_fact, make_line

# The last two names sort in opposite order by code point and by UTF-16 code unit.
HOLDERS = [
    "Ana Lima",
    "Ana  Lima",
    "Íria D'Orte",
    "Zé",
    "",
    "Nº " + "Longo" * 21,
    "Ｚ",
    "𝒜",
]
CATEGORIES = [
    "Pães & Cafés",
    "paes  cafes",
    "PÃES/CAFÉS",
    "--",
    "??",
    "Não Categorizado",
    "X" * 151,
    *"ABCDEFGH",
]
MERCHANTS = [
    "Não Informado",
    'BAR "O; PONTO"',
    "100% \\ LOJA",
    "LOJA 😀",
    "LOJA ｚ",
    "M" * 256,
]
MERCHANTS += [f"LOJA {number}" for number in range(40)]
AMOUNTS = [
    "10.00",
    "10.00",
    "-10.00",
    "0.00",
    "0.01",
    "-0.01",
    "25.55",
    "60.00",
    "999.99",
    "1000.00",
    "-25.55",
]
FILES = ["Fatura_2025-12-10_a.csv", "Fatura_2025-12-20.csv", "Fatura_2025-11-10.csv"]
FILES += ["Fatura_2026-13-01.csv", "x", None]
FILE_BEFORE_GAP = "Fatura_2024-12-10.csv"
LOAD_TIMES = [
    dt.datetime(2025, 12, 31, 21) + dt.timedelta(minutes=45 * step) for step in range(8)
]

RAW_VALUES = {
    "purchase_date_text": [
        "1/3/2026",
        " 05/03/2026\xa0",
        "30/12/2011",
        "29/02/2024",
        "15/12/2025",
        "29/02/2026",
        None,
    ],
    "holder_name": [
        "ANA LIMA",
        "ana lima\t",
        "ÍRIA D'ORTE",
        "j.p. da-silva",
        "  ",
        "N/A",
        None,
    ],
    "card_last4": ["1", "0001", " 42 ", "9999", " "],
    "category": ["A", " A ", "a", "-", "--", " ", "Nova", None],
    "merchant": [
        "LOJA 1",
        "LOJA 1",
        "loja 1",
        'BAR "O; PONTO"',
        "DUAS\nLINHAS",
        "LOJA 😀",
        "LOJA ｚ",
        "-",
        None,
    ],
    "installment_text": ["Única", "02/10", " 5/3 ", "0/0", "2 / 3", "1/", " ", None],
    "amount_usd_text": ["0", "0,00", "-0.0e5", "0,004", "12.5", "abc", None],
    "fx_rate_text": ["0", "5,12345", "0,00004", None],
    "amount_brl_text": [
        "10,00",
        "10.005",
        "-0,005",
        ",75",
        "12.",
        "+3",
        "2e2",
        "0",
        "9999999999,99",
        "1.234,56",
        None,
    ],
}
VIOLATIONS = [
    {"card_last4": None},
    {"card_last4": "12345", "holder_name": None},
    {"holder_name": "H" * 101, "category": "C" * 151, "merchant": "😀" * 256},
    {"installment_text": "32768/40000"},
    {
        "amount_brl_text": "9999999999,995",
        "amount_usd_text": "-1e10",
        "fx_rate_text": "1e6",
    },
    {"source_file": "Fatura_" + "n" * 50 + ".csv"},
]


def _skewed_choice(rng, hot_key, candidates):
    return hot_key if rng.random() < 1 / 3 else rng.choice(candidates)


def _generate_facts(rng, date_ids):
    facts = []
    for index in range(1500):
        row = make_fact(
            3 * index - 100,
            rng.choice(AMOUNTS),
            date_id=rng.choice([*date_ids, 9999]),
            card_id=_skewed_choice(rng, 0, range(-3, 15)),
            category_id=rng.randrange(len(CATEGORIES) + 1),
            merchant_id=_skewed_choice(rng, 1, range(len(MERCHANTS) + 1)),
            source_file=_skewed_choice(rng, FILES[0], FILES),
            loaded_at=rng.choice(LOAD_TIMES),
        )
        if row["card_id"] in (1, 9):
            row["amount_brl"] = -abs(row["amount_brl"])
        if rng.random() < 0.3:
            row |= {
                "installment_no": rng.choice([0, 1, 2, 5, None]),
                "installment_count": rng.choice([1, 3, 14, None]),
            }
        if rng.random() < 0.3:
            row["amount_usd"] = rng.choice(
                [Decimal("2.00"), Decimal("-2.00"), Decimal(0), None]
            )
            row["fx_rate"] = rng.choice(
                [
                    Decimal(5),
                    Decimal("5.25"),
                    Decimal("5.2501"),
                    Decimal("-0.0025"),
                    None,
                ]
            )
        facts.append(row)
    pre_gap_fields = {
        "date_id": date_ids[0],
        "source_file": FILE_BEFORE_GAP,
        "installment_count": 3,
    }
    facts += [
        make_fact(-200 - i, "5", card_id=i, installment_no=i, **pre_gap_fields)
        for i in (0, 2, 3)
    ]
    extreme_amounts = ["9999999999.99", "9999999999.99", "-9999999999.99"]
    return facts + [
        make_fact(10**15 + i, amount, card_id=0, date_id=date_ids[20])
        for i, amount in enumerate(extreme_amounts)
    ]


def _generate_lines(rng):
    lines = []
    for month in (3, 4, 5):
        for _ in range(120):
            received_at = dt.datetime(
                2026, month, rng.choice([1, 15]), rng.choice([0, 23]), 30
            )
            arrival_fields = {
                "delivery_date": dt.date(2026, month, 28),
                "received_at": received_at,
            }
            file_name = rng.choice(
                [
                    FILES[0],
                    "Fatura_again.csv",
                    f"Fatura_{month}.csv",
                    f"Fatura_{month // 2}_b.csv",
                ]
            )
            lines.append(
                make_line(
                    source_file=file_name,
                    **arrival_fields,
                    **{k: rng.choice(v) for k, v in RAW_VALUES.items()},
                )
            )
    lines += [
        make_line(delivery_date=dt.date(2026, 4, 28), **overrides)
        for overrides in VIOLATIONS
    ]
    return [
        *lines,
        *lines[:30],
        make_line(delivery_date=dt.date(2026, 6, 28), purchase_date_text="2026-06-01"),
    ]


def _generate_statement_files(rng):
    def make_field(name):
        text = rng.choice(RAW_VALUES[name]) or ""
        return (
            '"' + text.replace('"', '""') + '"'
            if set(text) & set(';"\n') or rng.random() < 0.1
            else text
        )

    def make_csv(line_sep="\n", header=HEADER_LINE, extra_lines=()):
        records = [";".join(map(make_field, RAW_FIELDS)) for _ in range(25)]
        return line_sep.join(
            [header, *records, "", *records[:3], *extra_lines, "Total;123"]
        )

    contents = {
        "Fatura_plain.csv": make_csv(),
        "Fatura_a b+c%20d (1).csv": "\ufeff" + make_csv("\r\n") + "\r\n",
        "Fatura_.csv": "\r\n\n" + make_csv(extra_lines=[HEADER_LINE, ";;;;;;;;"]),
        "Fatura_wide.csv": make_csv(extra_lines=["01/03/2026;A;1;c;m;;0;0;1;"]),
        "Fatura_commas.csv": make_csv(header=HEADER_LINE.replace(";", ",")),
        "Fatura_late_header.csv": "title\n" + make_csv(),
        "Fatura_header_only.csv": HEADER_LINE,
        "Fatura_empty.csv": "",
        "Fatura_mark_only.csv": "\ufeff",
        "Fatura_blank.csv": "\ufeff\r\n\n",
        "fatura_lower.csv": make_csv(),
        "_hidden": make_csv(),
        "Fatura_last.csv": make_csv(),
        "Fatura_[copy] {a,b} \\.csv": make_csv(),
        "Fatura_*?.csv": make_csv(),
        "Fatura_12:30 #1.csv": make_csv(),
    }
    return [
        {
            "file_name": name,
            "content": text,
            "received_at": dt.datetime(2026, 7, 31) + dt.timedelta(hours=12 * index),
        }
        for index, (name, text) in enumerate(contents.items())
    ]


def _generate_load_log(rng):
    timestamps = [
        *LOAD_TIMES,
        LOAD_TIMES[2] + dt.timedelta(microseconds=1),
        dt.datetime(1999, 1, 1),
        None,
    ]
    return [
        {
            "load_id": 2 * index,
            "source_name": "ETL_FULL",
            "rows_loaded": rng.choice([0, 190, None]),
            "started_at": rng.choice(timestamps),
            "finished_at": rng.choice(timestamps),
            "status": rng.choice(["SUCESSO", "PARCIAL", "ERRO", "sucesso", None]),
        }
        for index in range(40)
    ]


def _generate_selections():
    ana_label = "Ana Lima (****0001)"
    iria_label = "Íria D'Orte (****0001)"
    selections = [
        {},
        {
            "card_labels": [],
            "categories": [],
            "top_n": 99,
            "date_to": dt.date(9999, 12, 31),
        },
        {
            "card_labels": [ana_label, ana_label, iria_label, None, "Nobody"],
            "top_n": -1,
        },
        {"card_labels": [None]},
        {"categories": [None]},
        {
            "categories": ["A", "A", "--", None],
            "date_from": dt.date(2025, 11, 5),
            "top_n": 7,
        },
        {
            "card_labels": [ana_label],
            "categories": ["B"],
            "date_to": dt.date(2025, 11, 5),
        },
        {"date_from": dt.date(2026, 1, 1), "date_to": dt.date(2025, 1, 1)},
        {"date_from": dt.date(1700, 1, 1), "date_to": dt.date(2011, 12, 30)},
        {"date_from": dt.date(2100, 1, 1)},
    ]
    return [
        {"selection_id": 1000 * index - 1, **selection}
        for index, selection in enumerate(selections)
    ]


def generate_edge_case_tables(seed=7):
    """Generate rows for all nine tables, keyed by table name."""
    rng = random.Random(seed)
    dates = [dt.date(2025, 8, 1) + dt.timedelta(6 * step) for step in range(36)]
    dates += [dt.date(1950, 1, 1), dt.date(2011, 12, 30), dt.date(2200, 6, 1)]
    date_ids = rng.sample(range(-10, 50), len(dates))
    return {
        "dim_date": [
            make_date_row(date_id, date)
            for date_id, date in zip(date_ids, dates, strict=True)
        ],
        "dim_card": [
            {
                "card_id": i,
                "holder_name": HOLDERS[i % 8],
                "card_last4": ["0001", "0042", "12345"][i // 8],
            }
            for i in range(-3, 14)
        ],
        "dim_category": [
            {"category_id": i, "category": name} for i, name in enumerate(CATEGORIES)
        ],
        "dim_merchant": [
            {"merchant_id": i, "merchant": name} for i, name in enumerate(MERCHANTS)
        ],
        "fact_transaction": _generate_facts(rng, date_ids),
        "load_log": _generate_load_log(rng),
        "statement_lines": _generate_lines(rng),
        "statement_files": _generate_statement_files(rng),
        "dashboard_selections": _generate_selections(),
    }
