"""End-to-end load tests on two synthetic statements with hand-calculated expected results."""

import datetime as dt
from decimal import Decimal
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from spendstar.jobs import load, maintenance
from spendstar.jobs.deliveries import load_deliveries
from spendstar.jobs.file_log import read_file_log
from spendstar.jobs.load import (
    ConstraintViolation,
    load_folder,
    load_lines,
    prepare_load,
)
from spendstar.operators import audits, constraints, reports
from spendstar.operators.cleaning import clean_transactions
from spendstar.operators.dimensions import merge_dimension, resolve_foreign_keys
from spendstar.queries.cleaning import PARSED_LINES
from spendstar.queries.loading import load_new_files_only
from spendstar.schema import FACT_TABLE, LOAD_LOG_TABLE, MERCHANT, STAR_TABLES
from spendstar.session import temporary_settings
from spendstar.sources.statements import parse_folder
from spendstar.sources.warehouse import (
    register_external_tables,
    import_tables,
    open_warehouse,
)
from tests.helpers import (
    make_fact,
    make_df,
    make_line,
    run_sql,
    texts,
    to_tuples,
    write_statements,
)

MARCH_STATEMENTS = {
    "Fatura_2025-03-20.csv": [
        "01/03/2025;ANA-MARIA D'ÁVILA;42;Mercado;LOJA A;Única;0;0;100,00",
        "01/03/2025;ANA-MARIA D'ÁVILA;42;Mercado;LOJA A;Única;0;0;100,00",
        '3/3/2025; ana-maria d\'ávila ;7777;Viagem;"HOTEL; SPA";1/3;10,00;5,1234;51.23',
        "04/03/2025;BRUNO LIMA;1234;-;-;UNICA;0;0;-30,00",
        "31/02/2025;BRUNO LIMA;1234;Mercado;LOJA A;Única;0;0;-",
        "05/03/2025;BRUNO LIMA;1234;Mercado;LOJA A;Única;0;0;1.234,56",
    ]
}
MAY_STATEMENTS = {
    "Fatura_2025-05-20.csv": [
        "04/05/2025;BRUNO LIMA;1234;Mercado;LOJA B;1/1;;;200,00",
        "05/05/2025;ANA-MARIA D'ÁVILA;0042;NA;loja a;2 / 3;0;0;200,00",
        "06/05/2025;CARLA REIS;9000;Viagem;LOJA B;;0;0;0,00",
        "07/05/2025;CARLA REIS;9000;Viagem;LOJA B;10/12;-2,00;5,2500;-10,50",
        "08/05/2025;CARLA REIS;9000;Viagem;LOJA B;Única;0;0;2,675",
    ]
}

EXPECTED_RESULTS = {
    audits.warehouse_size: ["8 | 4 | 3 | 5 | 9 | 613.41"],
    audits.refund_check: ["2 | -40.50"],
    audits.reconcile_load_log: ["1 | SUCESSO | 9 | 9 | 613.41 | ok"],
    audits.source_file_summary: [
        "Fatura_2025-03-20.csv | 4 | 221.23 | 2025-03-01 | 2025-03-04",
        "Fatura_2025-05-20.csv | 5 | 392.18 | 2025-05-04 | 2025-05-08",
    ],
    reports.top_categories: [
        "Mercado | 3 | 400.00 | 133.33 | 61.17",
        "Não Categorizado | 1 | 200.00 | 200.00 | 30.59",
        "Viagem | 2 | 53.91 | 26.96 | 8.24",
    ],
    reports.month_over_month: [
        "2025 | 3 | Março | 251.23 | None | None",
        "2025 | 5 | Maio | 402.68 | 251.23 | 60.28",
    ],
    reports.monthly_holder_rank: [
        "2025 | 3 | Março | Bruno Lima | None | 1",
        "2025 | 3 | Março | Ana-Maria D'Ávila | 251.23 | 2",
        "2025 | 5 | Maio | Ana-Maria D'Ávila | 200.00 | 1",
        "2025 | 5 | Maio | Bruno Lima | 200.00 | 1",
        "2025 | 5 | Maio | Carla Reis | 2.68 | 3",
    ],
    reports.payment_mix: [
        "À vista (Única) | 4 | 66.67 | 402.68 | 100.67",
        "Parcelada | 2 | 33.33 | 251.23 | 125.62",
    ],
    reports.weekend_vs_weekday: [
        "Dia útil | 3 | 253.91 | 84.64",
        "Fim de semana | 3 | 400.00 | 133.33",
    ],
    reports.fx_monthly: [
        "2025 | 3 | Março | 1 | 5.1234 | 5.1234 | 5.1234 | 10.00 | 51.23"
    ],
    reports.executive_summary: [
        "Período | 2025-03-01 a 2025-05-08",
        "Total de transações | 9",
        "Total de compras (R$) | 653,91",
        "Total de estornos (R$) | -40,50",
        "Saldo líquido (R$) | 613,41",
        "Ticket médio por compra (R$) | 108,99",
        "Titulares distintos | 4",
        "Categorias distintas | 3",
        "Estabelecimentos distintos | 5",
        "Transações parceladas | 2",
        "Transações em dólar | 1",
    ],
}


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("worked")
    return load_folder(
        spark,
        write_statements(folder / "in", MARCH_STATEMENTS | MAY_STATEMENTS),
        folder / "warehouse",
    )


@pytest.fixture
def warehouse(spark, tmp_path):
    return open_warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def lines(spark):
    return lambda *rows: make_df(spark, "statement_lines", rows)


def _read_load_log(warehouse):
    log = warehouse.reopen().read(LOAD_LOG_TABLE).orderBy("load_id")
    return texts(
        log.select("load_id", "rows_read", "rows_loaded", "rows_rejected", "status")
    )


def _read_star_tables(warehouse):
    return {
        table: sorted(texts(warehouse.reopen().read(table))) for table in STAR_TABLES
    }


@pytest.mark.parametrize("report", EXPECTED_RESULTS, ids=lambda report: report.__name__)
def test_report_matches_expected_results(loaded, report):
    assert texts(report(loaded.warehouse.star)) == EXPECTED_RESULTS[report]


def test_load_reports_row_counts_and_satisfies_constraints(loaded):
    assert loaded.stats.not_loaded == {
        "bad_date": 1,
        "missing_amount": 1,
        "violation": 0,
        "no_holder": 0,
    }
    assert _read_load_log(loaded.warehouse) == ["1 | 9 | 9 | 0 | SUCESSO"]
    assert loaded.facts.select("loaded_at").distinct().count() == 1
    assert (
        constraints.warehouse_constraint_audit(loaded.warehouse.star)
        .filter("n_violations > 0")
        .isEmpty()
    )


def test_incremental_load_preserves_surrogate_keys(spark, tmp_path, warehouse):
    load_folder(
        spark, write_statements(tmp_path / "in", MARCH_STATEMENTS), warehouse.root
    )
    before = _read_star_tables(warehouse)
    load_folder(
        spark,
        write_statements(tmp_path / "in", MAY_STATEMENTS),
        warehouse.root,
        skip_loaded_files=True,
    )
    after = _read_star_tables(warehouse)
    assert all(set(before[table]) <= set(after[table]) for table in STAR_TABLES)
    assert after["dim_merchant"] == [
        "1 | HOTEL; SPA",
        "2 | LOJA A",
        "3 | Não Informado",
        "4 | LOJA B",
        "5 | loja a",
    ]
    assert _read_load_log(warehouse) == [
        "1 | 4 | 4 | 0 | SUCESSO",
        "2 | 5 | 5 | 0 | SUCESSO",
    ]


def test_fact_ids_are_unique_across_partitions_and_runs(as_if_large, warehouse, lines):
    duplicate_lines = lines(
        *[make_line()] * 50, make_line(purchase_date_text="?")
    ).repartition(7)
    first = load_lines(warehouse, duplicate_lines)
    second = load_lines(first.warehouse, duplicate_lines)
    first_ids, second_ids = (
        {row.transaction_id for row in run.facts.collect()} for run in (first, second)
    )
    assert len(first_ids) == len(second_ids) == 50
    assert 0 < min(first_ids) and max(first_ids) < min(second_ids)


def test_missing_holder_marks_load_as_partial(warehouse, lines):
    load_lines(
        warehouse, lines(make_line(), make_line(holder_name=None, merchant="LOJA B"))
    )
    assert _read_load_log(warehouse) == ["1 | 2 | 1 | 1 | PARCIAL"]
    assert _read_star_tables(warehouse)["dim_merchant"] == ["1 | LOJA A", "2 | LOJA B"]


def test_constraint_violation_is_logged_and_loads_no_rows(warehouse, lines):
    with pytest.raises(ConstraintViolation, match="card_last4 on 1 line"):
        load_lines(warehouse, lines(make_line(), make_line(card_last4="12A4")))
    assert _read_load_log(warehouse) == ["1 | 0 | 0 | 0 | ERRO"]
    assert "card_last4" in warehouse.reopen().read(LOAD_LOG_TABLE).first().note
    assert not any(_read_star_tables(warehouse).values())


def test_write_failure_is_rolled_back_and_logged(warehouse, lines, monkeypatch):
    def raise_disk_full(*args):
        raise OSError("No space left")

    monkeypatch.setattr(load, "append_facts", raise_disk_full)
    with pytest.raises(OSError, match="No space left"):
        load_lines(warehouse, lines(make_line()))
    assert _read_load_log(warehouse) == ["1 | 0 | 0 | 0 | ERRO"]
    assert not any(_read_star_tables(warehouse).values())
    assert warehouse.reopen().unused_folders() == []


def test_uncommitted_files_never_become_visible(warehouse, lines):
    prepare_load(warehouse, lines(make_line(merchant="NEVER SEEN")))
    uncommitted_folders = warehouse.unused_folders()
    assert len(uncommitted_folders) == len(STAR_TABLES)
    result = load_lines(warehouse.reopen(), lines(make_line()))
    assert _read_star_tables(warehouse)["dim_merchant"] == ["1 | LOJA A"]
    assert _read_load_log(warehouse) == ["1 | 1 | 1 | 0 | SUCESSO"]
    assert result.warehouse.unused_folders() == uncommitted_folders


def test_folder_without_statements_logs_nothing(spark, tmp_path, warehouse):
    with pytest.raises(FileNotFoundError):
        load_folder(
            spark, write_statements(tmp_path / "in", {"notes.csv": []}), warehouse.root
        )
    assert warehouse.reopen().version == 0


def test_file_log_records_every_file_of_every_run(spark, tmp_path, warehouse):
    malformed = {f"Fatura_x{i}.csv": [";" * 9] for i in range(25)}
    folder = write_statements(
        tmp_path / "in",
        MARCH_STATEMENTS | malformed | {"Fatura_0.csv": [], "notes.txt": []},
    )
    load_folder(spark, folder, warehouse.root)
    write_statements(
        tmp_path / "in", {"Fatura_9.csv": ["01/03/2025;;12345;c;m;;0;0;1"]}
    )
    with pytest.raises(ConstraintViolation):
        load_folder(spark, folder, warehouse.root, skip_loaded_files=True)

    log = read_file_log(warehouse.reopen())
    assert log.dtypes == read_file_log(warehouse).dtypes
    assert log.filter("verdict = 'too_wide' AND status = 'ERRO'").count() == 50
    assert log.filter(
        "status = 'ERRO' AND note IS NULL OR started_at > finished_at"
    ).isEmpty()
    other_entries = log.filter("verdict != 'too_wide'").orderBy("load_id", "file_name")
    assert texts(other_entries.drop("note", "started_at", "finished_at")) == [
        "Fatura_0.csv | ok | SUCESSO | 0 | 0 | 0 | 0 | 0 | 0 | 0 | 0.00 | 1",
        "Fatura_2025-03-20.csv | ok | PARCIAL | 6 | 4 | 2 | 1 | 1 | 0 | 0 | 221.23 | 1",
        "notes.txt | ignored | None | 0 | 0 | 0 | 0 | 0 | 0 | 0 | 0.00 | 1",
        "Fatura_0.csv | ok | ERRO | 0 | 0 | 0 | 0 | 0 | 0 | 0 | 0.00 | 2",
        "Fatura_2025-03-20.csv | skipped | None | 0 | 0 | 0 | 0 | 0 | 0 | 0 | 0.00 | 2",
        "Fatura_9.csv | ok | ERRO | 1 | 0 | 1 | 0 | 0 | 1 | 1 | 0.00 | 2",
        "notes.txt | ignored | None | 0 | 0 | 0 | 0 | 0 | 0 | 0 | 0.00 | 2",
    ]


def test_reissued_statement_replaces_facts_and_rewrites_only_affected_part(
    warehouse, lines
):
    warehouse = load_lines(
        warehouse, lines(make_line(source_file="untouched"))
    ).warehouse
    first = load_lines(
        warehouse,
        lines(
            make_line(source_file="a"),
            make_line(source_file="a"),
            make_line(source_file="b"),
        ),
    )
    with pytest.raises(ConstraintViolation):
        load_lines(
            first.warehouse,
            lines(make_line(source_file="b"), make_line(card_last4="x")),
            replace_files=True,
        )
    reissued = lines(
        make_line(source_file="a", amount_brl_text="7"),
        make_line(source_file="b", holder_name=None),
    )
    after = load_lines(warehouse.reopen(), reissued, replace_files=True).warehouse
    current = after.read(FACT_TABLE)
    history = after.read(load.FACT_HISTORY)
    assert sorted(texts(current.select("source_file", "amount_brl"))) == [
        "a | 7.00",
        "b | 10.00",
        "untouched | 10.00",
    ]
    assert sorted(to_tuples(history)) == sorted(
        (*row, 4) for row in to_tuples(first.facts.filter("source_file = 'a'"))
    )
    assert current.join(history, "transaction_id").isEmpty() and warehouse.parts(
        FACT_TABLE
    )[0] in after.parts(FACT_TABLE)


def test_orphan_repair_remaps_or_quarantines_facts_and_is_idempotent(
    spark, warehouse, lines
):
    orphans = [
        make_fact(7, "1", merchant_id=2),
        make_fact(8, "2", merchant_id=9, category_id=9),
        make_fact(9, "4", card_id=9),
    ]
    orphans_df = make_df(spark, FACT_TABLE, [row | {"date_id": 1} for row in orphans])
    valid_warehouse = load_lines(warehouse, lines(make_line(category="-"))).warehouse
    repaired = maintenance.repair_orphan_facts(
        import_tables(valid_warehouse, {FACT_TABLE: orphans_df})
    )
    ids = repaired.read(FACT_TABLE).select(
        "transaction_id", "category_id", "merchant_id"
    )
    assert sorted(to_tuples(ids)) == [(1, 1, 1), (7, 1, 10), (8, 1, 10)]
    assert sorted(texts(repaired.read(MERCHANT.table))) == [
        "1 | LOJA A",
        "10 | Não Informado",
    ]
    quarantined = repaired.read(maintenance.QUARANTINED_FACTS)
    assert to_tuples(quarantined.select("transaction_id", "missing_keys")) == [
        (9, "card_id")
    ]
    assert (
        maintenance.repair_orphan_facts(repaired).version
        == repaired.reopen().version
        == repaired.version
    )


def test_quarantine_stores_raw_fields_and_first_rejection_reason(warehouse, lines):
    invalid_lines = [
        make_line(purchase_date_text="?", amount_brl_text="?", merchant=" 1 "),
        make_line(amount_brl_text="?", card_last4="12345", merchant=" 2 "),
        make_line(
            card_last4=None, holder_name=None, fx_rate_text="1e6", merchant=" 3 "
        ),
        make_line(holder_name=None, merchant=" 4 "),
    ]
    after = load_lines(
        warehouse, lines(make_line(), *invalid_lines), quarantine=True
    ).warehouse
    assert sorted(
        to_tuples(
            after.read(load.QUARANTINE).select("merchant", "reason", "broken_rules")
        )
    ) == [
        (" 1 ", "bad_date", []),
        (" 2 ", "missing_amount", ["card_last4"]),
        (" 3 ", "violation", ["card_last4", "fx_rate"]),
        (" 4 ", "no_holder", []),
    ]
    assert _read_star_tables(after)["dim_merchant"] == ["1 | LOJA A"]
    assert _read_load_log(after) == ["1 | 5 | 1 | 4 | PARCIAL"]


def test_redelivery_retries_failed_files_and_skips_loaded_files(warehouse, lines):
    def make_row(month, name, **overrides):
        return make_line(
            delivery_date=dt.date(2026, month, 1), source_file=name, **overrides
        )

    backlog = lines(
        *[
            make_row(1, "a"),
            make_row(1, "a"),
            make_row(1, "nothing usable", holder_name=None),
        ],
        *[make_row(2, "a"), make_row(2, "b"), make_row(2, "c", card_last4="x")],
        *[
            make_row(3, "a", card_last4="x"),
            make_row(3, "b"),
            make_row(3, "nothing usable"),
        ],
    )
    assert sorted(
        texts(
            load_deliveries(warehouse, backlog, skip_loaded_files=True).file_outcomes()
        )
    ) == [
        "2026-01-01 | a | 2 | loaded | 2 | 20.00",
        "2026-01-01 | nothing usable | 1 | loaded | 0 | 0.00",
        "2026-02-01 | a | 1 | skipped | 0 | 0.00",
        "2026-02-01 | b | 1 | failed | 0 | 0.00",
        "2026-02-01 | c | 1 | failed | 0 | 0.00",
        "2026-03-01 | a | 1 | skipped | 0 | 0.00",
        "2026-03-01 | b | 1 | loaded | 1 | 10.00",
        "2026-03-01 | nothing usable | 1 | loaded | 1 | 10.00",
    ]


def test_skipping_loaded_files_matches_python_reference(spark, awkward_dir):
    parsed = run_sql(
        awkward_dir, f"FROM {PARSED_LINES} ORDER BY delivery_date, source_file"
    ).to_pylist()
    loaded_files = {
        name
        for (name,) in to_tuples(
            run_sql(awkward_dir, "SELECT source_file FROM fact_transaction")
        )
    }
    expected = []
    for date, delivery in groupby(parsed, itemgetter("delivery_date")):
        files = {
            name: list(rows)
            for name, rows in groupby(delivery, itemgetter("source_file"))
        }
        clean_rows = [
            row
            for name in files.keys() - loaded_files
            for row in files[name]
            if not row["reason"]
        ]
        failed = any(row["breaks_rule"] for row in clean_rows)
        facts = [
            row for row in clean_rows if not failed and row["holder_name"] is not None
        ]
        for name, rows in files.items():
            loaded_amounts = [
                row["amount_brl"] for row in facts if row["source_file"] == name
            ]
            outcome = (
                "skipped" if name in loaded_files else "failed" if failed else "loaded"
            )
            expected.append(
                (
                    date,
                    name,
                    len(rows),
                    outcome,
                    len(loaded_amounts),
                    sum(loaded_amounts),
                )
            )
        loaded_files |= {row["source_file"] for row in facts}
    assert {row[3] for row in expected} == {"skipped", "failed", "loaded"}
    assert sorted(to_tuples(load_new_files_only(spark, awkward_dir))) == expected


def test_new_dimension_member_does_not_reuse_orphaned_foreign_key(
    spark, warehouse, lines
):
    with_orphan = import_tables(
        warehouse, {FACT_TABLE: make_df(spark, FACT_TABLE, [make_fact(1, "5")])}
    )
    after = load_lines(with_orphan, lines(make_line())).warehouse
    assert [row.n_orphans for row in audits.orphan_keys(after.star).collect()] == [
        1,
        1,
        1,
        1,
    ]


def test_external_table_files_are_never_modified(warehouse, lines, awkward_dir):
    before = {file.name: file.read_bytes() for file in Path(awkward_dir).iterdir()}
    result = load_lines(
        register_external_tables(warehouse, awkward_dir), lines(make_line())
    )
    assert result.facts.first().transaction_id > 10**15 + 2
    maintenance.compact(maintenance.remove_reloaded_facts(result.warehouse)[0])
    assert {
        file.name: file.read_bytes() for file in Path(awkward_dir).iterdir()
    } == before


def test_removing_reloaded_facts_restores_first_load_and_is_idempotent(
    warehouse, lines
):
    statement = lines(make_line(), make_line())
    loaded_once = load_lines(warehouse, statement).warehouse
    expected = _read_star_tables(loaded_once)
    repaired, reloaded = maintenance.remove_reloaded_facts(
        load_lines(loaded_once, statement).warehouse
    )
    assert to_tuples(reloaded.select("n_loads", "n_removed", "net_removed")) == [
        (2, 2, Decimal(20))
    ]
    assert _read_star_tables(repaired) == expected
    assert maintenance.remove_reloaded_facts(repaired)[1].isEmpty()


def test_compaction_preserves_all_rows(warehouse, lines):
    for day in ("02/03/2026", "01/03/2026"):
        warehouse = load_lines(
            warehouse, lines(make_line(purchase_date_text=day))
        ).warehouse
    expected = _read_star_tables(warehouse)
    compacted = maintenance.compact(warehouse)
    assert _read_star_tables(compacted) == expected
    assert len(compacted.parts(FACT_TABLE)) == 1


def test_merge_dimension_is_idempotent(spark, lines):
    staged = clean_transactions(
        lines(make_line(merchant="B"), make_line(merchant="A"), make_line(merchant="Z"))
    )
    merged = make_df(spark, MERCHANT.table, [{"merchant_id": 7, "merchant": "Z"}])
    for _ in range(2):
        merged = merge_dimension(merged, staged, MERCHANT).drop("old_id")
        assert sorted(to_tuples(merged)) == [(7, "Z"), (8, "A"), (9, "B")]


def test_small_delivery_merges_into_dimension_too_large_to_broadcast(spark, lines):
    existing = spark.range(1, 5001).selectExpr(
        "id AS merchant_id", "string(id) AS merchant"
    )
    staged = clean_transactions(
        lines(make_line(merchant="77"), make_line(merchant="NOVA"))
    )
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        merged = merge_dimension(existing, staged, MERCHANT)
    assert (merged.count(), to_tuples(merged.filter("old_id IS NULL"))) == (
        5001,
        [(5001, "NOVA", None)],
    )


def test_duplicate_natural_key_does_not_fan_out_join(spark, lines):
    duplicates = make_df(
        spark,
        MERCHANT.table,
        [{"merchant_id": i, "merchant": "LOJA A"} for i in (5, 3)],
    )
    resolved = resolve_foreign_keys(
        clean_transactions(lines(make_line())), {MERCHANT: duplicates}
    )
    assert to_tuples(resolved.select("merchant_id", "rejected")) == [(3, False)]


def test_skipping_loaded_files_scans_parsed_lines_once(spark, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)

    @F.arrow_udf("string")
    def count_rows(names):
        rows_read.add(len(names))
        return names

    parsed = parse_folder(spark, write_statements(tmp_path / "in", MARCH_STATEMENTS))
    lines = parsed.lines.filter(
        count_rows.asNondeterministic()("source_file").isNotNull()
    )
    result = load_lines(
        open_warehouse(spark, tmp_path / "star"),
        lines,
        files=parsed.files,
        skip_loaded_files=True,
    )
    assert (result.stats.rows_loaded, rows_read.value) == (4, 6)
