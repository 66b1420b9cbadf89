"""Test that streams process each input exactly once, even after a crash between commit and checkpoint."""

import os

import pytest
from pyspark.errors import StreamingQueryException

from spendstar.jobs.file_log import FILE_LOG
from spendstar.jobs.load import QUARANTINE
from spendstar.schema import FACT_TABLE, LOAD_LOG_TABLE
from spendstar.session import temporary_settings
from spendstar.sources.store import Transaction, TableStore
from spendstar.sources.tables import read_table_stream
from spendstar.sources.warehouse import open_warehouse
from spendstar.streaming import ingest, monitors
from spendstar.streaming.replay import append_parquet
from tests.helpers import (
    make_fact,
    make_df,
    make_line,
    make_star_schema,
    texts,
    spy_on_text_reads,
    write_statements,
)


@pytest.fixture
def arrive(spark, tmp_path):
    """Return a helper that appends rows to the source directory and returns a streaming DataFrame over it."""

    def append_and_read_stream(table, *rows):
        append_parquet(make_df(spark, table, rows), str(tmp_path / "inbox"))
        return read_table_stream(spark, str(tmp_path / "inbox"), table)

    return append_and_read_stream


@pytest.fixture
def die_and_restart(monkeypatch):
    """Return a helper that fails a query between commit and checkpoint, then restarts it to replay the batch."""
    original_commit = Transaction.commit

    def commit_then_fail(transaction):
        original_commit(transaction)
        raise RuntimeError("power cut")

    def run(start_query):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power cut"
        ):
            patch.setattr(Transaction, "commit", commit_then_fail)
            start_query().awaitTermination()
        start_query().awaitTermination()

    return run


def test_batch_replay_is_idempotent(spark, tmp_path, arrive, die_and_restart):
    warehouse = open_warehouse(spark, tmp_path / "warehouse")
    lines = arrive(
        "statement_lines",
        make_line(merchant="Z"),
        make_line(merchant="Z"),
        make_line(card_last4="x"),
    )
    die_and_restart(lambda: ingest.start_line_ingestion(lines, warehouse))
    ingest.start_line_ingestion(
        arrive("statement_lines", make_line(merchant="A")), warehouse
    ).awaitTermination()

    reopened = warehouse.reopen()
    assert [
        reopened.read(table).count()
        for table in (FACT_TABLE, QUARANTINE, LOAD_LOG_TABLE)
    ] == [3, 1, 2]
    assert sorted(texts(reopened.read("dim_merchant"))) == ["1 | Z", "2 | A"]


def test_each_statement_file_is_staged_once(spark, tmp_path, die_and_restart):
    store = ingest.StagingArea.open(spark, tmp_path / "staged")
    record = "01/03/2026;ANA;1;c;m;;0;0;5"
    input_dir = write_statements(tmp_path / "in", {"Fatura_1.csv": [record, record]})
    die_and_restart(lambda: ingest.start_statement_staging(input_dir, store))
    write_statements(
        tmp_path / "in",
        {"Fatura_1 [copy].csv": [record], "Fatura_2.csv": [record + ";too wide"]},
    )
    # A file moved into the directory keeps its old modification time and must still be ingested.
    os.utime(tmp_path / "in" / "Fatura_1 [copy].csv", (10**9, 10**9))
    ingest.start_statement_staging(input_dir, store).awaitTermination()
    staged = store.reopen().read(ingest.STAGED_LINES).select("source_file")
    assert sorted(texts(staged)) == [
        "Fatura_1 [copy].csv",
        "Fatura_1.csv",
        "Fatura_1.csv",
    ]


def test_glob_character_in_filename_does_not_duplicate_other_files(spark, tmp_path):
    store = ingest.StagingArea.open(spark, tmp_path / "staged")
    input_dir = write_statements(tmp_path / "in", {})
    for empty_file, data_files in [
        ("Fatura_0.csv", []),
        ("Fatura_[1].csv", ["Fatura_1.csv", "Fatura_?.csv"]),
    ]:
        (tmp_path / "in" / empty_file).touch()
        write_statements(
            tmp_path / "in", dict.fromkeys(data_files, ["01/03/2026;ANA;1;c;m;;0;0;5"])
        )
        ingest.start_statement_staging(input_dir, store).awaitTermination()
        assert (
            sorted(
                texts(store.reopen().read(ingest.STAGED_LINES).select("source_file"))
            )
            == data_files
        )


def test_staging_and_ingestion_load_filename_with_colon_and_glob_once(
    spark, tmp_path, die_and_restart
):
    names = ["Fatura_1.csv", "Fatura_12:30 [copy].csv"]
    record = "01/03/2026;ANA;1;c;m;;0;0;5"
    input_dir = write_statements(
        tmp_path / "in",
        dict.fromkeys(names, [record]) | {"Fatura_2.csv": [record + ";"]},
    )
    store = ingest.StagingArea.open(spark, tmp_path / "staged")
    warehouse = open_warehouse(spark, tmp_path / "star")
    die_and_restart(lambda: ingest.start_statement_staging(input_dir, store))
    die_and_restart(lambda: ingest.start_statement_ingestion(input_dir, warehouse))
    for sink, lines, files in [
        (store, ingest.STAGED_LINES, ingest.STAGED_FILES),
        (warehouse, FACT_TABLE, FILE_LOG),
    ]:
        assert sorted(texts(sink.reopen().read(lines).select("source_file"))) == names
        assert sorted(texts(sink.reopen().read(files).select("verdict"))) == [
            "ok",
            "ok",
            "too_wide",
        ]


def test_only_large_files_are_reread_by_path(spark, tmp_path, monkeypatch):
    sizes = {f"Fatura_{number} +%20.csv": 1 for number in range(40)} | {
        "Fatura_[1].csv": 2,
        "Fatura_large.csv": 3000,
    }
    input_dir = write_statements(
        tmp_path / "in", {name: ["x" * 99] * n for name, n in sizes.items()}
    )
    store = ingest.StagingArea.open(spark, tmp_path / "staged")
    scanned_paths = spy_on_text_reads(monkeypatch)
    ingest.start_statement_staging(input_dir, store).awaitTermination()
    assert (
        dict(
            store.reopen()
            .read(ingest.STAGED_FILES)
            .select("source_file", "n_records")
            .collect()
        )
        == sizes
    )
    assert [os.path.basename(path) for path in scanned_paths] == ["Fatura_large.csv"]


def test_single_task_handles_thousands_of_small_files(spark, tmp_path):
    input_dir = write_statements(
        tmp_path / "in", {f"Fatura_{number}.csv": [] for number in range(6000)}
    )
    store = ingest.StagingArea.open(spark, tmp_path / "staged")
    with temporary_settings(spark, {"spark.sql.files.maxPartitionNum": 1}):
        query = ingest.start_statement_staging(input_dir, store)
        query.awaitTermination()
    assert (
        store.reopen().read(ingest.STAGED_FILES).count() == 6000
        and len(query.lastProgress["sources"]) == 1
    )


def test_late_arriving_line_updates_earlier_monthly_total(
    spark, tmp_path, arrive, die_and_restart
):
    store = TableStore.open(spark, tmp_path / "totals")
    lines = arrive(
        "statement_lines", make_line(), make_line(purchase_date_text="1/1/2020")
    )
    die_and_restart(lambda: monitors.track_monthly_totals(lines, store))
    late_line = make_line(purchase_date_text="2/1/2020", amount_brl_text="-3")
    monitors.track_monthly_totals(
        arrive("statement_lines", late_line), store
    ).awaitTermination()
    assert sorted(texts(store.reopen().read(monitors.MONTHLY_TOTALS))) == [
        "2020-01 | 2 | 10.00 | -3.00 | 7.00",
        "2026-03 | 1 | 10.00 | None | 10.00",
    ]


def test_new_merchant_is_emitted_once_in_its_first_batch(spark, tmp_path, arrive):
    store = TableStore.open(spark, tmp_path / "announced")
    known = make_df(spark, "dim_merchant", [{"merchant_id": 1, "merchant": "LOJA A"}])
    for name, merchants in [
        ("z.csv", ["LOJA A", "NOVA", " NOVA"]),
        ("a.csv", ["NOVA", "nova"]),
    ]:
        lines = arrive(
            "statement_lines",
            *(make_line(merchant=merchant, source_file=name) for merchant in merchants),
        )
        monitors.track_new_merchants(lines, known, store).awaitTermination()
    assert sorted(texts(store.reopen().read(monitors.NEW_MERCHANTS))) == [
        "NOVA | z.csv",
        "nova | a.csv",
    ]


def test_detects_new_merchants_when_dimension_exceeds_broadcast_threshold(
    spark, tmp_path, arrive
):
    store = TableStore.open(spark, tmp_path / "announced")
    known = spark.range(5000).selectExpr("string(id) merchant")
    lines = arrive(
        "statement_lines", make_line(merchant="77"), make_line(merchant="NOVA")
    )
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        monitors.track_new_merchants(lines, known, store).awaitTermination()
    assert texts(store.reopen().read(monitors.NEW_MERCHANTS).select("merchant")) == [
        "NOVA"
    ]


def test_only_changed_cards_are_written(spark, tmp_path, arrive, die_and_restart):
    first_batch = [make_fact(1, "5", date_id=9), make_fact(2, "-4", card_id=2)]
    late_fact = make_fact(3, "8")
    store = TableStore.open(spark, tmp_path / "cards")
    dates = make_star_schema(spark, first_batch).table("dim_date")
    facts = arrive(FACT_TABLE, *first_batch)
    die_and_restart(lambda: monitors.track_card_balances(facts, dates, store))
    monitors.track_card_balances(
        arrive(FACT_TABLE, late_fact), dates, store
    ).awaitTermination()
    assert sorted(texts(monitors.read_card_balances(store.reopen()))) == [
        "1 | 2 | 13.00 | 8.00 | 1 | 2025-01-10 | 5.00",
        "2 | 1 | -4.00 | None | None | None | None",
    ]
    assert (
        spark.read.parquet(store.reopen().parts(monitors.CARD_BALANCES)[-1]).count()
        == 1
    )
