"""Test the external interfaces: the CLI, parameterized SQL, and database views."""

import json
from collections import Counter

import pytest

from spendstar.cli import main
from spendstar.jobs.load import load_lines
from spendstar.operators.adhoc import run_query
from spendstar.schema import STAR_TABLES
from spendstar.sources.views import publish_views
from spendstar.sources.warehouse import register_external_tables, open_warehouse
from spendstar.star import Star
from tests.helpers import make_df, make_line, texts, to_tuples, write_statements


def test_query_parameters_prevent_sql_injection(spark, awkward_dir):
    star = Star.from_folder(spark, awkward_dir)
    sql = "SELECT * FROM dim_card WHERE array_contains(:names, holder_name)"
    # The SQL injection payload is synthetic test data.
    for names, n_cards in [(("Íria D'Orte",), 2), (["x') OR true --"], 0), ([], 0)]:
        assert run_query(star, sql, {"names": names}).count() == n_cards


def test_views_are_pinned_to_a_version_until_republished(spark, tmp_path, awkward_dir):
    def read_views():
        return {
            table: Counter(to_tuples(spark.table(f"cards.{table}")))
            for table in STAR_TABLES
        }

    spark.sql(f"CREATE DATABASE cards LOCATION '{tmp_path}/database'")
    warehouse = open_warehouse(spark, tmp_path / "ware`house [1]")
    publish_views(warehouse, "cards")
    warehouse = register_external_tables(warehouse, awkward_dir)
    for merchant in ("NOVA", "OUTRA"):
        warehouse = load_lines(
            warehouse, make_df(spark, "statement_lines", [make_line(merchant=merchant)])
        ).warehouse
    assert not any(read_views().values())
    assert main(["views", warehouse.root, "cards"]) == 0
    assert read_views() == {
        table: Counter(to_tuples(warehouse.read(table))) for table in STAR_TABLES
    }


def test_cli_end_to_end_workflow(spark, tmp_path, capsys):
    record = "01/03/2026;ANA;1;Mercado;LOJA;;0;0;5,50"
    warehouse_dir = str(tmp_path / "warehouse")
    input_dir = write_statements(
        tmp_path / "in", {"Fatura_1.csv": [record], "Fatura_2.csv": [record + ";"]}
    )

    def run_cli(*args):
        assert main(args) == 0
        return capsys.readouterr().out

    assert "too_wide" in run_cli("check", input_dir)
    assert "Load 1: SUCESSO, 1 of 1" in run_cli("load", input_dir, warehouse_dir)
    assert "Load 2: SUCESSO, 0 of 0" in run_cli(
        "load", input_dir, warehouse_dir, "--skip-loaded"
    )
    assert "Load 3: SUCESSO, 1 of 1" in run_cli("load", input_dir, warehouse_dir)
    assert "Fatura_1.csv" in run_cli("repair", warehouse_dir)
    write_statements(tmp_path / "in", {"Fatura_3.csv": [record]})
    run_cli("watch", input_dir, warehouse_dir)
    assert "fact_transaction/part-" in run_cli("compact", warehouse_dir)
    sql = "SELECT sum(amount_brl) AS total FROM fact_transaction WHERE amount_brl = :amount"
    run_cli(
        "--output",
        str(tmp_path / "total"),
        "sql",
        warehouse_dir,
        sql,
        "--parameters",
        json.dumps({"amount": 5.5}),
    )
    assert texts(spark.read.parquet(str(tmp_path / "total"))) == ["11.00"]


def test_cli_loads_archive_describes_warehouse_and_exports_csv(
    spark, tmp_path, awkward_dir, capsys
):
    warehouse_dir = str(tmp_path / "warehouse")
    output_dir = tmp_path / "merchants"
    assert (
        main(
            [
                "load",
                f"{awkward_dir}/statement_files.parquet",
                warehouse_dir,
                "--archive",
                "--respell",
            ]
        )
        == 0
    )
    assert main(["describe", warehouse_dir]) == 0
    assert "Reais per dollar" in capsys.readouterr().out
    sql = "SELECT merchant FROM dim_merchant WHERE merchant LIKE 'BAR%'"
    assert (
        main(
            ["--output", str(output_dir), "--format", "csv", "sql", warehouse_dir, sql]
        )
        == 0
    )
    assert [file.read_text() for file in output_dir.glob("*.csv")] == [
        'merchant\n"BAR ""O; PONTO"""\n'
    ]


def test_missing_or_invalid_input_returns_nonzero_exit_code(spark, tmp_path):
    input_dir = write_statements(
        tmp_path / "in", {"Fatura_1.csv": ["01/03/2026;ANA;12345;c;m;;0;0;5"]}
    )
    assert main(["reports", str(tmp_path / "absent"), str(tmp_path / "results")]) == 1
    assert main(["load", input_dir, str(tmp_path / "warehouse")]) == 1
