"""Tests for reading folders of statement files. The malformed files are synthetic."""

import csv
import random
from collections import Counter

import pytest
from pyspark.errors import PythonException

from spendstar.schema import RAW_FIELDS
from spendstar.session import temporary_settings
from spendstar.sources import multiline
from spendstar.sources.archive import unpack_archive
from spendstar.sources.statements import (
    HEADER,
    bind_columns,
    check_statement_files,
    parse_archive,
    parse_file_batch,
    parse_folder,
    file_lineage,
    read_archive,
    read_statements,
)
from tests.awkward import generate_edge_case_tables
from tests.helpers import (
    HEADER_LINE,
    make_df,
    texts,
    to_tuples,
    spy_on_text_reads,
    write_statements,
)


def _make_archive_df(spark, folder):
    files = (
        {"file_name": file.name, "content": file.read_bytes().decode()}
        for file in folder.iterdir()
    )
    return make_df(spark, "statement_files", files)


@pytest.fixture(params=["128m", "2k"], ids=["whole", "in_splits"])
def any_split_size(spark, request):
    with temporary_settings(
        spark, {"spark.sql.files.maxPartitionBytes": request.param}
    ):
        yield


def test_edge_case_fields_round_trip(spark, tmp_path, any_split_size):
    rng = random.Random(3)
    values = [
        "a",
        " é ",
        "x;y",
        '"',
        '""q""',
        "1\n2",
        "1\r\n\r\n2",
        "\n",
        "\\",
        "#",
        "😀",
        " NA",
        "x" * 3000,
    ]
    expected = []
    for name, line_end, encoding in [
        ("Fatura_1.csv", "\n", "utf-8"),
        ("Fatura_ç +%20:.csv", "\r\n", "utf-8-sig"),
    ]:
        records = [rng.choices(values, [20] * 12 + [1], k=9) for _ in range(150)]
        with open(tmp_path / name, "w", encoding=encoding, newline="") as file:
            csv.writer(file, delimiter=";", lineterminator=line_end).writerows(
                [HEADER, *records]
            )
        expected += [(name, *record) for record in records]

    assert Counter(to_tuples(read_statements(spark, str(tmp_path)))) == Counter(
        expected
    )
    assert Counter(
        to_tuples(read_archive(_make_archive_df(spark, tmp_path)))
    ) == Counter(expected)


def test_unescaped_quote_does_not_merge_subsequent_records(
    spark, tmp_path, any_split_size
):
    records = [
        '1;TV 42";x',
        "2;plain",
        '3;"two\nlines"',
        '4;TV 50" LED',
        '5;"ends in a break\n"',
        '6;9"',
    ]
    lines = read_statements(
        spark, write_statements(tmp_path, {"Fatura_1.csv": records})
    )
    second_fields = [row[2] for row in sorted(to_tuples(lines))]
    assert second_fields == [
        'TV 42"',
        "plain",
        "two\nlines",
        'TV 50" LED',
        "ends in a break\n",
        '9"',
    ]
    assert sorted(to_tuples(read_archive(_make_archive_df(spark, tmp_path)))) == sorted(
        to_tuples(lines)
    )


def test_unbalanced_quotes_are_parsed_and_reported_consistently_across_sources(
    spark, tmp_path
):
    unquoted = [f"{i};2;3;4;5;6;7;8;9" for i in range(50)]
    statements = {
        "Fatura_unclosed.csv": ['a;"BAR DO ZE;1', *unquoted, 'b;"HOTEL SPA";3'],
        "Fatura_inch.csv": ['a;TV 42";"two\nlines";10', unquoted[0]],
        "Fatura_closed_by_chance.csv": ['a;"BAR DO ZE', *unquoted, 'TV 42";1'],
    }
    folder = write_statements(tmp_path, statements)
    paths = spark.createDataFrame(
        [(f"{folder}/{name}",) for name in statements], "path string"
    )
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        parsed_in_splits = parse_folder(spark, folder)
    for parsed in (
        parsed_in_splits,
        parse_archive(_make_archive_df(spark, tmp_path)),
        parse_file_batch(paths),
    ):
        assert sorted(
            texts(
                parsed.files.select(
                    "source_file", "verdict", "n_records", "n_odd_quotes"
                )
            )
        ) == [
            "Fatura_closed_by_chance.csv | ok | 1 | 1",
            "Fatura_inch.csv | ok | 2 | 0",
            "Fatura_unclosed.csv | ok | 52 | 1",
        ]
        assert Counter(to_tuples(parsed.lines)) == Counter(
            to_tuples(parsed_in_splits.lines)
        )


def test_multiline_fields_span_bucket_boundaries_up_to_line_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(multiline, "MAX_RECORD_LINES", 7)
    rng = random.Random(8)
    records = [("\n", "a", "b")] * 20 + [
        tuple(rng.choices(["\n", '\n"\n', ';\n;"', "a"], k=3)) for _ in range(200)
    ]
    with open(tmp_path / "Fatura_1.csv", "w", newline="") as file:
        csv.writer(file, delimiter=";", lineterminator="\n").writerows(
            [HEADER, *records]
        )
        file.write('"too far\n' + "x\n" * 7 + 'to close"\n')
    over_limit = [
        ("too far", None, None),
        *[("x", None, None)] * 7,
        ('to close"', None, None),
    ]
    assert Counter(
        row[1:4] for row in to_tuples(read_statements(spark, str(tmp_path)))
    ) == Counter(records + over_limit)


def test_every_file_is_listed_and_every_rejection_is_logged(
    spark, tmp_path, caplog, monkeypatch
):
    monkeypatch.setattr("spendstar.sources.files._NAMES_PER_PAGE", 10)
    malformed = {f"Fatura_{i}.csv": [";" * 9] for i in range(25)}
    parsed = parse_folder(
        spark,
        write_statements(
            tmp_path, malformed | {"Fatura_a.csv": [], "Fatura_b.csv": ["1"]}
        ),
    )
    assert (
        all(f"{name} (too_wide)" in caplog.text for name in malformed)
        and parsed.files.count() == 27
    )
    assert sorted(texts(file_lineage(parsed))) == [
        "Fatura_a.csv | 0",
        "Fatura_b.csv | 1",
    ]


def test_split_size_does_not_affect_validation_results_or_lines(spark, tmp_path):
    unpack_archive(
        make_df(
            spark, "statement_files", generate_edge_case_tables()["statement_files"]
        ),
        str(tmp_path),
    )
    for job in (check_statement_files, read_statements):
        expected = Counter(to_tuples(job(spark, str(tmp_path))))
        with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "1k"}):
            assert Counter(to_tuples(job(spark, str(tmp_path)))) == expected


@pytest.mark.parametrize("most_single_files", [0, 10])
def test_only_large_files_use_line_reader(
    spark, tmp_path, monkeypatch, most_single_files
):
    monkeypatch.setattr(
        "spendstar.sources.statements._MOST_SINGLE_FILES", most_single_files
    )
    scans = spy_on_text_reads(monkeypatch)
    small = {"Fatura_1.csv": 1, "Fatura_1:[2].csv": 2}
    for large in ({}, {"Fatura_3.csv": 3000, "Fatura_3:[4].csv": 4000}):
        folder = write_statements(
            tmp_path, {name: ["x" * 99] * n for name, n in (small | large).items()}
        )
        assert (
            dict(
                to_tuples(read_statements(spark, folder).groupBy("source_file").count())
            )
            == small | large
        )
        assert bool(scans) == bool(large)


def test_unquoted_records_are_split_on_delimiters_only(spark, tmp_path):
    rng, chars = random.Random(5), " \t\r\\#',é😀\0\x01\x85\u2028\ufeff\uffff;;;"
    records = [
        "".join(rng.choices(chars, k=4)) + "x" + "".join(rng.choices(chars, k=4))
        for _ in range(3000)
    ]
    folder = write_statements(
        tmp_path, {"Fatura_1.csv": [record + "\r" for record in records]}
    )
    expected = [
        tuple(field or None for field in (record + ";" * 8).split(";")[:9])
        for record in records
    ]
    assert Counter(
        row[1:] for row in to_tuples(read_statements(spark, folder))
    ) == Counter(expected)


def test_read_archive_matches_unpacked_files(spark, tmp_path):
    misnamed_file = {"file_name": "Faturas1.csv", "content": f"{HEADER_LINE}\n1"}
    archive = make_df(
        spark,
        "statement_files",
        [*generate_edge_case_tables()["statement_files"], misnamed_file],
    )
    unpack_archive(archive, str(tmp_path))
    assert Counter(to_tuples(read_archive(archive))) == Counter(
        to_tuples(read_statements(spark, str(tmp_path)))
    )


def test_handles_null_markers_short_records_and_mixed_line_endings(spark, tmp_path):
    (tmp_path / "Fatura_1.csv").write_bytes(
        f'{HEADER_LINE}\nNA;"null";"";N/A ;na\r\n\r\n;;;;;;;;nan\r\n'.encode()
    )
    assert [row[1:] for row in to_tuples(read_statements(spark, str(tmp_path)))] == [
        (None, None, None, "N/A ", "na", None, None, None, None),
        (None,) * 9,
    ]


def test_file_with_extra_field_in_one_record_is_rejected_and_reported(
    spark, tmp_path, caplog
):
    valid = "1;2;3;4;5;6;7;8;9"
    too_wide = "1;2;3;4;5;6;7;8;9;"
    folder = write_statements(
        tmp_path,
        {
            "Fatura_1.csv": [valid, '1;"2;2"'],
            "Fatura_2.csv": [valid, too_wide],
            "x.csv": [],
        },
    )
    assert [row.source_file for row in read_statements(spark, folder).collect()] == [
        "Fatura_1.csv"
    ] * 2
    assert "Fatura_2.csv (too_wide)" in caplog.text
    assert sorted(texts(check_statement_files(spark, folder))) == [
        "Fatura_1.csv | ok | 2 | 1 | 0",
        "Fatura_2.csv | too_wide | 2 | 0 | 1",
        "x.csv | ignored | None | None | None",
    ]


def test_exceeding_parser_column_limit_rejects_only_affected_file(
    spark, tmp_path, any_split_size
):
    valid = "1;2;3;4;5;6;7;8;9"
    folder = write_statements(
        tmp_path, {"Fatura_1.csv": [valid], "Fatura_2.csv": [valid, ";" * 30_000]}
    )
    (tmp_path / "Fatura_cr_only.csv").write_bytes(
        "\r".join([HEADER_LINE, *[valid] * 3000]).encode()
    )
    (tmp_path / "Fatura_latin.csv").write_bytes(
        f"{HEADER_LINE}\n{valid}".encode("latin-1")
    )
    assert to_tuples(read_statements(spark, folder)) == [("Fatura_1.csv", *"123456789")]
    assert sorted(texts(check_statement_files(spark, folder))) == [
        "Fatura_1.csv | ok | 1 | 0 | 0",
        "Fatura_2.csv | too_wide | 2 | 0 | 1",
        "Fatura_cr_only.csv | bad_header | None | None | None",
        "Fatura_latin.csv | bad_header | None | None | None",
    ]


def test_unexpected_column_names_are_accepted_only_without_header_check(
    spark, tmp_path
):
    (tmp_path / "Fatura_1.csv").write_text("a;b;c;d;e;f;g;h;i\n1;2;3;4;5;6;7;8;9\n")
    (tmp_path / "Fatura_2.csv").write_text("a;b\n1;2\n")
    assert read_statements(spark, str(tmp_path)).isEmpty()
    assert to_tuples(read_statements(spark, str(tmp_path), check_header=False)) == [
        ("Fatura_1.csv", *"123456789")
    ]


def test_reading_preserves_session_settings(spark, tmp_path):
    before = spark.conf.get("spark.sql.files.openCostInBytes")
    read_statements(spark, write_statements(tmp_path, {"Fatura_1.csv": []}))
    assert spark.conf.get("spark.sql.files.openCostInBytes") == before


def test_folder_without_statements_raises_file_not_found(spark, tmp_path):
    for folder in (
        write_statements(tmp_path, {"fatura_1.csv": []}),
        str(tmp_path / "absent"),
    ):
        with pytest.raises(FileNotFoundError):
            read_statements(spark, folder)


def test_unpack_archive_preserves_exact_bytes(spark, tmp_path):
    files = generate_edge_case_tables()["statement_files"]
    folder = tmp_path / "new folder"
    unpack_archive(make_df(spark, "statement_files", files), str(folder))
    assert {f.name: f.read_bytes() for f in folder.iterdir()} == {
        f["file_name"]: f["content"].encode() for f in files
    }


def test_unpack_archive_rejects_path_traversal(spark, tmp_path):
    archive = make_df(
        spark, "statement_files", [{"file_name": "../escaped.csv", "content": "x"}]
    )
    with pytest.raises(Exception, match="not a plain file name"):
        unpack_archive(archive, str(tmp_path / "inner"))
    assert not (tmp_path / "escaped.csv").exists()


def test_failed_unpack_task_leaves_no_partial_file(spark, tmp_path):
    with pytest.raises(PythonException):
        unpack_archive(
            make_df(spark, "statement_files", [{"file_name": "Fatura_1.csv"}]),
            str(tmp_path),
        )
    assert list(tmp_path.iterdir()) == []


def test_columns_are_bound_by_position(spark):
    raw_df = spark.range(1).selectExpr(*(f"'{i}'" for i in range(10)))
    assert bind_columns(raw_df).columns == [*RAW_FIELDS, "source_file"]
    with pytest.raises(ValueError, match="found 1"):
        bind_columns(spark.range(1))
