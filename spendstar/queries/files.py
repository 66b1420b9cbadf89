"""Queries that unpack the ``statement_files`` archive into a directory and read the extracted CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendstar.plans.staging import create_scratch_dir
from spendstar.schema import RAW_FIELDS
from spendstar.sources import statements
from spendstar.sources.archive import unpack_archive
from spendstar.sources.tables import read_table

__all__ = ["read_statements", "bind_columns", "check_statement_files", "file_lineage"]


def read_statement_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``statement_files`` archive, which has one row per file."""
    return read_table(spark, data_dir, "statement_files")


def unpack_to_scratch_dir(archive: DataFrame) -> str:
    """Unpack ``archive`` into a new scratch directory and return its path."""
    scratch_dir = create_scratch_dir(archive.sparkSession)
    unpack_archive(archive, scratch_dir)
    return scratch_dir


_FILES_AND_RECORDS = rf"""
WITH texts AS (
    SELECT file_name, list_filter(
        list_transform(regexp_extract_all(ltrim(content, chr(65279)), '(?:"[^"]*"|[^"\n])+'),
            lambda r: rtrim(r, chr(13))),
        lambda r: regexp_matches(r, '[^ \t]')) AS texts
    FROM statement_files
), records AS (
    SELECT file_name, position, list_transform(
        regexp_extract_all(text || ';', '((?:"[^"]*"|[^";])*);', 1),
        lambda f: if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f)) AS fields
    FROM (SELECT file_name, unnest(texts) AS text, generate_subscripts(texts, 1) AS position FROM texts)
), files AS (
    SELECT file_name,
        CASE WHEN NOT file_name GLOB 'Fatura_*.csv' THEN 'ignored'
            WHEN count(position) = 0 THEN 'empty'
            WHEN NOT bool_or(position = 1 AND fields = {list(statements.HEADER)}) THEN 'bad_header'
            WHEN max(len(fields)) > 9 THEN 'too_wide'
            ELSE 'ok' END AS verdict,
        count(*) - 1 AS n_records,
        count(*) FILTER (len(fields) < 9) AS n_short, count(*) FILTER (len(fields) > 9) AS n_wide
    FROM statement_files LEFT JOIN records USING (file_name)
    GROUP BY file_name
)"""
_FIELDS = ", ".join(
    f"if(fields[{position}] IN {statements.NULL_TOKENS}, NULL, fields[{position}]) AS {name}"
    for position, name in enumerate(RAW_FIELDS, start=1)
)


def read_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lines of all valid statements as the source file name followed by nine string columns."""
    return statements.read_statements(
        spark, unpack_to_scratch_dir(read_statement_archive(spark, data_dir))
    )


READ_STATEMENTS_SQL = f"""{_FILES_AND_RECORDS}
SELECT file_name AS source_file, {_FIELDS}
FROM records JOIN files USING (file_name) WHERE verdict = 'ok' AND position > 1
"""


def bind_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all nine-column statements, mapping columns by position and ignoring header names."""
    return statements.read_statements(
        spark,
        unpack_to_scratch_dir(read_statement_archive(spark, data_dir)),
        check_header=False,
    )


BIND_COLUMNS_SQL = f"""{_FILES_AND_RECORDS}
SELECT file_name AS source_file, {_FIELDS}
FROM records JOIN files USING (file_name)
WHERE verdict != 'ignored' AND n_wide = 0 AND position > 1
    AND file_name IN (SELECT file_name FROM records WHERE position = 1 AND len(fields) = 9)
"""


def check_statement_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each file's name, header and column count, and return its status and record counts."""
    return statements.check_statement_files(
        spark, unpack_to_scratch_dir(read_statement_archive(spark, data_dir))
    )


CHECK_STATEMENT_FILES_SQL = f"""{_FILES_AND_RECORDS}
SELECT file_name, verdict, if(counted, n_records, NULL) AS n_records, if(counted, n_short, NULL) AS n_short,
    if(counted, n_wide, NULL) AS n_wide
FROM (SELECT *, verdict IN ('ok', 'too_wide') AS counted FROM files)
"""


def file_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw lines in each valid statement file, including files with no data lines."""
    return statements.file_lineage(
        statements.parse_folder(
            spark, unpack_to_scratch_dir(read_statement_archive(spark, data_dir))
        )
    )


FILE_LINEAGE_SQL = f"""{_FILES_AND_RECORDS}
SELECT file_name AS source_file, n_records AS n_lines FROM files WHERE verdict = 'ok'
"""
