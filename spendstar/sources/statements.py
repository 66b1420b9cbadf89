"""Read and validate statement CSV files from folders or archive tables.

A statement is named ``Fatura_*.csv`` and holds a header and nine ``;``-separated fields per record,
in UTF-8 with or without a byte-order mark, with LF or CRLF line endings. Quoted fields may contain
delimiters, doubled quotes and line breaks.

A file with an unexpected header, or with any record that has too many fields, is rejected entirely: its
amounts can't be trusted to be in the right columns. The files are opened once, to stage their lines as
Parquet, and validation runs on the staged data.

The same record-splitting rules apply regardless of file size or source. ``from_csv`` then parses records with
quotes using an all-string schema, and the rest are split on the delimiter. ``spark.read.csv`` would read a file
with quoted line breaks in one task however large it is, and a single corrupt file could fail the whole batch.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable
from dataclasses import dataclass
from fnmatch import fnmatchcase

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendstar.plans.combine import union_by_name
from spendstar.plans.joins import join_derived
from spendstar.plans.staging import materialize, materialize_with_metrics
from spendstar.schema import RAW_FIELDS
from spendstar.session import get_conf_bytes, small_files_conf
from spendstar.sources import files
from spendstar.sources.multiline import QUOTED, ends_in_quoted_field, assemble_records
from spendstar.sources.tables import FILE_STREAM_OPTIONS, create_empty_df

log = logging.getLogger(__name__)

FILE_PATTERN = "Fatura_*.csv"

# The column headers of a statement, in file order.
HEADER = (
    "Data de Compra",
    "Nome no Cartão",
    "Final do Cartão",
    "Categoria",
    "Descrição",
    "Parcela",
    "Valor (em US$)",
    "Cotação (em R$)",
    "Valor (em R$)",
)

# Null placeholders written by spreadsheets and export scripts. Must match the whole, untrimmed field.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

ACCEPTED, IGNORED = "ok", "ignored"
# The ``verdict`` values of rejected files, with their descriptions.
REJECTION_REASONS = {
    "empty": "The file has no record.",
    "bad_header": "The first record is not the header of a statement.",
    "too_wide": "A record has more than nine fields.",
}

_CSV_FIELDS = [f"field_{index}" for index in range(len(HEADER))]
_CSV_OPTIONS = {"sep": ";", "escape": '"', "mode": "PERMISSIVE"}
_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
_SCAN_OPTIONS = {
    "pathGlobFilter": FILE_PATTERN,
    # On a local or mounted disk, Hadoop's checksum file lookup fails on any name with a colon.
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}
_SMALL_FILE_BYTES = 256 * 1024
# Beyond this many large files, listing their folder again is faster than looking each one up.
_MOST_SINGLE_FILES = 2000

_BLANK_PATTERN = r"\A[\x{FEFF} \t\r\n]*\z"
_HEADER_PATTERN = (
    r"\A" + ";".join(rf'(?:\Q{title}\E|"\Q{title}\E")' for title in HEADER) + r"\z"
)
_EMBEDDED_RECORD_PATTERN = rf"\n(?:[^;\n]*+;){{{len(HEADER) - 1}}}"


@dataclass(frozen=True)
class ParsedStatements:
    """The parsed ``lines`` of the accepted files, and a validation result in ``files`` for every file.

    ``files`` has ``source_file``, its ``verdict``, and counts of the records after the first: ``n_records``,
    ``n_short`` and ``n_wide``. ``n_odd_quotes`` counts the records with an unclosed quote, or with a
    quoted line that looks like a separate record. Those are still parsed, but should be reviewed.
    """

    lines: DataFrame
    files: DataFrame


def _is_statement_file() -> Column:
    return F.col("source_file").like(FILE_PATTERN.replace("_", r"\_").replace("*", "%"))


def _get_small_file_threshold(spark: SparkSession) -> int:
    """Return the size in bytes up to which a file is read whole, as line reader setup would outweigh the read."""
    return min(
        _SMALL_FILE_BYTES, get_conf_bytes(spark, "spark.sql.files.maxPartitionBytes")
    )


def _to_file_contents(binary_files: DataFrame) -> DataFrame:
    """Convert file paths and bytes to (``source_file``, ``content``) string columns."""
    return binary_files.selectExpr(
        "substring_index(path, '/', -1) AS source_file", "string(content) AS content"
    )


def _split_into_lines(contents: DataFrame) -> DataFrame:
    """Explode (``source_file``, ``content``) rows into lines for ``assemble_records``."""
    line_col = F.explode(
        F.split(F.regexp_replace("content", r"\A\x{FEFF}", ""), "\n")
    ).alias("value")
    return contents.select(
        "source_file", F.lit(None).cast("long").alias("split"), line_col
    )


def _scan_in_splits(
    spark: SparkSession, *locations: str, above_bytes: int = 0
) -> DataFrame:
    """Read the statements in the given folders or files as lines for ``assemble_records``."""
    if not locations:
        return create_empty_df(spark, "source_file string, split bigint, value string")
    paths = [files.without_globbing(location) for location in locations]
    lines = spark.read.options(**_SCAN_OPTIONS).text(paths, lineSep="\n")
    return lines.filter(F.col("_metadata.file_size") > above_bytes).selectExpr(
        # Spark percent-encodes the file name but leaves + unescaped.
        "url_decode(replace(_metadata.file_name, '+', '%2B')) AS source_file",
        "if(_metadata.file_block_length < _metadata.file_size, _metadata.file_block_start, NULL) AS split",
        "value",
    )


def _scan_files(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """Read individual files with ``_scan_in_splits``, handling special characters in their names."""
    names = {path: path.rpartition("/")[2] for path in paths}
    # Hadoop can't resolve an escaped name that has a colon, so scan the parent folder and filter by name.
    unresolvable_paths = {
        path
        for path, name in names.items()
        if ":" in name and files.without_globbing(path) != path
    }
    lines = _scan_in_splits(spark, *sorted(names.keys() - unresolvable_paths))
    if unresolvable_paths:
        folder_lines = _scan_in_splits(
            spark, *{path.rpartition("/")[0] for path in unresolvable_paths}
        )
        lines = lines.union(
            folder_lines.filter(
                F.col("source_file").isin([names[path] for path in unresolvable_paths])
            )
        )
    return lines


def _scan_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines of all statements in ``folder``: small files whole, and large files in splits."""
    reader = (
        spark.read.format("binaryFile").schema(_FILE_SCHEMA).options(**_SCAN_OPTIONS)
    )
    binary_files = reader.load(files.without_globbing(folder))
    threshold = _get_small_file_threshold(spark)
    # Spark evaluates this filter on the file listing, without opening any file.
    is_small = F.col("_metadata.file_size") <= threshold
    large_paths = [
        row.path
        for row in binary_files.filter(~is_small)
        .select("path")
        .take(_MOST_SINGLE_FILES + 1)
    ]
    scan_by_path = len(large_paths) <= _MOST_SINGLE_FILES
    large_file_lines = (
        _scan_files(spark, large_paths)
        if scan_by_path
        else _scan_in_splits(spark, folder, above_bytes=threshold)
    )
    return _split_into_lines(_to_file_contents(binary_files.filter(is_small))).union(
        large_file_lines
    )


def _create_file_names_df(spark: SparkSession, names: Iterable[str]) -> DataFrame:
    return spark.createDataFrame(
        pa.table({"source_file": pa.array(names, pa.string())})
    ).coalesce(1)


def _list_files(spark: SparkSession, folder: str) -> tuple[DataFrame, bool]:
    """Return the file names in ``folder``, and whether any matches ``FILE_PATTERN``.

    Each page of the listing is materialized when the next one is fetched.
    """
    staged_pages = []
    last_page = []
    has_statement = False
    for names in files.iter_name_pages(spark, folder):
        if last_page:
            staged_pages.append(materialize(_create_file_names_df(spark, last_page)))
        last_page = names
        has_statement = has_statement or any(
            fnmatchcase(name, FILE_PATTERN) for name in names
        )
    return (
        union_by_name([*staged_pages, _create_file_names_df(spark, last_page)]),
        has_statement,
    )


def _profile_records(records: DataFrame) -> DataFrame:
    """Drop blank records, strip a trailing CR, and add ``width`` (the field count) and ``is_header``."""
    without_cr = F.expr(
        "if(endswith(value, chr(13)), left(value, length(value) - 1), value)"
    )
    text = F.col("value")
    unquoted = F.when(
        text.contains('"'), F.regexp_replace(text, rf"(?<=\A|;){QUOTED}", "")
    ).otherwise(text)
    # Searching for literal bytes first lets most records skip the decoding that a regex needs.
    profile_cols = {
        "width": F.octet_length(unquoted)
        - F.octet_length(F.replace(unquoted, F.lit(";")))
        + 1,
        "is_header": text.contains(HEADER[0]) & text.rlike(_HEADER_PATTERN),
    }
    return (
        records.filter(text.contains(";") | ~text.rlike(_BLANK_PATTERN))
        .withColumn("value", without_cr)
        .withColumns(profile_cols)
    )


def _validate_files(
    records: DataFrame, file_names: DataFrame, check_header: bool
) -> DataFrame:
    """Return one row per file in ``file_names``, with its record counts and validation ``verdict``."""
    has_header = (
        "first_header <=> first_position"
        if check_header
        else f"first_width = {len(HEADER)}"
    )
    has_embedded_record = F.col("value").contains("\n") & F.col("value").rlike(
        _EMBEDDED_RECORD_PATTERN
    )
    verdict = (
        F.when(~_is_statement_file(), IGNORED)
        .when(F.isnull("first_position"), "empty")
        .when(~F.expr(has_header), "bad_header")
        .when(F.col("n_wide") > 0, "too_wide")
        .otherwise(ACCEPTED)
    )
    return (
        union_by_name([records, file_names])
        .groupBy("source_file")
        .agg(
            F.min("position").alias("first_position"),
            F.min_by("width", "position").alias("first_width"),
            F.expr("min(position) FILTER (WHERE is_header) AS first_header"),
            F.expr("max(position) FILTER (WHERE is_header) AS last_header"),
            F.expr("greatest(count(position) - 1, 0) AS n_records"),
            F.count_if(F.col("width") < len(HEADER)).alias("n_short"),
            F.count_if(F.col("width") > len(HEADER)).alias("n_wide"),
            F.count_if(ends_in_quoted_field() | has_embedded_record).alias(
                "n_odd_quotes"
            ),
        )
        .withColumn("verdict", verdict)
    )


def _parse_fields(records: DataFrame) -> DataFrame:
    """Parse each record into its nine fields in order, followed by ``source_file``.

    Pass only records from accepted files: beyond 20,480 fields, the parser fails even in permissive mode.
    """
    csv_fields = F.from_csv(
        "value", ", ".join(f"{name} string" for name in _CSV_FIELDS), _CSV_OPTIONS
    )
    split_fields = F.struct(
        *(F.get("pieces", index).alias(name) for index, name in enumerate(_CSV_FIELDS))
    )
    null_tokens_sql = ", ".join(f"'{token}'" for token in NULL_TOKENS)
    field_exprs = (
        f"if(fields.{name} IN ({null_tokens_sql}), NULL, fields.{name})"
        for name in _CSV_FIELDS
    )
    return (
        records.withColumn("pieces", F.split("value", ";"))
        .withColumn(
            "fields",
            F.when(F.col("value").contains('"'), csv_fields).otherwise(split_fields),
        )
        .selectExpr(*field_exprs, "source_file")
    )


def _validate_and_parse(
    lines: DataFrame, file_names: DataFrame, check_header: bool = True
) -> ParsedStatements:
    """Validate files from their ``lines``, parse the accepted ones, and log rejections and unbalanced quotes.

    For a typical file it is enough to filter out the header, so only the few exceptions
    have to be joined to their records.
    """
    records = _profile_records(assemble_records(lines))
    needs_warning = F.col("verdict").isin(*REJECTION_REASONS) | (
        F.col("n_odd_quotes") > 0
    )
    needs_join = f"first_position IS NOT NULL AND NOT (verdict = '{ACCEPTED}' AND last_header <=> first_position)"
    validation_results, metrics = materialize_with_metrics(
        _validate_files(records, file_names, check_header),
        n_troubled=F.count_if(needs_warning),
    )
    for file in (
        validation_results.filter(needs_warning).toLocalIterator()
        if metrics["n_troubled"]
        else ()
    ):
        if file.verdict == ACCEPTED:
            log.warning(
                "%s has %d record(s) with unbalanced quotes.",
                file.source_file,
                file.n_odd_quotes,
            )
        else:
            log.warning(
                "Refused %s (%s). %s",
                file.source_file,
                file.verdict,
                REJECTION_REASONS[file.verdict],
            )
    irregular_files = validation_results.filter(needs_join).select(
        "source_file", "verdict", "first_position"
    )
    valid_records = join_derived(
        records, irregular_files, ["source_file"], "left"
    ).filter(
        f"if(verdict IS NULL, NOT is_header, verdict = '{ACCEPTED}' AND position > first_position)"
    )
    return ParsedStatements(
        bind_columns(_parse_fields(valid_records)).select("source_file", *RAW_FIELDS),
        validation_results.select(
            "source_file", "verdict", "n_records", "n_short", "n_wide", "n_odd_quotes"
        ),
    )


def parse_folder(
    spark: SparkSession, folder: str, check_header: bool = True
) -> ParsedStatements:
    """Validate and parse the files in ``folder``. Large files are split across tasks.

    If ``check_header`` is false, any nine-column header is accepted and columns are mapped by position.
    Raises ``FileNotFoundError`` if no file name matches ``FILE_PATTERN``.
    """
    file_names, has_statement = _list_files(spark, folder)
    if not has_statement:
        raise FileNotFoundError(f"No {FILE_PATTERN} in {folder}.")
    with small_files_conf(spark):
        return _validate_and_parse(
            _scan_folder(spark, folder), file_names, check_header
        )


def parse_archive(archive: DataFrame, check_header: bool = True) -> ParsedStatements:
    """Parse a (``file_name``, ``content``) table like ``parse_folder``, without extracting its files.

    A statement is a few kilobytes, so a large history has more of them than a file system can list.
    Storing them as table rows avoids the listing and lets each task read thousands at once.
    """
    contents = archive.select(F.col("file_name").alias("source_file"), "content")
    return _validate_and_parse(
        _split_into_lines(contents.filter(_is_statement_file())),
        contents.select("source_file"),
        check_header,
    )


def read_statements(
    spark: SparkSession, folder: str, check_header: bool = True
) -> DataFrame:
    """Read all lines of the accepted statements in ``folder`` as ``source_file`` and nine untrimmed fields.

    Fields that are missing from a short record or match ``NULL_TOKENS`` are null.
    """
    return parse_folder(spark, folder, check_header).lines


def read_archive(archive: DataFrame, check_header: bool = True) -> DataFrame:
    """Read statement lines from a (``file_name``, ``content``) table, like ``read_statements``."""
    return parse_archive(archive, check_header).lines


def watch_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the statement files that arrive in ``folder``. Pass each micro-batch to ``parse_file_batch``.

    Each row has the file's ``path``, and its ``content`` if it is small. The CSV streaming source is unsuitable:
    it can't split a large file, and if any name contains a glob character, as in ``Fatura_1 [copy].csv``, Spark
    reads the other files of that batch twice.
    """
    reader = (
        spark.readStream.format("binaryFile")
        .schema(_FILE_SCHEMA)
        .options(**_SCAN_OPTIONS, **FILE_STREAM_OPTIONS)
    )
    binary_files = reader.load(folder).select("path", "content", "_metadata.file_size")
    # Spark evaluates this on the file listing. Filtering on ``length`` would make the reader recurse per skipped file.
    is_small = F.col("file_size") <= _get_small_file_threshold(spark)
    small_files = binary_files.filter(is_small)
    large_files = binary_files.filter(~is_small)
    return union_by_name(
        [small_files.select("path", "content"), large_files.select("path")]
    )


def parse_file_batch(batch: DataFrame) -> ParsedStatements:
    """Parse one micro-batch from ``watch_folder`` like ``parse_folder``. The trigger limits the file count.

    Only files without ``content`` are read from their ``path``, so that they can be split across tasks.
    """
    spark = batch.sparkSession
    batch = union_by_name(
        [batch, create_empty_df(spark, "path string, content binary")]
    ).dropDuplicates(["path"])
    with small_files_conf(spark):
        staged_batch, metrics = materialize_with_metrics(
            batch, unread=F.collect_set(F.when(F.isnull("content"), F.col("path")))
        )
        contents = _to_file_contents(staged_batch)
        return _validate_and_parse(
            _split_into_lines(contents).union(_scan_files(spark, metrics["unread"])),
            contents.select("source_file"),
        )


def check_statement_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return a validation result for every file in ``folder``, so that problems can be fixed before loading.

    ``verdict`` is ``ignored`` (name doesn't match ``FILE_PATTERN``), ``empty``, ``bad_header``, ``too_wide``
    or ``ok``. For the last two, the records after the header are counted: total, too few and too many fields.
    """
    with small_files_conf(spark):
        validation_results = _validate_and_parse(
            _scan_folder(spark, folder), _list_files(spark, folder)[0]
        ).files
    has_counts = F.col("verdict").isin(ACCEPTED, "too_wide")
    counts = (
        F.when(has_counts, F.col(name)).alias(name)
        for name in ("n_records", "n_short", "n_wide")
    )
    return validation_results.select(
        F.col("source_file").alias("file_name"), "verdict", *counts
    )


def bind_columns(df: DataFrame) -> DataFrame:
    """Rename columns by position to the nine ``RAW_FIELDS``, followed by ``source_file``."""
    names = (*RAW_FIELDS, "source_file")
    if len(df.columns) != len(names):
        raise ValueError(f"Expected {len(names)} columns, found {len(df.columns)}.")
    return df.toDF(*names)


def file_lineage(statements: ParsedStatements) -> DataFrame:
    """Return the raw line count of each accepted statement, which is 0 for a header-only file."""
    return statements.files.filter(F.col("verdict") == ACCEPTED).selectExpr(
        "source_file", "n_records AS n_lines"
    )
