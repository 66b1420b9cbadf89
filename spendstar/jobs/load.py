"""Load statement lines into the warehouse atomically.

A run cleans its lines once into a staging table, collecting metrics as it writes. It then inserts new
dimension members, appends the facts and writes the load log, all in one warehouse transaction. Readers
see no changes until the transaction is committed.

Runs are strict by default: lines without a parseable date or amount are dropped, lines without a
holder are rejected, and any constraint violation fails the whole run. In quarantine mode, all of
these lines are quarantined with a rejection reason instead, and the valid lines are loaded.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendstar.functions.calendar import utc_now, zoneless
from spendstar.functions.money import coalesce_zero
from spendstar.jobs.file_log import FILE_LOG, build_file_log_rows
from spendstar.operators import recovery
from spendstar.operators.cleaning import (
    BAD_DATE,
    MISSING_AMOUNT,
    parse_lines,
    reason_counts,
)
from spendstar.operators.constraints import violates_any_rule, broken_rules
from spendstar.operators.dimensions import (
    assign_surrogate_keys,
    attach_surrogate_keys,
    select_new_rows,
)
from spendstar.plans.combine import union_by_name, run_concurrently
from spendstar.plans.joins import join_lookup
from spendstar.plans.ordering import OFFSET, PARTITION, with_position
from spendstar.plans.staging import materialize, materialize_with_metrics, scratch_scope
from spendstar.schema import (
    DIMENSIONS,
    FACT_TABLE,
    FAILED,
    LOAD_LOG_TABLE,
    PARTIAL,
    RAW_FIELDS,
    STAGED_COLUMNS,
    SUCCEEDED,
    Dimension,
)
from spendstar.session import long_expressions_conf, small_files_conf
from spendstar.sources.statements import ACCEPTED, parse_archive, parse_folder
from spendstar.sources.store import Transaction
from spendstar.sources.tables import conform_to_schema
from spendstar.sources.warehouse import (
    Warehouse,
    insert_rows,
    get_next_id,
    open_warehouse,
    pop_matching_facts,
)

log = logging.getLogger(__name__)

SOURCE_NAME = "ETL_FULL"
QUARANTINE = "quarantine"
FILE_ACCOUNT = "file_account"
FACT_HISTORY = "fact_history"
VIOLATION, NO_HOLDER = "violation", "no_holder"
REASONS = (BAD_DATE, MISSING_AMOUNT, VIOLATION, NO_HOLDER)


class ConstraintViolation(ValueError):
    """Raised when lines violate a warehouse constraint. Nothing is loaded."""


@dataclass(frozen=True)
class LoadStats:
    """Row counts for a load run.

    In strict mode, ``rows_read`` counts only the lines that pass cleaning; in quarantine mode it counts
    all lines. In both modes it equals ``rows_loaded`` plus ``rows_rejected``. ``not_loaded`` counts every
    raw line that was not loaded, by rejection reason.
    """

    rows_read: int
    rows_loaded: int
    not_loaded: Mapping[str, int]
    error: str | None = None

    @property
    def rows_rejected(self) -> int:
        """The number of lines read but not loaded."""
        return self.rows_read - self.rows_loaded

    @property
    def status(self) -> str:
        """The run status to record in the load log."""
        if self.error:
            return FAILED
        return PARTIAL if self.rows_rejected else SUCCEEDED


@dataclass(frozen=True)
class LoadResult:
    """The result of a committed run: the updated warehouse, load ID, row counts and inserted facts."""

    warehouse: Warehouse
    load_id: int
    stats: LoadStats
    facts: DataFrame


@dataclass(frozen=True)
class PendingLoad:
    """A run whose data is written but not yet committed. It can be safely discarded."""

    draft: Transaction
    started_at: dt.datetime
    stats: LoadStats
    facts: DataFrame
    tally: DataFrame | None

    def commit(self) -> LoadResult:
        """Record the run in the load log and commit the transaction."""
        with self.draft:
            load_id = record_load(self.draft, self.stats, self.started_at, self.tally)
            return LoadResult(self.draft.commit(), load_id, self.stats, self.facts)


def validate_lines(lines: DataFrame) -> DataFrame:
    """Clean each line and add its position. Invalid lines also get a rejection ``reason`` and their ``raw`` fields."""
    rejection_reason = F.when(violates_any_rule(), VIOLATION).when(
        F.isnull("holder_name"), NO_HOLDER
    )
    return (
        parse_lines(lines.withColumn("raw", F.struct(*RAW_FIELDS)))
        .withColumn("reason", F.coalesce("reason", rejection_reason))
        .selectExpr(*STAGED_COLUMNS, "reason", "if(reason IS NULL, NULL, raw) AS raw")
        .transform(with_position)
    )


def _build_violation_error(staged: DataFrame) -> ConstraintViolation:
    violations = staged.filter(F.col("reason") == VIOLATION).withColumn(
        "rule", F.explode(broken_rules())
    )
    rule_counts = (
        violations.groupBy("rule").agg(F.count("*"), F.min("source_file")).collect()
    )
    details = "; ".join(
        f"{rule} on {n} line(s), as in {file}" for rule, n, file in sorted(rule_counts)
    )
    return ConstraintViolation(f"Constraints are broken: {details}.")


def append_facts(
    txn: Transaction,
    staged: DataFrame,
    members: Mapping[Dimension, DataFrame],
    id_block_size: int,
    loaded_at: dt.datetime,
) -> tuple[DataFrame, int]:
    """Append staged lines to the fact table and return the inserted facts and their count.

    Each staged partition is allocated a block of ``id_block_size`` IDs. This leaves gaps in the IDs, but
    avoids a sort and keeps them deterministic across task retries.
    """
    transaction_id = (
        F.col(PARTITION).cast("long") * id_block_size
        + F.col(OFFSET)
        + get_next_id(txn, FACT_TABLE)
    )
    generated_cols = {
        "transaction_id": transaction_id,
        "loaded_at": zoneless(loaded_at),
    }
    return insert_rows(
        txn,
        FACT_TABLE,
        conform_to_schema(
            attach_surrogate_keys(staged, members).withColumns(generated_cols),
            FACT_TABLE,
        ),
    )


def _compute_file_stats(files: DataFrame, staged: DataFrame) -> DataFrame:
    """Join each file's validation result with its line counts by outcome and its net amount."""
    counts = staged.groupBy("source_file").agg(
        *(
            count.alias(name)
            for name, count in reason_counts(BAD_DATE, MISSING_AMOUNT).items()
        ),
        F.count_if(
            F.col("reason").isin(VIOLATION, NO_HOLDER) & F.isnull("holder_name")
        ).alias("n_no_holder"),
        F.count_if(F.col("reason") == VIOLATION).alias("n_violations"),
        F.expr("count_if(reason IS NULL) AS n_fit"),
        F.expr("sum(amount_brl) FILTER (WHERE reason IS NULL) AS net"),
    )
    return files.join(counts, "source_file", "left")


def record_load(
    txn: Transaction,
    stats: LoadStats,
    started_at: dt.datetime,
    file_stats: DataFrame | None = None,
) -> int:
    """Log the run as finishing now, log each file in ``file_stats``, and return the load ID. Timestamps are UTC."""
    load_id = get_next_id(txn, LOAD_LOG_TABLE)
    values = {
        "load_id": load_id,
        "source_name": SOURCE_NAME,
        "rows_read": stats.rows_read,
        "rows_loaded": stats.rows_loaded,
        "rows_rejected": stats.rows_rejected,
        "started_at": zoneless(started_at),
        "finished_at": zoneless(utc_now()),
        "status": stats.status,
        "note": stats.error,
    }
    if file_stats is not None:
        run_cols = {"load_id": F.lit(load_id).cast("long")} | {
            name: values[name] for name in ("started_at", "finished_at")
        }
        txn.extend(
            FILE_LOG, build_file_log_rows(file_stats, stats.error).withColumns(run_cols)
        )
    log_row = txn.spark.range(1, numPartitions=1).withColumns(
        {name: F.lit(value) for name, value in values.items()}
    )
    insert_rows(txn, LOAD_LOG_TABLE, conform_to_schema(log_row, LOAD_LOG_TABLE))
    return load_id


def _write_star(
    txn: Transaction, lines: DataFrame, id_block_size: int, loaded_at: dt.datetime
) -> tuple[DataFrame, int]:
    """Insert new dimension members from ``lines`` and append the lines with no rejection ``reason`` as facts."""
    key_tasks = (
        partial(
            assign_surrogate_keys,
            lines,
            dimension,
            txn.read(dimension.table),
            get_next_id(txn, dimension.table),
        )
        for dimension in DIMENSIONS
    )
    # These lookups contain only this run's members, so the facts are never joined to a full dimension table.
    members = dict(zip(DIMENSIONS, run_concurrently(txn.spark, key_tasks), strict=True))
    write_tasks = [
        partial(
            append_facts,
            txn,
            lines.filter("reason IS NULL"),
            members,
            id_block_size,
            loaded_at,
        ),
        *(
            partial(insert_rows, txn, d.table, select_new_rows(members[d], d))
            for d in DIMENSIONS
        ),
    ]
    return run_concurrently(txn.spark, write_tasks)[0]


def _write_quarantine(txn: Transaction, staged: DataFrame, facts: DataFrame) -> None:
    """Quarantine the rejected lines and write per-file reconciliation counts based on the stored rows."""
    load_id = F.lit(get_next_id(txn, LOAD_LOG_TABLE)).cast("long").alias("load_id")
    rejected = staged.filter("reason IS NOT NULL").select(
        load_id, "source_file", "reason", broken_rules(), "raw.*"
    )
    rejected, _ = txn.extend(QUARANTINE, rejected)
    combined = union_by_name(
        [
            staged.selectExpr("source_file", "true AS was_read"),
            rejected.select("source_file", "reason"),
            facts.select("source_file", "amount_brl"),
        ]
    )
    reconciliation = combined.groupBy("source_file").agg(
        F.count("was_read").alias("rows_read"),
        *(count.alias(name) for name, count in reason_counts(*REASONS).items()),
        F.count("amount_brl").alias("rows_loaded"),
        coalesce_zero(F.sum("amount_brl")).alias("net"),
    )
    txn.extend(FILE_ACCOUNT, reconciliation.select(load_id, "*"))


def _archive_superseded_facts(txn: Transaction, staged: DataFrame) -> None:
    """Move existing facts to ``FACT_HISTORY`` for every statement that has valid lines in ``staged``."""
    incoming_files = materialize(
        staged.filter("reason IS NULL").select("source_file").distinct()
    )
    superseded = pop_matching_facts(txn, incoming_files)
    txn.extend(
        FACT_HISTORY,
        superseded.withColumn(
            "superseded_by", F.lit(get_next_id(txn, LOAD_LOG_TABLE)).cast("long")
        ),
    )


def _record_failure(
    warehouse: Warehouse,
    error: Exception,
    started_at: dt.datetime,
    file_stats: DataFrame | None,
) -> None:
    """Log a failed run and its files. If that fails, retry without the files."""
    try:
        with warehouse.reopen().draft() as txn:
            record_load(
                txn,
                LoadStats(0, 0, {}, str(error) or repr(error)),
                started_at,
                file_stats,
            )
            txn.commit()
    except Exception:
        if file_stats is None:
            raise
        log.exception("The files of the failed run could not be logged.")
        _record_failure(warehouse, error, started_at, None)


def prepare_load(
    warehouse: Warehouse,
    lines: DataFrame,
    quarantine: bool = False,
    replace_files: bool = False,
    files: DataFrame | None = None,
) -> PendingLoad:
    """Write a run's data without committing. On error, roll back, log the run as failed and re-raise."""
    started_at, file_stats = utc_now(), None
    try:
        with warehouse.draft() as txn:
            with long_expressions_conf(lines.sparkSession):
                staged, metrics = materialize_with_metrics(
                    validate_lines(lines),
                    n_lines=F.count("*"),
                    longest=F.max(OFFSET),
                    **reason_counts(*REASONS),
                )
            not_loaded = {reason: metrics[f"n_{reason}"] for reason in REASONS}
            log.info(
                "Read %d lines; unfit to load: %s.", metrics["n_lines"], not_loaded
            )
            if files is not None:
                file_stats = _compute_file_stats(files, staged)
            if not_loaded[VIOLATION] and not quarantine:
                raise _build_violation_error(staged)
            if replace_files:
                _archive_superseded_facts(txn, staged)
            # In strict mode, a line without a holder still populates the date, category and merchant dimensions.
            usable_lines = staged.filter(
                "reason IS NULL"
                if quarantine
                else f"reason IS NULL OR reason = '{NO_HOLDER}'"
            )
            facts, n_facts = _write_star(
                txn, usable_lines, (metrics["longest"] or 0) + 1, utc_now()
            )
            if quarantine:
                _write_quarantine(txn, staged, facts)
    except Exception as error:
        _record_failure(warehouse, error, started_at, file_stats)
        raise
    n_dropped = 0 if quarantine else not_loaded[BAD_DATE] + not_loaded[MISSING_AMOUNT]
    return PendingLoad(
        txn,
        started_at,
        LoadStats(metrics["n_lines"] - n_dropped, n_facts, not_loaded),
        facts,
        file_stats,
    )


def find_loaded_files(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Return the ``source_file`` values in ``lines`` that already exist in the fact table.

    Statement file names start with their due date, so filtering on the range of incoming names lets
    the scan skip older loads using Parquet statistics.
    """
    incoming_files, bounds = materialize_with_metrics(
        lines.select("source_file").distinct(),
        first=F.min("source_file"),
        last=F.max("source_file"),
    )
    existing_files = warehouse.read(FACT_TABLE).select("source_file")
    in_range = existing_files.filter(
        F.col("source_file").between(bounds["first"], bounds["last"])
    )
    return materialize(
        in_range.distinct().join(incoming_files, "source_file", "left_semi")
    )


def exclude_files(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Return the lines whose ``source_file`` is not in ``files``."""
    return join_lookup(lines, files, ["source_file"], "left_anti")


def load_lines(
    warehouse: Warehouse,
    lines: DataFrame,
    *,
    files: DataFrame | None = None,
    skip_loaded_files: bool = False,
    replace_files: bool = False,
    quarantine: bool = False,
    respell: bool = False,
    marks: Mapping[str, Any] | None = None,
) -> LoadResult:
    """Load raw lines in one transaction, with ``marks`` as commit metadata. ``files`` are recorded in the file log.

    Previously loaded statements are loaded again, unless ``skip_loaded_files`` skips them or
    ``replace_files`` moves their existing facts to ``FACT_HISTORY``. With ``respell``, alternative date and
    amount formats such as ``2026-03-05`` and ``1.234,56`` are also parsed.
    """
    if skip_loaded_files and replace_files:
        raise ValueError("A statement that comes again is either skipped or replaced.")
    with scratch_scope():
        if skip_loaded_files:
            incoming = (
                lines if files is None else files.filter(F.col("verdict") == ACCEPTED)
            )
            lines = exclude_files(lines, find_loaded_files(warehouse, incoming))
        if respell:
            lines = recovery.respell(lines)
        pending = prepare_load(warehouse, lines, quarantine, replace_files, files)
        pending.draft.marks.update(marks or {})
        return pending.commit()


def load_folder(
    spark: SparkSession,
    folder: str,
    location: str,
    *,
    check_header: bool = True,
    **options: bool,
) -> LoadResult:
    """Load the statements in ``folder`` into the warehouse at ``location``, creating it if needed.

    ``options`` are passed to ``load_lines``. Every file in the folder gets a row in ``FILE_LOG``. Raises
    ``FileNotFoundError``, without logging a run, if no file name matches the statement pattern.
    """
    with scratch_scope(), small_files_conf(spark):
        statements = parse_folder(spark, folder, check_header)
        return load_lines(
            open_warehouse(spark, location),
            statements.lines,
            files=statements.files,
            **options,
        )


def load_archive(
    archive: DataFrame, location: str, *, check_header: bool = True, **options: bool
) -> LoadResult:
    """Like ``load_folder``, but read statements from a DataFrame of (``file_name``, ``content``) rows."""
    with scratch_scope():
        statements = parse_archive(archive, check_header)
        return load_lines(
            open_warehouse(archive.sparkSession, location),
            statements.lines,
            files=statements.files,
            **options,
        )
