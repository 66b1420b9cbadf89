"""Streaming jobs that stage and load statements.

Each micro-batch is logged as one run. Quarantine is always enabled so that an invalid line cannot stop a stream.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from spendstar.jobs.load import load_lines
from spendstar.operators.cleaning import clean_transactions
from spendstar.schema import STAGED_LINE_SCHEMA
from spendstar.sources.statements import parse_file_batch, watch_folder
from spendstar.sources.store import Transaction, TableStore
from spendstar.sources.warehouse import Warehouse
from spendstar.streaming.runner import make_transactional_handler, start_stream

STAGED_LINES = "staged_lines"
STAGED_FILES = "staged_files"


class StagingArea(TableStore):
    """A store of cleaned lines that have not been validated against the warehouse's constraints."""

    DECLARED = {STAGED_LINES: STAGED_LINE_SCHEMA}


def start_statement_staging(
    input_dir: str, store: StagingArea, every: str | None = None
) -> StreamingQuery:
    """Append the cleaned lines of each new statement in ``input_dir`` to ``STAGED_LINES`` exactly once.

    ``STAGED_FILES`` records the status and counts of every file, including rejected ones. Files are
    identified by name and must appear atomically, so write them elsewhere and then move them in.
    """

    def stage_batch(txn: Transaction, batch_df: DataFrame) -> None:
        parsed = parse_file_batch(batch_df)
        txn.extend(STAGED_LINES, clean_transactions(parsed.lines))
        txn.extend(STAGED_FILES, parsed.files)

    return start_stream(
        watch_folder(store.spark, input_dir),
        store,
        STAGED_LINES,
        make_transactional_handler(stage_batch),
        every=every,
    )


def start_line_ingestion(
    lines: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Load a stream of raw lines into the warehouse."""

    def load_batch(
        latest_warehouse: Warehouse,
        batch_df: DataFrame,
        commit_metadata: dict[str, Any],
    ) -> None:
        load_lines(latest_warehouse, batch_df, quarantine=True, marks=commit_metadata)

    return start_stream(lines, warehouse, "load_lines", load_batch, every=every)


def start_statement_ingestion(
    input_dir: str, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Load each new statement in ``input_dir``, skipping files already ingested by another load."""

    def load_batch(
        latest_warehouse: Warehouse,
        batch_df: DataFrame,
        commit_metadata: dict[str, Any],
    ) -> None:
        parsed = parse_file_batch(batch_df)
        load_lines(
            latest_warehouse,
            parsed.lines,
            files=parsed.files,
            skip_loaded_files=True,
            quarantine=True,
            marks=commit_metadata,
        )

    return start_stream(
        watch_folder(warehouse.spark, input_dir),
        warehouse,
        "load_statements",
        load_batch,
        every=every,
    )
