"""Load a backlog of deliveries, one run per delivery, and report on the runs."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendstar.functions.money import coalesce_zero
from spendstar.jobs.load import (
    FACT_HISTORY,
    ConstraintViolation,
    load_lines,
    find_loaded_files,
    exclude_files,
)
from spendstar.operators.audits import ROW_COUNT_COLUMNS, warehouse_size
from spendstar.plans.combine import union_by_name
from spendstar.schema import FACT_TABLE, LOAD_LOG_TABLE
from spendstar.sources.warehouse import Warehouse, get_next_id

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DeliveryRun:
    """Result of loading one delivery: its raw lines, skipped files, inserted facts and the resulting warehouse."""

    lines: DataFrame
    skipped: DataFrame
    facts: DataFrame
    warehouse: Warehouse
    failed: bool = False

    def log_row(self) -> DataFrame:
        """Return the run's load log entry, with the row count of each table after the run."""
        log_df = self.warehouse.read(LOAD_LOG_TABLE).filter(
            F.col("load_id") == get_next_id(self.warehouse, LOAD_LOG_TABLE) - 1
        )
        log_columns = (
            "source_name",
            "status",
            "rows_read",
            "rows_loaded",
            "rows_rejected",
            "note",
        )
        combined_df = union_by_name([log_df, warehouse_size(self.warehouse.star)])
        return combined_df.agg(
            *(
                F.max(name).alias(name)
                for name in (*log_columns, *ROW_COUNT_COLUMNS.values())
            )
        )

    def file_outcomes(self) -> DataFrame:
        """Return each file's raw line count, outcome (skipped, failed or loaded), and facts and net amount added."""
        combined_df = union_by_name(
            [
                self.lines.selectExpr("source_file", "true AS is_line"),
                self.skipped.selectExpr("source_file", "true AS is_skipped"),
                self.facts.select("source_file", "amount_brl"),
            ]
        )
        return combined_df.groupBy("source_file").agg(
            F.count("is_line").alias("n_lines"),
            F.when(F.max("is_skipped"), "skipped")
            .otherwise("failed" if self.failed else "loaded")
            .alias("outcome"),
            F.count("amount_brl").alias("facts_added"),
            coalesce_zero(F.sum("amount_brl")).alias("net_added"),
        )


@dataclass(frozen=True)
class BacklogLoadResult:
    """Result of loading a backlog: the runs keyed by delivery date, and the final warehouse state."""

    runs: Mapping[dt.date, DeliveryRun]
    warehouse: Warehouse

    def added_facts(self) -> DataFrame:
        """Return the facts inserted by all runs."""
        return self._of_each_run(lambda run: run.facts)

    def run_log(self) -> DataFrame:
        """Return the union of ``DeliveryRun.log_row`` across all runs."""
        return self._of_each_run(DeliveryRun.log_row)

    def file_outcomes(self) -> DataFrame:
        """Return the union of ``DeliveryRun.file_outcomes`` across all runs."""
        return self._of_each_run(DeliveryRun.file_outcomes)

    def file_versions(self) -> DataFrame:
        """Summarize current and superseded facts per statement file, with the current version's delivery date."""
        facts_df = self.warehouse.read(FACT_TABLE)
        fact_dfs = [
            facts_df.select(
                "source_file",
                "amount_brl",
                F.lit(None).cast("long").alias("superseded_by"),
            )
        ]
        if FACT_HISTORY in self.warehouse.names:
            fact_dfs.append(
                self.warehouse.read(FACT_HISTORY).select(fact_dfs[0].columns)
            )
        current_amount, superseded_amount = (
            F.expr(f"if(superseded_by IS {null_check}, amount_brl, NULL)")
            for null_check in ("NULL", "NOT NULL")
        )
        return (
            union_by_name(
                [*fact_dfs, self.added_facts().select("source_file", "delivery_date")]
            )
            .groupBy("source_file")
            .agg(
                F.max("delivery_date").alias("delivery_date"),
                F.count(current_amount).alias("n_facts"),
                F.sum(current_amount).alias("net"),
                F.count_distinct("superseded_by").alias("n_replacements"),
                F.count(superseded_amount).alias("n_superseded"),
                coalesce_zero(F.sum(superseded_amount)).alias("net_superseded"),
            )
        )

    def _of_each_run(self, report_fn: Callable[[DeliveryRun], DataFrame]) -> DataFrame:
        def with_delivery_date(date: dt.date | None, run: DeliveryRun) -> DataFrame:
            return report_fn(run).select(
                F.lit(date).cast("date").alias("delivery_date"), "*"
            )

        if self.runs:
            return union_by_name(
                with_delivery_date(date, run) for date, run in self.runs.items()
            )
        empty_df = self.warehouse.read(FACT_TABLE).limit(0)
        return with_delivery_date(
            None, DeliveryRun(empty_df, empty_df, empty_df, self.warehouse)
        ).limit(0)


def load_deliveries(
    warehouse: Warehouse,
    lines_df: DataFrame,
    skip_loaded_files: bool = False,
    replace_files: bool = False,
) -> BacklogLoadResult:
    """Load raw lines in one strict run per ``delivery_date``, oldest first.

    A delivery that violates a constraint is logged as failed, and later deliveries still run. Its files
    are not written to the warehouse, so they can be loaded if they are redelivered.
    """
    runs = {}
    for (date,) in sorted(lines_df.select("delivery_date").distinct().collect()):
        delivery_df = lines_df.filter(F.col("delivery_date") == date)
        skipped_df = (
            find_loaded_files(warehouse, delivery_df)
            if skip_loaded_files
            else delivery_df.select("source_file").limit(0)
        )
        try:
            result = load_lines(
                warehouse,
                exclude_files(delivery_df, skipped_df),
                replace_files=replace_files,
            )
            runs[date] = DeliveryRun(
                delivery_df, skipped_df, result.facts, result.warehouse
            )
        except ConstraintViolation as error:
            log.error("The delivery of %s was not loaded. %s", date, error)
            empty_facts_df = warehouse.read(FACT_TABLE).limit(0)
            runs[date] = DeliveryRun(
                delivery_df, skipped_df, empty_facts_df, warehouse.reopen(), failed=True
            )
        warehouse = runs[date].warehouse
    return BacklogLoadResult(runs, warehouse)
