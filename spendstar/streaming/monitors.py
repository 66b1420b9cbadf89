"""Streaming metrics that are updated as lines and facts arrive.

None of these streams has a watermark, because an installment can arrive a year after its purchase and
must still be counted. State is limited to one row per month, day or card, regardless of input volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spendstar.functions.calendar import year_month
from spendstar.functions.measures import is_purchase, is_refund
from spendstar.functions.money import percentage
from spendstar.operators.cleaning import (
    BAD_DATE,
    MISSING_AMOUNT,
    clean_transactions,
    reason_counts,
    with_reason,
)
from spendstar.plans.joins import fits_broadcast, prefilter_by_keys
from spendstar.plans.staging import materialize
from spendstar.sources.keyed import CHANGE_VERSION_COL, read_latest_rows, upsert
from spendstar.sources.store import Transaction, TableStore
from spendstar.streaming.runner import make_transactional_handler, start_stream

MONTHLY_TOTALS = "monthly_totals"
DAILY_REJECTS = "daily_rejects"
NEW_MERCHANTS = "new_merchants"
CARD_BALANCES = "card_balances"

# Every state partition writes files in every micro-batch, so use few partitions for a few hundred rows.
_SMALL_STATE_CONF = {"spark.sql.shuffle.partitions": 4}
# Use RocksDB because the default state store is on-heap, and per-card state can outgrow executor memory.
_LARGE_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def _start_overwrite_stream(
    metrics_df: DataFrame, store: TableStore, table: str, every: str | None
) -> StreamingQuery:
    """Overwrite ``table`` after each micro-batch with a small aggregate (at most one row per date)."""
    overwrite_batch = make_transactional_handler(
        lambda txn, batch_df: txn.replace(table, batch_df)
    )
    return start_stream(
        metrics_df, store, table, overwrite_batch, "complete", every, _SMALL_STATE_CONF
    )


def track_monthly_totals(
    lines: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Maintain spending per purchase month in ``MONTHLY_TOTALS``, updating past months for late data."""
    totals = (
        clean_transactions(lines)
        .groupBy(year_month("purchase_date").alias("year_month"))
        .agg(
            F.count("*").alias("n_transactions"),
            F.sum(F.when(is_purchase(), F.col("amount_brl"))).alias("purchases"),
            F.sum(F.when(is_refund(), F.col("amount_brl"))).alias("refunds"),
            F.sum("amount_brl").alias("net"),
        )
    )
    return _start_overwrite_stream(totals, store, MONTHLY_TOTALS, every)


def track_rejects(
    lines: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Maintain counts of lines rejected by cleaning in ``DAILY_REJECTS``, by day received and reason."""
    counts = (
        count.alias(name)
        for name, count in reason_counts(BAD_DATE, MISSING_AMOUNT).items()
    )
    daily_rejects = (
        with_reason(lines)
        .groupBy(F.col("received_at").cast("date").alias("received_day"))
        .agg(F.count("*").alias("n_lines"), *counts)
        .withColumn(
            "reject_pct",
            percentage(F.expr("n_bad_date + n_missing_amount"), F.col("n_lines")),
        )
    )
    return _start_overwrite_stream(daily_rejects, store, DAILY_REJECTS, every)


def track_new_merchants(
    lines: DataFrame,
    known_merchants: DataFrame,
    store: TableStore,
    every: str | None = None,
) -> StreamingQuery:
    """Append each merchant that is not in ``known_merchants`` to ``NEW_MERCHANTS`` when first seen.

    Batches are deduplicated against the output table. Streaming ``dropDuplicates`` would send every
    line of a popular merchant to one task, whereas an aggregation combines them before the shuffle.
    """

    def append_new_merchants(txn: Transaction, batch_df: DataFrame) -> None:
        seen_merchants = known_merchants.select("merchant")
        if NEW_MERCHANTS in txn.names:
            seen_merchants = seen_merchants.union(
                txn.read(NEW_MERCHANTS).select("merchant")
            )
        batch_merchants = (
            clean_transactions(batch_df)
            .groupBy("merchant")
            .agg(F.min("source_file").alias("source_file"))
        )
        if not fits_broadcast(seen_merchants):
            batch_merchants = materialize(batch_merchants)
            seen_merchants = prefilter_by_keys(
                seen_merchants, batch_merchants, ["merchant"]
            )
        txn.extend(
            NEW_MERCHANTS, batch_merchants.join(seen_merchants, "merchant", "left_anti")
        )

    return start_stream(
        lines,
        store,
        NEW_MERCHANTS,
        make_transactional_handler(append_new_merchants),
        every=every,
    )


def track_card_balances(
    facts: DataFrame, dates: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Maintain each card's balance and its largest and latest purchase, upserting only changed cards."""
    purchase = F.when(
        is_purchase(), F.struct("calendar_date", "transaction_id", "amount_brl")
    )
    balances = (
        facts.join(dates.select("date_id", "calendar_date"), "date_id")
        .groupBy("card_id")
        .agg(
            F.count("*").alias("n_transactions"),
            F.sum("amount_brl").alias("net"),
            F.max(purchase["amount_brl"]).alias("max_purchase"),
            F.max(purchase).alias("latest"),
        )
        .selectExpr(
            "* EXCEPT (latest)",
            "latest.transaction_id AS last_purchase_id",
            "latest.calendar_date AS last_purchase_date",
            "latest.amount_brl AS last_purchase_amount",
        )
    )
    upsert_batch = make_transactional_handler(
        lambda txn, updates_df: upsert(txn, CARD_BALANCES, ["card_id"], updates_df)
    )
    return start_stream(
        balances, store, CARD_BALANCES, upsert_batch, "update", every, _LARGE_STATE_CONF
    )


def read_card_balances(store: TableStore) -> DataFrame:
    """Return the latest row per card from the table written by ``track_card_balances``."""
    return read_latest_rows(store, CARD_BALANCES, ["card_id"]).drop(CHANGE_VERSION_COL)
