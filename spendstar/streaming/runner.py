"""Write a stream to a ``TableStore`` with exactly-once semantics.

Spark replays a micro-batch if the query stopped before checkpointing it as complete. To keep writes
idempotent, the batch id is committed atomically with the data, and committed batches are skipped.
The checkpoint is located inside the store, so the two are always retained or lost together.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from spendstar.plans.staging import scratch_scope
from spendstar.session import temporary_settings
from spendstar.sources.store import Transaction, TableStore


def start_stream(
    stream_df: DataFrame,
    store: TableStore,
    name: str,
    commit_batch: Callable[[TableStore, DataFrame, dict[str, Any]], object],
    output_mode: str = "append",
    every: str | None = None,
    state_conf: Mapping[str, str | int] | None = None,
) -> StreamingQuery:
    """Call ``commit_batch(latest_store, batch_df, commit_metadata)`` for each new micro-batch.

    The handler must commit the metadata together with its writes.
    If ``every`` is a trigger interval such as ``"1 minute"``, the query runs until it is stopped.
    Otherwise it processes the available data and terminates; the next run resumes from the checkpoint.
    ``state_conf`` overrides the session config for this query and cannot be changed after its first run.
    """
    last_batch_key = f"last_batch.{name}"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal store
        store = store.reopen()
        if batch_id <= store.marks.get(last_batch_key, -1):
            # Already committed, but a stateful query only saves its state if the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope():
            commit_batch(store, batch_df, {last_batch_key: batch_id})

    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{store.root}/_progress/{name}")
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .foreachBatch(process_batch)
    )
    with temporary_settings(stream_df.sparkSession, state_conf or {}):
        return writer.start()


def make_transactional_handler(
    write_batch: Callable[[Transaction, DataFrame], object],
) -> Callable[[TableStore, DataFrame, dict], None]:
    """Return a ``commit_batch`` handler that calls ``write_batch(txn, batch_df)`` and commits the transaction."""

    def commit_batch(
        store: TableStore, batch_df: DataFrame, commit_metadata: dict[str, Any]
    ) -> None:
        with store.draft() as txn:
            write_batch(txn, batch_df)
            txn.marks.update(commit_metadata)
            txn.commit()

    return commit_batch
