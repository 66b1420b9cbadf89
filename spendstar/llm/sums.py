"""Tree aggregation of fixed-size count arrays over a corpus."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendstar.llm.texts import iter_text_chunks, sanitize_text
from spendstar.plans.staging import materialize_with_metrics, scratch_scope

_SLICE_CELLS = 1 << 17
_FAN_IN = 512
_PART = "start long, group long, counts binary"


def _compress_slice(start: int, group: int, counts: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "start": [start],
            "group": [group],
            "counts": [pa.compress(counts, "zstd", asbytes=True)],
        }
    )


def _decompress_slice(row: dict, size: int) -> np.ndarray:
    return np.frombuffer(
        pa.decompress(
            row["counts"], 8 * min(_SLICE_CELLS, size - row["start"]), "zstd"
        ),
        np.int64,
    )


def sum_over_texts(
    docs: DataFrame, update_counts: Callable[[pa.Array, np.ndarray], None], size: int
) -> np.ndarray:
    """Return an array of ``size`` integers accumulated over all texts by ``update_counts(texts, array)``.

    Each task updates its own array in place. The arrays are then tree-reduced slice by slice, so no task
    reads more than a few hundred partial sums per slice, and only the total is collected to the driver.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.int64)
        for batch in batches:
            for texts in iter_text_chunks(batch["text"]):
                update_counts(texts, counts)
        for start in range(0, size, _SLICE_CELLS):
            if (slice_counts := counts[start : start + _SLICE_CELLS]).any():
                yield _compress_slice(
                    start, TaskContext.get().partitionId(), slice_counts
                )

    def merge_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for key, group_rows in groupby(rows, itemgetter("start", "group")):
            yield _compress_slice(
                *key, sum(_decompress_slice(row, size) for row in group_rows)
            )

    partials = docs.select(sanitize_text().alias("text")).mapInArrow(
        count_partition, _PART
    )
    metrics = {"last_group": 1}
    total = np.zeros(size, np.int64)
    with scratch_scope():
        while metrics["last_group"]:
            repartitioned = partials.withColumn(
                "group", F.expr(f"group div {_FAN_IN}")
            ).repartition("start", "group")
            merged = repartitioned.sortWithinPartitions("start", "group").mapInArrow(
                merge_partials, _PART
            )
            partials, metrics = materialize_with_metrics(
                merged, last_group=F.max("group")
            )
        for row in partials.collect():
            total[row.start : row.start + _SLICE_CELLS] = _decompress_slice(
                row.asDict(), size
            )
    return total
