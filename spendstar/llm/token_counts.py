"""Per-document token counts for flat, unindexed token files.

Each file is a sequence of little-endian token ids, with a separator terminating each document. Tasks
scan blocks of the file for separators independently. A prefix scan over each file's blocks then gives
every block the number of preceding documents and the position of the previous separator, which
resolves documents that span block boundaries.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendstar.llm.arrays import to_list_array
from spendstar.plans.staging import materialize
from spendstar.sources.files import without_globbing


def list_token_files(
    spark: SparkSession, directory: str, pattern: str = "*.bin"
) -> DataFrame:
    """Recursively list the URI ``file`` and size ``n_bytes`` of matching files in ``directory`` without opening them."""
    files = spark.read.load(
        without_globbing(directory),
        "binaryFile",
        pathGlobFilter=pattern,
        recursiveFileLookup=True,
    )
    return files.select(
        F.col("_metadata.file_path").alias("file"), F.col("length").alias("n_bytes")
    )


def _with_separator_positions(
    blocks: DataFrame, separator: int, token_bytes: int
) -> DataFrame:
    """Add an ``ends`` column with the positions of each block's separators, in tokens from the start of the file."""

    def scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx, block in enumerate(batch.to_pylist()):
                file_system, path = FileSystem.from_uri(
                    re.sub(r"^s3a:", "s3:", block["file"])
                )
                with file_system.open_input_file(path) as file:
                    data = file.read_at(
                        (block["stop"] - block["start"]) * token_bytes,
                        block["start"] * token_bytes,
                    )
                tokens = np.frombuffer(
                    data, f"<u{token_bytes}", block["stop"] - block["start"]
                )
                ends = np.flatnonzero(tokens == separator) + block["start"]
                yield batch.slice(row_idx, 1).append_column(
                    "ends", to_list_array(ends, np.array([0, len(ends)]))
                )

    return blocks.mapInArrow(
        scan_blocks,
        "file string, start long, stop long, is_last boolean, ends array<long>",
    )


def count_tokens(
    files: DataFrame, separator: int, token_bytes: int = 2, block_tokens: int = 4 << 20
) -> DataFrame:
    """Return one row per document in ``files``, the output of ``list_token_files``.

    The columns are ``file``, ``document_no`` and ``first_token`` (both zero-based within the file),
    ``n_tokens`` (excluding the separator), and ``terminated`` (whether a separator ends the document).
    The result can also serve as an index of the files. Only positions are shuffled, never tokens.

    Consecutive separators produce an empty document, and tokens after the last separator form an
    unterminated document. A document may span any number of blocks, but never two files. Trailing
    bytes that do not form a whole token are ignored, and duplicate file entries are counted once.
    Rows containing nulls, empty files and empty input produce no documents.
    """
    if token_bytes not in (1, 2, 4, 8) or not 0 <= separator < 256**token_bytes:
        raise ValueError(
            "Tokens have 1, 2, 4 or 8 bytes, and the separator must fit in one."
        )
    file_sizes = files.groupBy("file").agg(
        F.expr(f"max(n_bytes) div {token_bytes}").alias("size")
    )
    start = F.explode(F.sequence(F.lit(0), F.col("size") - 1, F.lit(block_tokens)))
    stop = F.least(F.col("start") + block_tokens, "size")
    blocks = file_sizes.filter("file IS NOT NULL AND size > 0").withColumn(
        "start", start
    )
    blocks = blocks.select(
        "file", "start", stop.alias("stop"), (stop == F.col("size")).alias("is_last")
    )
    # Block rows are tiny but expensive to process, so set the partition count explicitly to prevent AQE coalescing.
    n_partitions = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    scanned = materialize(
        _with_separator_positions(
            blocks.repartition(n_partitions, "file", "start"), separator, token_bytes
        )
    )

    preceding_window = (
        Window.partitionBy("file")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_stats = scanned.select(
        "file",
        "start",
        F.coalesce(F.sum(F.size("ends")).over(preceding_window), F.lit(0)).alias(
            "ended_before"
        ),
        F.coalesce(F.max(F.array_max("ends")).over(preceding_window), F.lit(-1)).alias(
            "previous_end"
        ),
    )
    is_unterminated = F.col("is_last") & ~F.array_max("ends").eqNullSafe(
        F.col("stop") - 1
    )
    ends_with_eof = F.when(
        is_unterminated, F.array_append("ends", F.col("stop"))
    ).otherwise(F.col("ends"))
    blocks_with_eof = scanned.withColumn("ends", ends_with_eof)
    previous_ends = F.slice(
        F.array_prepend("ends", F.col("previous_end")), 1, F.size("ends")
    )
    bounds = F.posexplode(
        F.arrays_zip(previous_ends.alias("previous"), F.col("ends").alias("end"))
    ).alias("place", "bounds")
    documents = blocks_with_eof.join(prefix_stats, ["file", "start"]).select(
        "file", "stop", "ended_before", bounds
    )
    return documents.selectExpr(
        "file",
        "ended_before + place AS document_no",
        "bounds.previous + 1 AS first_token",
        "bounds.end - bounds.previous - 1 AS n_tokens",
        "bounds.end < stop AS terminated",
    )
