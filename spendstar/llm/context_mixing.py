"""A bit-level language model based on logistic context mixing (Mahoney, 2005).

Each predictor uses one kind of context: the last few bytes or the current word prefix. Three use
corpus-wide counts, and a match model predicts whatever last followed the context in the current text.
A mixer sums their log odds with weights selected by a gate, and an adaptive probability map (APM)
refines the result. The match model, mixer and APM are reset for every text and learn online from its
preceding bytes only, so the product of the predictions is a valid probability.

Each text is normalized to lowercase words, each followed by one space, and then an end-of-text marker.
For vectorization, texts of similar length are processed as parallel lanes in steps of about twenty
words, and the model is updated after each step from all of the bits in that step.

A cell is a 64-bit key: the 56-bit hash of a context followed by the next byte. Every cell in the corpus
is counted separately, in a table that grows with the corpus. Only frequent contexts are broadcast to
the executors; the rare contexts that each text needs are fetched with a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendstar.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    to_list_array,
    to_struct_array,
    get_string_buffers,
    lengths_to_offsets,
    random_uint64,
)
from spendstar.llm.texts import (
    CHUNK_BYTES,
    SPACE,
    TokenizedTexts,
    iter_text_chunks,
    map_texts,
    release_memory,
    sanitize_text,
)
from spendstar.plans.staging import materialize
from spendstar.session import temporary_settings

# Context length in bytes for each count-based predictor. The last one stops at the start of the word.
_ORDERS = (2, 4, 8)
_FIRST_WEIGHTS = (0.15, 0.3, 0.55, 0.0)
_MEMORY_ORDER, _MEMORY_SLOTS = 4, 2048
_MIXER_RATE, _MAP_RATE = 0.002, 0.003
_STEP_BYTES, _LANES = 128, 96

_END = b"\n"
_AT_ONCE = 1 << 13
# A task flushes its counts once it buffers this many cells, in blocks keyed by the cells' leading bits (``parcel``).
_HELD_CELLS, _PARCEL_SHIFT = 3_000_000, 50
_PARCEL = "parcel long, cells binary, counts binary"
_LOGIT_STEP = 0.1
_MAX_LOGIT = 20
_ONES = np.uint64(0x0101010101010101)
_MASKS = np.array([(1 << 8 * order) - 1 for order in _ORDERS], np.uint64)[:, None]
_SALTS = random_uint64(len(_ORDERS), 0)[:, None]
_CONTEXT_BITS = ~np.uint64(255)
# Signs that convert a cell's log odds to those of another byte, indexed by the XOR of the two bytes: 1 before
# the first differing bit, -1 at that bit, and 0 after it. The last entry is for a cell from a different context.
_SIGNS = np.array(
    [
        [{0: 1, 1: -1}.get(xor >> (7 - bit), 0) for bit in range(8)]
        for xor in range(257)
    ],
    np.int8,
)
# The match model has separate slots for high and low nibbles. The high nibble selects the low nibble's slot.
_BYTE_HALVES = np.array(
    [(high, 32 * high + 16 + low) for high in range(16) for low in range(16)]
).T.copy()
# Log odds against each bit, indexed by the XOR of the actual and stored nibbles. The match model stops
# predicting after its first mismatch. The last entry is for a context that is not in the match table.
_MEMORY_ODDS = np.array(
    [
        [{0: -25, 1: 25}.get(xor >> (3 - bit), 0) for bit in range(4)]
        for xor in range(17)
    ],
    np.int8,
).view(np.int32)[:, 0]


class _ByteStream:
    """Normalized texts in one buffer. A run of end markers terminates each text and is the next one's initial context."""

    def __init__(self, texts: pa.Array):
        parts = []
        for chunk in iter_text_chunks(texts):
            words = TokenizedTexts(chunk)
            in_word = words.data != SPACE
            normalized = words.data[1:][in_word[1:] | in_word[:-1]].tobytes()
            parts += [
                normalized[start:end]
                for start, end in pairwise(
                    lengths_to_offsets(words.lengths + 1)[words.offsets].tolist()
                )
            ]
        self.data = np.frombuffer(
            (_END * 8).join([b"", *parts, _END * _STEP_BYTES]), np.uint8
        )
        self.lengths = np.array([len(part) + 1 for part in parts])
        self.starts = lengths_to_offsets(self.lengths + 7)[:-1] + 8
        self.windows = np.ndarray(len(self.data) - 7, ">u8", self.data, strides=1)

    def places(self) -> Iterator[np.ndarray]:
        """Yield the positions of all text bytes and each text's end marker, in batches of a few thousand."""
        in_text = self.data != ord(_END)
        in_text[self.starts + self.lengths - 1] = True
        for start in range(0, len(in_text), _AT_ONCE):
            yield np.flatnonzero(in_text[start : start + _AT_ONCE]) + start

    def cells(self, at: np.ndarray) -> np.ndarray:
        """Return the cells for the bytes at positions ``at`` and their preceding contexts, one row per predictor."""
        history = self.windows[at - 8].astype(np.uint64)
        xor_space = history ^ _ONES * SPACE
        space_flags = (xor_space - _ONES) & ~xor_space & _ONES << 7
        cells = history & _MASKS
        cells[-1] &= space_flags ^ (space_flags - 1)
        cells *= GOLDEN_GAMMA
        cells += _SALTS
        cells &= _CONTEXT_BITS
        cells |= self.data.take(at).astype(np.uint64)
        return cells


def _run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end offset of the last run."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def _merge_counts(
    parts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Merge partial ``(cells, counts)`` pairs into sorted distinct cells and their total counts."""
    cells, counts = map(np.concatenate, zip(*parts, strict=True))
    order = cells.argsort(kind="stable")
    cells = cells.take(order)
    counts = counts.take(order)
    starts = _run_offsets(cells)[:-1]
    return cells.take(starts), np.add.reduceat(counts, starts)


def _pack_count_blocks(cells: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    offsets = _run_offsets(cells >> _PARCEL_SHIFT)
    block_ids = (cells[offsets[:-1]] >> _PARCEL_SHIFT).view(np.int64)
    return pa.record_batch(
        {
            "parcel": block_ids,
            "cells": to_binary_array(cells, offsets),
            "counts": to_binary_array(counts, offsets),
        }
    )


def _count_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the cells of every text in a partition and yield the partial counts in blocks."""
    parts = []
    for batch in batches:
        for texts in iter_text_chunks(batch["text"]):
            stream = _ByteStream(texts)
            cells = np.concatenate(
                [stream.cells(positions).ravel() for positions in stream.places()]
            )
            cells.sort()
            offsets = _run_offsets(cells)
            parts.append((cells[offsets[:-1]], np.diff(offsets)))
            if sum(len(counts) for _, counts in parts) > _HELD_CELLS:
                parts = [_merge_counts(parts)]
                if len(parts[0][0]) > _HELD_CELLS * 2 // 3:
                    yield _pack_count_blocks(*parts.pop())
    if parts:
        yield _pack_count_blocks(*_merge_counts(parts))
    release_memory()


def _compute_log_odds(cells: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Compute each sorted cell's log odds against each bit given the preceding bits, packed as eight signed bytes.

    The log odds of a bit and its complement sum to exactly zero. A nibble's log odds are never all zero.
    """
    log_odds = np.empty((len(cells), 8), np.int8)
    branch_counts = counts
    for bit in range(7, -1, -1):
        offsets = _run_offsets(cells >> 8 - bit)
        is_one = (cells >> 7 - bit & 1).astype(bool)
        prefix_counts = np.add.reduceat(counts, offsets[:-1]).repeat(np.diff(offsets))
        one_counts = np.where(is_one, branch_counts, prefix_counts - branch_counts)
        quantized = (
            np.rint(
                np.log((one_counts + 0.2) / (prefix_counts - one_counts + 0.2))
                / _LOGIT_STEP
            )
            .clip(-127, 127)
            .astype(np.int8)
        )
        quantized += (quantized == 0) & (bit % 4 == 0)
        log_odds[:, bit], branch_counts = (
            np.where(is_one, -quantized, quantized),
            prefix_counts,
        )
    return log_odds.view(np.uint64).ravel()


def _build_context_rows(cells: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """Build one row per context, with (cell, log odds) ``entries`` and their log-scaled mean count as ``level``."""
    offsets = _run_offsets(cells & _CONTEXT_BITS)
    contexts = (cells[offsets[:-1]] & _CONTEXT_BITS).view(np.int64)
    levels = (
        8 * np.log2(np.add.reduceat(counts, offsets[:-1]) / np.diff(offsets))
    ).astype(np.int32)
    entries = to_binary_array(
        np.column_stack([cells, _compute_log_odds(cells, counts)]).ravel(), 2 * offsets
    )
    return pa.record_batch({"context": contexts, "level": levels, "entries": entries})


def _build_context_table(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one row per context from sorted count blocks. A batch's last block may continue in the next batch."""
    carryover = []
    for batch in batches:
        incoming = get_string_buffers(batch["cells"])[0].view(
            np.uint64
        ), get_string_buffers(batch["counts"])[0].view(np.int64)
        cells, counts = _merge_counts([*carryover, incoming])
        if n_complete := cells.searchsorted(
            cells[-1] >> _PARCEL_SHIFT << _PARCEL_SHIFT
        ):
            yield _build_context_rows(cells[:n_complete], counts[:n_complete])
        carryover = [(cells[n_complete:], counts[n_complete:])]
    if carryover:
        yield _build_context_rows(*carryover[0])
    release_memory()


class _LogOddsTable:
    """A log-odds lookup table built from context ``entries``. Later entries win hash collisions, so are found fastest."""

    def __init__(self, entries: pa.Array):
        # A sentinel cell with zero log odds keeps the arrays non-empty.
        pairs = np.concatenate(
            [np.zeros(2, np.uint64), get_string_buffers(entries)[0].view(np.uint64)]
        ).reshape(-1, 2)
        self.cells, first_indices = np.unique(pairs[:, 0], return_index=True)
        self.odds = pairs[first_indices, 1]
        hash_bits = len(self.cells).bit_length()
        self.shift = 64 - hash_bits
        self.shortcuts = np.zeros((1 << hash_bits, 2), np.uint64)
        self.shortcuts[self._slots(pairs[:, 0])] = pairs

    def _slots(self, cells: np.ndarray) -> np.ndarray:
        return (cells * GOLDEN_GAMMA >> self.shift).view(np.int64)

    def _search(self, cells: np.ndarray) -> np.ndarray:
        """Derive log odds from the stored cell with the longest common bit prefix, which covers all relevant counts."""
        successor = self.cells.searchsorted(cells).clip(max=len(self.cells) - 1)
        nearest = successor - (
            self.cells[successor - 1] ^ cells < self.cells[successor] ^ cells
        )
        signs = _SIGNS.take(
            np.minimum(self.cells[nearest] ^ cells, 256).view(np.int64), axis=0
        )
        return (self.odds[nearest].view(np.int8) * signs.ravel()).view(np.uint64)

    def of(self, cells: np.ndarray) -> np.ndarray:
        """Look up the packed log odds of seen or unseen cells. The result is zero exactly when the context is absent."""
        pairs = self.shortcuts.take(self._slots(cells), axis=0)
        log_odds = pairs[:, 1].copy()
        misses = np.flatnonzero(pairs[:, 0] != cells)
        # Binary search is several times faster when the keys are sorted.
        misses = misses[cells[misses].argsort()]
        log_odds[misses] = self._search(cells[misses])
        return log_odds


def _find_rare_cells(frequent: _LogOddsTable, texts: pa.Array) -> pa.Array:
    """Return each text's distinct cells whose contexts are not in ``frequent``."""
    stream = _ByteStream(texts)
    rare_positions = []
    rare_cells = []
    for positions in stream.places():
        cells = stream.cells(positions).ravel()
        missing = np.flatnonzero(frequent.of(cells) == 0)
        rare_positions.append(positions.take(missing, mode="wrap"))
        rare_cells.append(cells[missing])
    distinct_cells, cell_ids = np.unique(
        np.concatenate(rare_cells).view(np.int64), return_inverse=True
    )
    pairs = np.sort(
        stream.starts.searchsorted(np.concatenate(rare_positions), "right") - 1 << 32
        | cell_ids
    )
    pairs = pairs[_run_offsets(pairs)[:-1]]
    return to_list_array(
        distinct_cells[pairs & 0xFFFFFFFF],
        np.searchsorted(pairs >> 32, np.arange(len(texts) + 1)),
    )


def _lookup_entries(cells: pa.Array, entries: pa.Array) -> pa.Array:
    """Return one entry for each of the ``cells``, seen or unseen, from the ``entries`` of their contexts."""
    cells = cells.to_numpy().view(np.uint64)
    return to_binary_array(
        np.column_stack([cells, _LogOddsTable(entries).of(cells)]).ravel(),
        2 * np.arange(len(cells) + 1),
    )


def _materialize_and_free_shuffle(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and have Spark delete the shuffle files immediately to free disk space."""
    with temporary_settings(
        rows.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return materialize(rows)


def _initial_weights() -> np.ndarray:
    """Return mixer weights by predictor and gate. The gate encodes the nibble and which predictors found their context."""
    has_context = (
        np.arange(2 << len(_FIRST_WEIGHTS)) >> np.arange(len(_FIRST_WEIGHTS))[:, None]
        & 1
    )
    weights = has_context * np.array(_FIRST_WEIGHTS)[:, None]
    return (weights / weights.sum(axis=0).clip(1e-9)).astype(np.float32)


def _predict_step(
    cells: np.ndarray,
    frequent: _LogOddsTable,
    rare: _LogOddsTable,
    match_table: np.ndarray,
) -> np.ndarray:
    """Return the packed log odds of all predictors for one step, then update each lane's ``match_table`` in place."""
    log_odds = frequent.of(cells.ravel())
    missing = np.flatnonzero(log_odds == 0)
    log_odds[missing] = rare.of(cells.take(missing))
    predictions = np.empty((len(cells) + 1, 2, *cells.shape[1:]), np.int32)
    predictions[:-1] = np.moveaxis(
        log_odds.view(np.int32).reshape(*cells.shape, 2), -1, 1
    )
    match_keys = cells[_ORDERS.index(_MEMORY_ORDER)]
    match_keys = (match_keys >> 37 << 5).view(np.int64) ^ _BYTE_HALVES.take(
        match_keys.view(np.int64) & 255, axis=1
    )
    slots = (match_keys >> 4 & _MEMORY_SLOTS - 1) + _MEMORY_SLOTS * np.arange(
        cells.shape[1]
    )[:, None]
    _MEMORY_ODDS.take(
        match_table.take(slots) ^ match_keys, out=predictions[-1], mode="clip"
    )
    match_table.put(slots, match_keys)
    return predictions


def _compute_code_lengths(
    stream: _ByteStream, lanes: np.ndarray, frequent: _LogOddsTable, rare: _LogOddsTable
) -> np.ndarray:
    """Compute the code length in bits of the texts indexed by ``lanes``, which must be sorted longest first.

    All log odds are against the observed bit. The arithmetic for the opposite bit is identical up to
    sign, so this does not leak the target. Axes are predictor, bit, nibble, lane and byte within the step.
    """
    starts = stream.starts[lanes, None]
    lengths = stream.lengths[lanes, None]
    initial_weights = _initial_weights()
    n_predictors, n_gates = initial_weights.shape
    weights = np.tile(initial_weights * _LOGIT_STEP, len(lanes))
    gate_offsets = (np.array([[0], [n_gates // 2]]) + n_gates * np.arange(len(lanes)))[
        ..., None
    ]
    # The APM is piecewise linear for each bit of the byte: an overall slope plus an extra slope near zero.
    slope = np.ones((4, 2, len(lanes), 1), np.float32)
    center_slope = np.zeros((4, 2, len(lanes), 1), np.float32)
    match_table = np.zeros(len(lanes) * _MEMORY_SLOTS, np.uint32)
    nats = np.zeros(len(lanes))

    for step in range(math.ceil(lengths[0, 0] / _STEP_BYTES)):
        positions = np.arange(step * _STEP_BYTES, (step + 1) * _STEP_BYTES)
        n_active = np.count_nonzero(lengths > positions[0])
        in_text = positions < lengths[:n_active]
        cells = stream.cells((starts[:n_active] + positions).ravel()).reshape(
            len(_ORDERS), n_active, -1
        )
        predictions = _predict_step(cells, frequent, rare, match_table)
        gate = gate_offsets[:, :n_active] + sum(
            has_context.view(np.uint8) * (1 << p)
            for p, has_context in enumerate(predictions != 0)
        )
        inputs = np.moveaxis(predictions[..., None].view(np.int8), -1, 1).astype(
            np.float32, order="C"
        )

        logits = np.einsum("pbhls,phls->bhls", inputs, weights.take(gate, axis=1))
        clipped_logits = logits.clip(-1, 1)
        odds_against = np.exp(
            (
                logits * slope[:, :, :n_active]
                + clipped_logits * center_slope[:, :, :n_active]
            ).clip(-_MAX_LOGIT, _MAX_LOGIT)
        )
        inverse_probs = odds_against + 1
        nats[:n_active] += (
            np.log(inverse_probs.prod(axis=0)).sum(axis=0) * in_text
        ).sum(axis=1, dtype=float)

        errors = odds_against / inverse_probs * in_text.astype(np.float32)
        for parameter, term in (slope, logits), (center_slope, clipped_logits):
            parameter[:, :, :n_active, 0] -= _MAP_RATE * np.einsum(
                "bhls,bhls->bhl", errors, term
            )
        for row, gradient in zip(
            weights, np.einsum("pbhls,bhls->phls", inputs, errors), strict=True
        ):
            update = (
                _MIXER_RATE
                * _LOGIT_STEP
                * np.bincount(gate.ravel(), gradient.ravel(), len(row))
            )
            row -= _LOGIT_STEP * update.clip(-0.1, 0.1)
    return nats / math.log(2)


def _score_texts(
    frequent: _LogOddsTable, rare: _LogOddsTable, texts: pa.Array
) -> pa.Array:
    stream = _ByteStream(texts)
    bits = np.zeros(len(texts))
    by_length = np.argsort(-stream.lengths)
    for start in range(0, len(texts), _LANES):
        lanes = by_length[start : start + _LANES]
        bits[lanes] = _compute_code_lengths(stream, lanes, frequent, rare)
    return to_struct_array(bits=bits, n_bytes=stream.lengths)


@dataclass
class ContextModel:
    """A fitted model: broadcast log odds for ``frequent`` contexts, and a DataFrame of ``rare`` contexts, if any."""

    frequent: Broadcast
    rare: DataFrame | None

    def _with_rare_entries(self, rows: DataFrame) -> DataFrame:
        """Add the ``entries`` for each text's rare cells. A digest collision only adds unused entries."""
        if self.rare is None:
            return rows.withColumn("entries", F.array().cast("array<binary>"))
        frequent = self.frequent
        rows = rows.withColumn("digest", F.xxhash64("text"))
        cells = map_texts(
            lambda texts: _find_rare_cells(frequent.value, texts),
            "array<long>",
            4 * CHUNK_BYTES,
        )
        lookup_keys = rows.select("digest", F.explode(cells).alias("cell")).withColumn(
            "context", F.expr("cell & -256")
        )
        entry = F.arrow_udf(_lookup_entries, "binary")("cell", "entries").alias("entry")
        rare_entries = lookup_keys.join(self.rare, "context").select("digest", entry)
        rare_entries = rare_entries.groupBy("digest").agg(
            F.collect_set("entry").alias("entries")
        )
        # Materialize first so that Spark can split skewed join partitions when a text has many duplicates.
        return rows.join(_materialize_and_free_shuffle(rare_entries), "digest", "left")

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the log10 probability of each full text, and its ``bits_per_byte``.

        Scores depend only on the text: identical texts get the same score, ids may be null or duplicated,
        and empty input gives empty output. A null or empty text is scored as just the end marker. If there
        are rare contexts, ``docs`` is shuffled once and read twice, so both reads must return the same texts.
        """
        frequent = self.frequent

        @F.arrow_udf("bits double, n_bytes long")
        def score_batch(texts: pa.Array, entries: pa.Array) -> pa.Array:
            results = []
            for chunk in iter_text_chunks(texts, 32 * CHUNK_BYTES):
                results.append(
                    _score_texts(
                        frequent.value,
                        _LogOddsTable(entries[: len(chunk)].flatten()),
                        chunk,
                    )
                )
                entries = entries[len(chunk) :]
            release_memory()
            return pa.concat_arrays(results)

        rows = self._with_rare_entries(
            docs.select(F.struct("*").withField("text", F.lit(0)).alias("row"), "text")
        )
        row = (
            F.col("row")
            .withField("text", F.col("text"))
            .withField("score", F.col("measured"))
        )
        scored = rows.withColumn(
            "measured", score_batch(sanitize_text(), "entries")
        ).select(row.alias("row"))
        bits = F.col("score.bits")
        n_bytes = F.col("score.n_bytes")
        return scored.select("row.*").withColumns(
            {"score": bits * -math.log10(2), "bits_per_byte": bits / n_bytes}
        )


def fit_context_model(
    docs: DataFrame, max_broadcast_cells: int = 2_000_000
) -> ContextModel:
    """Fit the model by counting the contexts of every byte in ``docs``. With no documents, every byte costs eight bits.

    ``max_broadcast_cells`` affects only the query plan, never the scores. The default uses up to 66 MB per task.
    """
    count_blocks = docs.select(sanitize_text().alias("text")).mapInArrow(
        _count_cells, _PARCEL
    )
    sorted_blocks = count_blocks.repartition("parcel").sortWithinPartitions("parcel")
    context_table = _materialize_and_free_shuffle(
        sorted_blocks.mapInArrow(
            _build_context_table, "context long, level int, entries binary"
        )
    )
    cells_per_level = dict(
        context_table.groupBy("level")
        .agg(F.sum(F.expr("octet_length(entries) div 16")))
        .collect()
    )
    max_rare_level = -1
    while cells_per_level and sum(cells_per_level.values()) > max_broadcast_cells:
        del cells_per_level[max_rare_level := min(cells_per_level)]
    is_rare = F.col("level") <= max_rare_level
    frequent = (
        context_table.filter(~is_rare)
        .select("level", "entries")
        .toArrow()
        .sort_by("level")["entries"]
    )
    rare = context_table.filter(is_rare).drop("level") if max_rare_level >= 0 else None
    return ContextModel(
        docs.sparkSession.sparkContext.broadcast(
            _LogOddsTable(frequent.combine_chunks())
        ),
        rare,
    )
