"""Exact top-k maximum inner product search using norm-bucketed retrieval.

Based on Teflioudi, Gemulla and Mykytiuk, "LEMP: Fast retrieval of large entries in a matrix product"
(SIGMOD 2015). Vectors are scanned in descending norm order, in buckets of similar norm. A query's
current k-th best score determines the minimum cosine required in each bucket. Above 1 the bucket is
skipped, a high threshold allows pruning on a few coordinates, and a low one only allows pruning by
norm. The remaining candidates are verified with their exact inner product.

On the cluster, vectors are split into bounded-size partitions (the ``shelf`` column) and queries into
blocks. Every block first searches the partition with the largest norms. Each query then searches only
the partitions that could still improve its results.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendstar.llm.arrays import to_list_array, to_struct_array, lengths_to_offsets
from spendstar.plans.ordering import top_n_per_group
from spendstar.plans.staging import materialize, materialize_with_metrics

# Minimum ratio of the smallest to the largest norm within a bucket.
_LENGTH_RATIO = 0.9
_BUCKET_ROWS = 1024
_QUERY_BATCH_SIZE = 512
_FOCUS_COORDINATES = 4
_COORDINATE_PRUNING_MIN_COSINE = 0.8
# Pruning bounds are relaxed by this tolerance to allow for floating-point error.
_EPSILON = 1e-6
_HIGHEST = np.iinfo(np.int64).max
_NOTHING = np.iinfo(np.int64).min
_SEARCH_RESULT_SCHEMA = "id long, vector array<long>, length double, best array<struct<vec_id: long, score: long>>"


def quantize(vector: Column | str, scale: int) -> Column:
    """Quantize each component ``x`` to ``floor(scale * x)``. Null and non-finite components become null."""
    return F.transform(
        vector, lambda x: F.when(F.abs(x) < math.inf, F.floor(x.cast("double") * scale))
    )


class _VectorBlock:
    """A matrix of integer vectors, zero-padded to ``width``, with their norms and unit vectors."""

    def __init__(self, table: pa.Table, width: int):
        self.ids = table["id"].to_numpy()
        self.lengths = table["length"].to_numpy()
        self.values = np.zeros((len(table), width), np.int64)
        value_mask = (
            np.arange(width) < pc.list_value_length(table["vector"]).to_numpy()[:, None]
        )
        self.values[value_mask] = pc.list_flatten(table["vector"]).to_numpy()
        self.directions = self.values / np.maximum(self.lengths, 1)[:, None]


class _TopKSearch:
    """Track the top ``k`` matches for a batch of queries across the buckets searched so far."""

    def __init__(self, table: pa.Table, width: int, k: int):
        self.queries = _VectorBlock(table, width)
        self.k = k
        self.floors = table["floor"].fill_null(_NOTHING).to_numpy()
        self.scores = np.full((len(table), k), _NOTHING)
        self.ids = np.full((len(table), k), _HIGHEST)
        self.focus = np.argsort(-np.abs(self.queries.directions), axis=1)[
            :, :_FOCUS_COORDINATES
        ]

    def visit(self, bucket: _VectorBlock) -> None:
        """Search ``bucket`` and update each query's top ``k`` matches."""
        thresholds = np.maximum(self.floors, self.scores[:, -1])
        # A vector can reach a query's threshold only if its projection (norm * cosine) is at least this value.
        min_projections = np.where(
            thresholds > -_HIGHEST,
            thresholds / np.maximum(self.queries.lengths, 1),
            -np.inf,
        )
        min_projections -= _EPSILON * bucket.lengths[0]
        min_cosines = min_projections / max(bucket.lengths[0], 1)
        norm_pruning_rows = np.flatnonzero(min_cosines < _COORDINATE_PRUNING_MIN_COSINE)
        coord_pruning_rows = np.flatnonzero(
            (min_cosines >= _COORDINATE_PRUNING_MIN_COSINE) & (min_cosines <= 1)
        )
        self._verify(
            bucket,
            norm_pruning_rows,
            bucket.lengths >= min_projections[norm_pruning_rows, None],
        )
        max_projections = (
            self._cosine_bounds(bucket, coord_pruning_rows) * bucket.lengths
        )
        self._verify(
            bucket,
            coord_pruning_rows,
            max_projections >= min_projections[coord_pruning_rows, None],
        )

    def _cosine_bounds(self, bucket: _VectorBlock, rows: np.ndarray) -> np.ndarray:
        """Return cosine upper bounds: exact on each query's largest coordinates, Cauchy-Schwarz on the rest."""
        query_coords = np.take_along_axis(
            self.queries.directions[rows], self.focus[rows], axis=1
        )
        item_coords = bucket.directions.T[self.focus[rows]]
        query_residual = 1 - np.square(query_coords).sum(axis=1, keepdims=True)
        item_residual = 1 - np.square(item_coords).sum(axis=1)
        return np.einsum("qf,qfv->qv", query_coords, item_coords) + np.sqrt(
            query_residual.clip(0) * item_residual.clip(0)
        )

    def _verify(
        self, bucket: _VectorBlock, rows: np.ndarray, candidate_mask: np.ndarray
    ) -> None:
        columns = np.flatnonzero(candidate_mask.any(axis=0))
        has_candidates = candidate_mask.any(axis=1)
        if not len(columns):
            return
        rows = rows[has_candidates]
        ids = bucket.ids[columns]
        query_matrix = self.queries.values[rows]
        item_matrix = bucket.values[columns].T
        if self.queries.lengths[rows].max() * bucket.lengths[0] < 2**52:
            scores = (query_matrix.astype(float) @ item_matrix.astype(float)).astype(
                np.int64
            )
        else:
            scores = (
                (query_matrix.astype(object) @ item_matrix.astype(object))
                .clip(-_HIGHEST, _HIGHEST)
                .astype(np.int64)
            )
        scores[self.queries.ids[rows, None] == ids] = _NOTHING
        thresholds = np.maximum(self.floors[rows], self.scores[rows, -1])
        if len(ids) > self.k and thresholds.min() == _NOTHING:
            thresholds = np.maximum(
                thresholds, np.partition(scores, -self.k, axis=1)[:, -self.k]
            )
        row_idx, col_idx = np.nonzero(scores >= thresholds.clip(-_HIGHEST)[:, None])
        query_idx = np.concatenate([np.repeat(rows, self.k), rows[row_idx]])
        scores = np.concatenate([self.scores[rows].ravel(), scores[row_idx, col_idx]])
        ids = np.concatenate([self.ids[rows].ravel(), ids[col_idx]])
        order = np.lexsort((ids, ~scores, query_idx))
        top_idx = order[
            np.searchsorted(query_idx[order], rows)[:, None] + np.arange(self.k)
        ]
        self.scores[rows], self.ids[rows] = scores[top_idx], ids[top_idx]

    def best(self) -> pa.Array:
        """Return each query's matches in descending score order."""
        is_match = self.scores != _NOTHING
        return to_list_array(
            to_struct_array(vec_id=self.ids[is_match], score=self.scores[is_match]),
            lengths_to_offsets(is_match.sum(axis=1)),
        )


def _iter_norm_buckets(partition: pa.Table, width: int) -> Iterator[_VectorBlock]:
    partition = partition.sort_by([("length", "descending"), ("id", "ascending")])
    neg_norms = -partition["length"].to_numpy()
    start = 0
    while start < len(partition):
        end = min(
            start + _BUCKET_ROWS,
            np.searchsorted(neg_norms, neg_norms[start] * _LENGTH_RATIO, "right"),
        )
        yield _VectorBlock(partition[start:end], width)
        start = end


def _search_partitions(
    queries: DataFrame, items: DataFrame, n_blocks: int, k: int
) -> DataFrame:
    """Cogroup each query block with the item partitions named in its ``shelf`` column and search each pair."""

    def search_partition(query_block: pa.Table, partition: pa.Table) -> pa.Table:
        width = max(
            pc.max(pc.list_value_length(table["vector"])).as_py() or 1
            for table in (query_block, partition)
        )
        starts = range(0, max(len(query_block), 1), _QUERY_BATCH_SIZE)
        searches = [
            _TopKSearch(query_block[start : start + _QUERY_BATCH_SIZE], width, k)
            for start in starts
        ]
        for bucket in _iter_norm_buckets(partition, width):
            for search in searches:
                search.visit(bucket)
        top_matches = pa.concat_arrays([search.best() for search in searches])
        return query_block.select(["id", "vector", "length"]).append_column(
            "best", top_matches
        )

    queries = queries.withColumn("block", F.pmod(F.hash("id"), F.lit(n_blocks)))
    items = items.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
    )
    return (
        queries.groupBy("block", "shelf")
        .cogroup(items.groupBy("block", "shelf"))
        .applyInArrow(search_partition, _SEARCH_RESULT_SCHEMA)
    )


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    typed_df = vectors.select(
        F.col("vec_id").cast("long").alias("id"), F.col("vector").cast("array<long>")
    )
    valid_df = typed_df.filter(
        F.col("id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )
    norm = F.sqrt(
        F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )
    return (
        valid_df.groupBy("id")
        .agg(F.max("vector").alias("vector"))
        .withColumn("length", norm)
    )


def _norm_band(norm: Column) -> Column:
    """Map a norm to a zero-based logarithmic band. Integer vectors span fewer than 600 bands."""
    return F.floor(F.log(F.greatest(norm, F.lit(1.0))) / -math.log(_LENGTH_RATIO)).cast(
        "int"
    )


def top_k(
    queries: DataFrame, vectors: DataFrame, k: int, block_rows: int = 16_384
) -> DataFrame:
    """Return each query's ``k`` largest inner products as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an integer ``vector``; see ``quantize``. Neither is broadcast, and a
    task holds about ``block_rows`` rows of each. A query never matches its own id, and ties go to the smaller
    id. If there are fewer than ``k`` candidates, all are returned, so empty input produces no rows.

    Rows with a null id, vector or component are dropped, and duplicate ids are deduplicated by keeping the
    lexicographically greatest vector. Vectors with fewer dimensions are zero-padded, and scores are
    clamped to the range of a long.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    items = materialize(_prepare_vectors(vectors))
    queries, metrics = materialize_with_metrics(
        _prepare_vectors(queries), n=F.count("*")
    )
    n_blocks = math.ceil(max(metrics["n"], 1) / block_rows)

    band = _norm_band(F.col("length"))
    band_counts = dict(items.groupBy(band).count().collect())
    n_bands = max(band_counts, default=0) + 1
    count_at_or_above = F.lit(
        [
            sum(n for band_id, n in band_counts.items() if band_id >= min_band)
            for min_band in range(n_bands + 1)
        ]
    )
    # Position vectors within a band by hash, so that equal norms spread across partitions instead of causing skew.
    position = count_at_or_above[band + 1] + F.pmod(
        F.xxhash64("id"), count_at_or_above[band] - count_at_or_above[band + 1]
    )
    items = items.withColumn("shelf", F.floor(position / block_rows))

    initial_queries = queries.withColumns(
        {"shelf": F.lit(0).cast("long"), "floor": F.lit(None).cast("long")}
    )
    kth_score = F.get("best.score", k - 1)
    min_norm = F.try_divide(kth_score, "length") * (1 - _EPSILON)
    last_partition = F.floor(
        (count_at_or_above[F.least(_norm_band(min_norm), F.lit(n_bands))] - 1)
        / block_rows
    )
    first_pass = _search_partitions(
        initial_queries, items.filter("shelf = 0"), n_blocks, k
    ).withColumns({"floor": kth_score, "last": last_partition})
    first_pass, metrics = materialize_with_metrics(first_pass, last=F.max("last"))
    matches = first_pass.select("id", F.inline("best"))
    if (metrics["last"] or 0) > 0:
        pending_queries = (
            first_pass.filter("last > 0")
            .withColumn("shelf", F.explode(F.sequence(F.lit(1), "last")))
            .drop("best")
        )
        second_pass = _search_partitions(
            pending_queries,
            items.filter(F.col("shelf").between(1, metrics["last"])),
            n_blocks,
            k,
        )
        matches = matches.union(second_pass.select("id", F.inline("best")))
    ranked = top_n_per_group(matches, ["id"], [F.desc("score"), "vec_id"], k)
    return ranked.selectExpr("id AS query_id", "place AS rank", "vec_id", "score")
