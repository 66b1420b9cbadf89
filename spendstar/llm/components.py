"""Connected components of an undirected graph by iterative block-wise contraction.

Each task finds the components of a bounded block of edges and labels each with its lowest-hash node.
A node that appears in several blocks connects their labels, and those label pairs are the edges of
the next iteration. The graph shrinks by a constant factor even if it is one long chain, and by far more
when it consists of duplicate clusters. No component has to fit in a single task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendstar.llm.arrays import mix64
from spendstar.plans.joins import join_lookup
from spendstar.plans.staging import materialize, materialize_with_metrics


def _label_local_components(batches: list[pa.RecordBatch], step: int) -> pa.RecordBatch:
    endpoints = np.concatenate(
        [batch[column].to_numpy() for column in ("a", "b") for batch in batches]
    )
    hashes = mix64(endpoints.view(np.uint64) + np.uint64(step))
    _, first_indices, node_indices = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    parent, (left, right) = np.arange(len(first_indices)), node_indices.reshape(2, -1)
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        unmerged = parent[left] != parent[right]
        left = parent[left[unmerged]]
        right = parent[right[unmerged]]
    return pa.record_batch(
        {"node": endpoints[first_indices], "name": endpoints[first_indices[parent]]}
    )


def _contract_edges(
    step: int, block_edges: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    block = []
    for batch in batches:
        block.append(batch)
        if sum(map(len, block)) >= block_edges:
            yield _label_local_components(block, step)
            block = []
    if block:
        yield _label_local_components(block, step)


def connected_components(edges: DataFrame, block_edges: int = 500_000) -> DataFrame:
    """Label each ``node`` of the undirected edges (``a``, ``b``) with a ``component``, the id of one member node."""
    edges, metrics = materialize_with_metrics(edges.select("a", "b"), ties=F.count("*"))
    step_labels = []
    while metrics["ties"] or not step_labels:
        blocks = edges.coalesce(math.ceil(max(metrics["ties"], 1) / block_edges))
        local_labels = blocks.mapInArrow(
            partial(_contract_edges, len(step_labels), block_edges),
            "node long, name long",
        )
        label_sets = local_labels.groupBy("node").agg(
            F.sort_array(F.collect_set("name")).alias("names")
        )
        label_sets, metrics = materialize_with_metrics(
            label_sets, ties=F.sum(F.size("names") - 1)
        )
        step_labels.append(label_sets.selectExpr("node", "names[0] AS component"))
        edges = label_sets.selectExpr("names[0] AS a", "explode(names) AS b").filter(
            "a != b"
        )
    labels = step_labels.pop()
    for previous_labels in reversed(step_labels):
        joined = join_lookup(
            previous_labels, labels.toDF("component", "later"), ["component"], "left"
        )
        labels = materialize(
            joined.select("node", F.coalesce("later", "component").alias("component"))
        )
    return labels
