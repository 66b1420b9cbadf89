"""Connected components by randomized contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). Each iteration
merges every node into the neighbor with the lowest hash. The graph shrinks by a constant factor
regardless of topology, so even a long chain converges in O(log n) iterations, and no component
has to fit in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendstar.plans.joins import join_derived, join_lookups
from spendstar.plans.staging import materialize, materialize_with_metrics


def _min_hash_neighbors(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each node to the node with the lowest hash in this iteration, among itself and its neighbors."""
    min_endpoint_sql = f"least(struct(xxhash64(a, {iteration}) AS h, a AS id), struct(xxhash64(b, {iteration}) AS h, b AS id))"
    endpoints = edges.selectExpr(
        "explode(array(a, b)) AS node", f"{min_endpoint_sql} AS candidate"
    )
    return endpoints.groupBy("node").agg(F.min("candidate")["id"].alias("leader"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges (``a``, ``b``) with a representative node as its ``component``."""
    edges, metrics = materialize_with_metrics(edges.select("a", "b"), n=F.count("*"))
    labels = edges.limit(0).toDF("node", "component")
    leaders_by_iteration = []
    while metrics["n"]:
        leaders = materialize(_min_hash_neighbors(edges, len(leaders_by_iteration)))
        leaders_by_iteration.append(leaders)
        joined = join_lookups(
            edges,
            [
                (leaders.toDF(endpoint, f"{endpoint}_leader"), [endpoint])
                for endpoint in ("a", "b")
            ],
        )
        contracted = joined.selectExpr(
            "least(a_leader, b_leader) AS a", "greatest(a_leader, b_leader) AS b"
        )
        edges, metrics = materialize_with_metrics(
            contracted.filter("a != b").distinct(), n=F.count("*")
        )
    for leaders in reversed(leaders_by_iteration):
        propagated = join_derived(
            leaders, labels.toDF("leader", "component"), ["leader"], "left"
        )
        labels = propagated.select(
            "node", F.coalesce("component", "leader").alias("component")
        )
    return labels
