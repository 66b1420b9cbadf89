"""K-means segmentation of cards by the distribution of their purchases across categories."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spendstar.functions.measures import is_purchase
from spendstar.plans.combine import union_by_name, run_concurrently
from spendstar.plans.joins import join_lookup
from spendstar.plans.ordering import add_global_row_number
from spendstar.plans.staging import materialize, materialize_with_metrics

_PROFILES_PER_PARTITION = 200_000
_MIN_PARTITIONS = 4
_MAX_ITERATIONS = 100
_SEEDS = range(1, 5)

Centroid = list[float]


@dataclass(frozen=True)
class Segmentation:
    """``cards`` has each card's segment and distance; ``segments`` has each segment's size and mean profile."""

    cards: DataFrame
    segments: DataFrame


def _build_profiles(counts: DataFrame, feature_index: DataFrame) -> DataFrame:
    """Return each card's ``n_purchases`` and sparse ``profile`` of (``axis``, ``share``) entries."""
    by_card = join_lookup(counts, feature_index, ["category_id"]).groupBy("card_id")
    cards = by_card.agg(
        F.sum("n").alias("n_purchases"),
        F.expr("sort_array(collect_list((axis, n))) AS counts"),
    )
    profile_sql = "transform(counts, c -> (int(c.axis) AS axis, c.n / n_purchases AS share)) AS profile"
    return cards.selectExpr("card_id", "n_purchases", profile_sql)


def _run_k_means(
    profiles: DataFrame, n_profiles: int, n_features: int, k: int
) -> list[Centroid]:
    """Run k-means concurrently with several seeds and return the lowest-cost centroids.

    A single run may converge to a poor local optimum. Initialization samples each partition, so the
    partitioning and sort order depend only on the data, making the result reproducible on any cluster.
    """
    # A JSON round trip is the only way to build a sparse vector without leaving the JVM.
    vector_sql = f"struct((0 AS type, {n_features} AS size, profile.axis AS indices, profile.share AS values) AS features)"
    features = F.from_json(
        F.to_json(F.expr(vector_sql)), StructType().add("features", VectorUDT())
    )["features"]
    n_partitions = max(_MIN_PARTITIONS, n_profiles // _PROFILES_PER_PARTITION)
    sorted_profiles = profiles.repartition(
        n_partitions, "profile"
    ).sortWithinPartitions("profile")
    training_df = sorted_profiles.select(
        features.alias("features"), "n_cards"
    ).persist()

    def fit_with_seed(seed: int) -> tuple[float, int, list[Centroid]]:
        model = KMeans(
            k=k, seed=seed, weightCol="n_cards", maxIter=_MAX_ITERATIONS, tol=1e-3
        ).fit(training_df)
        return (
            float(f"{model.summary.trainingCost:.9g}"),
            seed,
            [c.tolist() for c in model.clusterCenters()],
        )

    try:
        return min(
            run_concurrently(
                training_df.sparkSession,
                (partial(fit_with_seed, seed) for seed in _SEEDS),
            )
        )[-1]
    finally:
        training_df.unpersist()


def _centroid_distances(centroids: Sequence[Centroid]) -> Column:
    """Compute the Euclidean distance from ``profile`` to each centroid, visiting only its non-zero entries."""

    def distance(centroid: Column) -> Column:
        def accumulate(acc: Column, entry: Column) -> Column:
            return acc + entry["share"] * (
                entry["share"] - 2 * centroid["at"][entry["axis"]]
            )

        return F.sqrt(
            F.greatest(
                F.aggregate("profile", centroid["squared"], accumulate), F.lit(0.0)
            )
        )

    centroids_json = json.dumps(
        [
            {"at": centroid, "squared": sum(x * x for x in centroid)}
            for centroid in centroids
        ]
    )
    return F.transform(
        F.from_json(
            F.lit(centroids_json), "array<struct<at: array<double>, squared: double>>"
        ),
        distance,
    )


def _nearest_centroid(centroids: Sequence[Centroid]) -> Column:
    distances = _centroid_distances(centroids)
    return F.array_position(distances, F.array_min(distances)).cast("int")


def _compute_segment_means(
    profiles: DataFrame, centroids: Sequence[Centroid]
) -> DataFrame:
    """Return the ``mean`` share per non-empty ``segment`` and ``axis``, with the segment's ``n_cards``."""
    assigned = profiles.withColumn("segment", _nearest_centroid(centroids))
    # Sum as decimals so that the result does not depend on summation order.
    total = F.expr("double(sum(CAST(share * n_cards AS decimal(28, 16)))) AS total")
    totals = (
        assigned.selectExpr("segment", "n_cards", "inline(profile)")
        .groupBy("segment", "axis")
        .agg(total)
    )
    sizes = assigned.groupBy("segment").agg(F.sum("n_cards").alias("n_cards"))
    return totals.join(sizes, "segment").selectExpr(
        "segment", "axis", "n_cards", "total / n_cards AS mean"
    )


def _means_to_centroids(means: DataFrame, n_features: int) -> dict[int, Centroid]:
    centroids = {}
    for row in means.collect():
        centroids.setdefault(row.segment, [0.0] * n_features)[row.axis] = row.mean
    return dict(sorted(centroids.items()))


def _fit_centroids(
    profiles: DataFrame, n_profiles: int, n_features: int, k: int
) -> list[Centroid]:
    """Fit centroids that give ``k`` non-empty clusters, or one per profile if there are fewer profiles.

    If k-means leaves a cluster empty, reseed it with the farthest profile and iterate to convergence.
    """
    centroids = _run_k_means(profiles, n_profiles, n_features, k)
    converged = True
    for _ in range(_MAX_ITERATIONS):
        means = list(
            _means_to_centroids(
                _compute_segment_means(profiles, centroids), n_features
            ).values()
        )
        if len(means) < min(k, n_profiles):
            farthest = dict(
                profiles.orderBy(
                    F.array_min(_centroid_distances(means)).desc(), "profile"
                )
                .first()
                .profile
            )
            means = [*means, [farthest.get(axis, 0.0) for axis in range(n_features)]]
            converged = False
        if converged or means == centroids:
            break
        centroids = means
    return centroids


def segment_cards(
    facts: DataFrame, k: int = 6, min_purchases: int = 20, keep_in: str | None = None
) -> Segmentation:
    """Cluster cards into ``k`` segments by profile: each category's share of the card's purchase count.

    ``distance`` is the Euclidean distance from a card's profile to its segment mean. Cards with fewer than
    ``min_purchases`` have too little data and get a null segment and distance. Identical profiles are fitted
    as one weighted point. Segments are written to the new directory ``keep_in``, or to a scratch directory.
    """
    counts = materialize(
        facts.filter(is_purchase())
        .groupBy("card_id", "category_id")
        .agg(F.count("*").alias("n"))
    )
    feature_index = materialize(
        add_global_row_number(
            counts.select("category_id").distinct(), ["category_id"], "axis", start=0
        )
    )
    cards = materialize(_build_profiles(counts, feature_index))
    is_eligible = f"n_purchases >= {min_purchases}"
    n_features = feature_index.count()
    profiles = (
        cards.filter(is_eligible).groupBy("profile").agg(F.count("*").alias("n_cards"))
    )
    profiles, metrics = materialize_with_metrics(profiles, n=F.count("*"))
    centroids = (
        _fit_centroids(profiles, metrics["n"], n_features, k) if metrics["n"] else []
    )

    means = materialize(_compute_segment_means(profiles, centroids))
    mean_profile = F.expr(
        "map_from_entries(sort_array(collect_list((category_id, mean)))) AS mean_profile"
    )
    segments = materialize(
        means.join(feature_index, "axis")
        .groupBy("segment", "n_cards")
        .agg(mean_profile),
        keep_in,
    )
    centroids_by_segment = dict(enumerate(centroids, start=1)) | _means_to_centroids(
        means, n_features
    )
    distance = F.element_at(
        _centroid_distances(list(centroids_by_segment.values())), F.col("segment")
    )
    assigned = (
        cards.filter(is_eligible)
        .withColumn("segment", _nearest_centroid(centroids))
        .withColumn("distance", distance)
    )
    return Segmentation(
        union_by_name([assigned, cards.filter(f"NOT {is_eligible}")]).drop("profile"),
        segments,
    )
