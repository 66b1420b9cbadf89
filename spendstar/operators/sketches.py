"""Approximate aggregations using fixed-size sketches, computed in one pass without shuffling the facts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendstar.functions.measures import is_purchase
from spendstar.star import Star

# 2^14 registers: a standard error of 0.8% in about 8 kB.
_HLL_BITS = 14
_TRACKED_MERCHANTS = 10_000
_MERGE_GROUPS = 256
_MAX_SUMMARIES = 20_000
TICKET_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def build_distinct_sketches(star: Star) -> DataFrame:
    """Compute the fact count and HyperLogLog sketches of cards and merchants per category and month."""
    return (
        star.describe(star.facts, "category", "year_month")
        .groupBy("category", "year_month")
        .agg(
            F.count("*").alias("n_transactions"),
            F.hll_sketch_agg("card_id", _HLL_BITS).alias("cards"),
            F.hll_sketch_agg("merchant_id", _HLL_BITS).alias("merchants"),
        )
    )


def estimate_distinct(sketches: DataFrame, period: Column) -> DataFrame:
    """Estimate distinct cards and merchants per category and ``period``, any expression over ``year_month``.

    Exact distinct counts are not additive across months, but sketches can be merged without rescanning the facts.
    """
    return sketches.groupBy("category", period.alias("period")).agg(
        F.sum("n_transactions").alias("n_transactions"),
        F.hll_sketch_estimate(F.hll_union_agg("cards")).alias("approx_cards"),
        F.hll_sketch_estimate(F.hll_union_agg("merchants")).alias("approx_merchants"),
    )


def approx_ticket_quantiles(
    star: Star,
    quantiles: Mapping[str, float] = TICKET_QUANTILES,
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate purchase amount quantiles per category.

    Each result is an actual amount within ``rank_error`` of the target rank. The final task for a
    category merges one summary per scan task, so very large inputs are coalesced to cap that number.
    """
    estimate = F.percentile_approx(
        "amount_brl", list(quantiles.values()), round(1 / rank_error)
    )
    return (
        star.describe(star.facts.filter(is_purchase()), "category")
        .coalesce(_MAX_SUMMARIES)
        .groupBy("category")
        .agg(F.count("*").alias("n_purchases"), estimate.alias("values"))
        .select(
            "category",
            "n_purchases",
            *(F.col("values")[i].alias(name) for i, name in enumerate(quantiles)),
        )
    )


def approx_frequent_merchants(facts: DataFrame, min_share: float = 0.004) -> DataFrame:
    """Return merchants whose estimated share of all purchases is at least ``min_share``.

    The estimation error is below 0.04% of the total purchase count. Sketches are merged in two
    stages so that no single task receives one from every input partition.
    """
    merge_sql = f"approx_top_k_combine(sketch, {_TRACKED_MERCHANTS})"
    return (
        facts.filter(is_purchase())
        .groupBy(F.spark_partition_id() % _MERGE_GROUPS)
        .agg(
            F.count("*").alias("n"),
            F.expr(
                f"approx_top_k_accumulate(merchant_id, {_TRACKED_MERCHANTS}) AS sketch"
            ),
        )
        # Without a grouping key, the merge fails on any partition that has no sketch.
        .groupBy(F.lit("all"))
        .agg(
            F.sum("n").alias("n_total"),
            F.expr(
                f"approx_top_k_estimate({merge_sql}, {_TRACKED_MERCHANTS}) AS leaders"
            ),
        )
        .selectExpr("inline(leaders) AS (merchant_id, approx_purchases)", "n_total")
        .filter(F.col("approx_purchases") >= F.col("n_total") * min_share)
    )
