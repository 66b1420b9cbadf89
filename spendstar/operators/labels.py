"""Entity resolution for category and merchant names. The dimensions still store each spelling separately."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendstar.functions import measures as m
from spendstar.functions.text import without_accents
from spendstar.plans.components import connected_components
from spendstar.plans.joins import join_derived
from spendstar.plans.staging import materialize
from spendstar.schema import CATEGORY, MERCHANT, TOTAL
from spendstar.star import Star

_DIGEST_LENGTH = 64


def normalize_categories(star: Star) -> DataFrame:
    """Group categories that differ only in case, accents, spacing or punctuation.

    Each row includes its group's canonical spelling (the one with the most facts) and purchase total.
    """
    match_key = F.trim(
        F.regexp_replace(F.lower(without_accents("category")), r"[^\p{L}\p{N}]+", " ")
    )
    usage_df = star.group_by(CATEGORY.id).agg(
        m.n_transactions().alias("n_facts"), m.purchases()
    )
    categories_df = star.table(CATEGORY.table).withColumn("match_key", match_key)
    categories_df = materialize(
        categories_df.join(usage_df, CATEGORY.id, "left").fillna({"n_facts": 0})
    )
    groups_df = categories_df.groupBy("match_key").agg(
        F.min(F.struct(-F.col("n_facts"), CATEGORY.id, "category")).alias("main"),
        F.sum("purchases").cast(TOTAL).alias("group_purchases"),
    )
    return join_derived(categories_df, groups_df, ["match_key"]).selectExpr(
        CATEGORY.id,
        "match_key",
        "n_facts",
        "main.category_id AS main_id",
        "main.category AS main_category",
        "group_purchases",
    )


def normalize_merchant_name() -> Column:
    """Uppercase the merchant name and strip accents and any payment processor prefix such as ``PAG*``."""
    return F.upper(without_accents(F.substring_index("merchant", "*", -1)))


def _find_one_edit_edges(names_df: DataFrame) -> DataFrame:
    """Return edges (``a``, ``b``) connecting distinct names (``id``, ``text``) at edit distance 1.

    Each name is exploded into itself and its single-character deletions. Two names differ by an
    insertion if one equals a deletion variant of the other, and by a substitution if deleting the same
    position makes them equal. All such matches are connected, so an edge from each to the first is
    enough and avoids pairwise comparison. At most 26 names share a variant and position.
    """
    variant_sql = "if(place = 0, text, overlay(text PLACING '' FROM place FOR 1))"
    variants_df = names_df.selectExpr(
        "id", "text", "explode(sequence(0, length(text))) AS place"
    ).selectExpr(
        "id",
        "place",
        # Hash long variants to keep the shuffle size linear in the name length.
        f"if(length(text) - sign(place) > {_DIGEST_LENGTH}, sha2({variant_sql}, 256), {variant_sql}) AS variant",
    )
    deletion_match_id = F.min(F.when(F.col("place") == 0, F.col("id"))).over(
        Window.partitionBy("variant")
    )
    substitution_match_id = F.min("id").over(Window.partitionBy("variant", "place"))
    return (
        variants_df.withColumn("shorter", deletion_match_id)
        .withColumn("b", F.coalesce("shorter", substitution_match_id))
        .filter("id != b")
        .selectExpr("id AS a", "b")
    )


def merchant_name_groups(star: Star, min_letters: int = 10) -> DataFrame:
    """Cluster similar merchant names and return each merchant's group id, size and purchase total.

    Names are compared on the letters A-Z only. Those with at least ``min_letters`` letters are linked
    if their edit distance is at most 1. Each group is a connected component, identified by its
    lowest ``merchant_id``.
    """
    spend_df = star.group_by(MERCHANT.id, where=m.is_purchase()).agg(m.purchases())
    dim_df = star.table(MERCHANT.table).withColumn(
        "text", F.regexp_replace(normalize_merchant_name(), "[^A-Z]+", "")
    )
    merchants_df = materialize(
        dim_df.drop("merchant").join(spend_df, MERCHANT.id, "left")
    )
    can_link = F.length("text") >= min_letters

    names_df = materialize(
        merchants_df.filter(can_link)
        .groupBy("text")
        .agg(
            F.min(MERCHANT.id).alias("id"),
            F.count("*").alias("n"),
            F.sum("purchases").alias("purchases"),
        )
    )
    components_df = connected_components(_find_one_edit_edges(names_df)).toDF(
        "id", "component"
    )
    names_df = materialize(
        join_derived(names_df, components_df, ["id"], "left").withColumn(
            "component", F.coalesce("component", "id")
        )
    )
    groups_df = names_df.groupBy("component").agg(
        F.min("id").alias("group_id"),
        F.sum("n").alias("group_size"),
        F.sum("purchases").cast(TOTAL).alias("group_purchases"),
    )
    linked_df = join_derived(
        merchants_df.filter(can_link), names_df.select("text", "component"), ["text"]
    )
    return (
        join_derived(linked_df, groups_df, ["component"])
        .select(MERCHANT.id, "group_id", "group_size", "group_purchases")
        .union(
            merchants_df.filter(~can_link).selectExpr(
                MERCHANT.id, f"{MERCHANT.id} AS group_id", "1L", "purchases"
            )
        )
    )
