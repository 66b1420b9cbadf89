"""Group near-duplicate documents using MinHash LSH with tensored banding.

Exact duplicates are collapsed into one node. Nodes that share an LSH bucket are candidates, and every
edge is verified on the full shingle sets. Two stages avoid comparing all pairs within a bucket:

1. Each node is compared with its neighbours in small buckets, and with a few leaders (top-ranked
   members) of its large buckets. This connects a dense cluster of any size in linear time.
2. A large bucket that still spans several components may contain a missed edge. Its members are
   blocked on their rarest shingles by prefix filtering, which loses no edges (Xiao et al., 2008), and
   only members of different components are compared, in tiles of bounded size. Documents that merely
   share a passage are pruned before any comparison.

Aggregations use map-side combining. Joins on potentially skewed keys are either salted or materialized
on both sides, which lets adaptive query execution split the skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendstar.llm.components import connected_components
from spendstar.llm.shingles import PARITY_WORDS, ShingleMatcher
from spendstar.llm.texts import map_texts, sanitize_text
from spendstar.plans.joins import join_lookup, bloom_filter_by_keys
from spendstar.plans.ordering import top_n_per_group
from spendstar.plans.staging import (
    materialize,
    materialize_with_metrics,
    create_scratch_dir,
    scratch_scope,
)

_SMALL_BUCKET = 4
_LEADERS = 8
_TILE_ROWS = 512


def _text_digest() -> Column:
    return F.unhex(F.substring(F.sha2(F.coalesce("text", F.lit("")), 256), 1, 32))


def _row_key(digest: Column | str) -> Column:
    """Build a row key from the text digest and the nullable ``doc_id``."""
    return F.concat(digest, F.concat_ws("", "doc_id").cast("binary")).alias("key")


def _build_candidate_nodes(sketches: DataFrame) -> DataFrame:
    """Return the distinct texts that may have a match or have exact duplicates, with only their shared half keys.

    A bucket key can only collide if both of its halves are shared, so most texts are never bucketed.
    """
    sketch_aggs = (F.first(name).alias(name) for name in ("n", "halves", "parity"))
    duplicate_aggs = F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
    distinct_texts = (
        sketches.filter("n > 0").groupBy("digest").agg(*duplicate_aggs, *sketch_aggs)
    )
    distinct_texts = materialize(
        distinct_texts.withColumn("node", F.monotonically_increasing_id())
    )
    grouped_by_half = distinct_texts.selectExpr(
        "node", "posexplode(halves) AS (place, half)"
    ).groupBy("half")
    half_counts = grouped_by_half.agg(
        F.min("node").alias("node"),
        F.min("place").alias("place"),
        F.count("*").alias("holders"),
    )
    unshared_masks = (
        half_counts.filter("holders = 1")
        .groupBy("node")
        .agg(F.expr("bit_or(shiftleft(1L, place)) AS unshared"))
    )
    shared_halves = F.expr(
        "filter(halves, (half, place) -> getbit(coalesce(unshared, 0L), place) = 0)"
    )
    nodes = (
        distinct_texts.join(unshared_masks, "node", "left")
        .withColumn("halves", shared_halves)
        .drop("unshared")
    )
    return materialize(nodes.filter("size(halves) > 1 OR copies > 1"))


def _find_lsh_candidates(nodes: DataFrame) -> DataFrame:
    """Return each node's comparison candidates (``partners``) and the leaders of its large buckets (``crowds``)."""
    bucket_members = nodes.selectExpr(
        "node", "copies", "n", "halves", "posexplode(halves) AS (place, half)"
    ).selectExpr(
        "node",
        "copies",
        "n",
        "explode(transform(slice(halves, 1, place), other -> xxhash64(half, other))) AS bucket",
    )
    # The most duplicated text is most likely the original, and the shortest is most likely just the shared passage.
    # Half of the buckets ignore length, so that a few short outliers can't become the leaders of every bucket.
    leader_order = [F.desc("copies"), F.expr("if(bucket % 2 = 0, n, 0)"), F.col("node")]
    top_members = top_n_per_group(
        bucket_members, ["bucket"], leader_order, _SMALL_BUCKET + 1
    )
    top_members = top_members.groupBy("bucket").agg(
        F.sort_array(F.collect_list(F.struct("place", "node")))["node"].alias("front")
    )
    candidates = join_lookup(
        bucket_members.select("bucket", "node"),
        materialize(top_members.filter("size(front) > 1")),
        ["bucket"],
    )
    is_small = f"size(front) <= {_SMALL_BUCKET}"
    candidates = candidates.groupBy("node").agg(
        F.expr(f"flatten(collect_set(front) FILTER (WHERE {is_small})) AS neighbours"),
        # Bucket hash order is random, so a node's most frequent leaders tend to come first.
        F.expr(
            f"sort_array(collect_list((bucket, front[0] AS leader)) FILTER (WHERE NOT {is_small})) AS crowds"
        ),
    )
    leaders_expr = f"slice(array_remove(crowds, node), 1, {_LEADERS})"
    partners_expr = f"array_union(filter(neighbours, other -> other < node), {leaders_expr}) AS partners"
    candidates = candidates.withColumn("crowds", F.array_distinct("crowds.leader"))
    return materialize(candidates.selectExpr("node", partners_expr, "crowds"))


def _as_pair_side(rows: DataFrame, side: str, *columns: str) -> DataFrame:
    """Prepare ``rows`` as one side of a pair: rename ``node`` to ``side`` and suffix ``columns`` with it."""
    return rows.withColumnsRenamed(
        {"node": side} | {column: f"{column}_{side}" for column in columns}
    )


def _passes_prefilter(matcher: ShingleMatcher) -> Column:
    """Check whether set sizes and parity bits allow a match. Prunes most pairs, with no false negatives."""
    hamming_distance = F.expr(
        " + ".join(
            f"bit_count(parity_a[{i}] ^ parity_b[{i}])" for i in range(PARITY_WORDS)
        )
    )
    size_a, size_b = F.col("n_a"), F.col("n_b")
    return matcher.links(
        F.least(size_a, size_b, F.shiftright(size_a + size_b - hamming_distance, 1)),
        size_a,
        size_b,
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, matcher: ShingleMatcher
) -> DataFrame:
    text_pairs = pairs.join(_as_pair_side(texts, "a", "text"), "a").join(
        _as_pair_side(texts, "b", "text"), "b"
    )
    return text_pairs.mapInArrow(matcher.confirm, "a long, b long")


def _fetch_node_texts(
    node_ids: DataFrame, nodes: DataFrame, docs: DataFrame
) -> DataFrame:
    keys = nodes.join(node_ids.distinct(), "node").withColumnRenamed(
        "first_id", "doc_id"
    )
    keys, metrics = materialize_with_metrics(
        keys.select("node", "doc_id", _row_key("digest")), n=F.count("*")
    )
    prefiltered_docs = bloom_filter_by_keys(
        docs.select("doc_id", "text"), keys, ["doc_id"], metrics["n"]
    )
    matched_docs = prefiltered_docs.select(
        _row_key(_text_digest()), sanitize_text().alias("text")
    ).join(keys, "key")
    return materialize(matched_docs.dropDuplicates(["key"]).select("node", "text"))


def _find_cross_component_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return the values of ``key`` that occur in more than one component, with their ``count``."""
    key_stats = rows.groupBy(key).agg(
        F.expr("count(*) AS count"), F.expr("min(component) < max(component) AS spans")
    )
    return key_stats.filter("spans").drop("spans")


def _select_prefix_shingles(members: DataFrame, matcher: ShingleMatcher) -> DataFrame:
    """Prefix filter: keep each shingle that could be the rarest one shared with a match in another component.

    ``rest`` counts that shingle and the member's more frequent ones, an upper bound on the overlap of such a match.
    """
    shingle_sets = materialize(
        members.select(
            "node", "component", map_texts(matcher.lists, "array<long>").alias("set")
        )
    )
    shingles = shingle_sets.selectExpr(
        "node", "component", "bigint(size(set)) AS n", "explode(set) AS shingle"
    )
    shared_shingles = shingles.join(
        materialize(_find_cross_component_keys(shingles, "shingle")), "shingle"
    )
    max_overlap = (
        F.row_number()
        .over(Window.partitionBy("node").orderBy(F.desc("count"), "shingle"))
        .cast("long")
    )
    ranked = shared_shingles.withColumn("rest", max_overlap).drop("count")
    return ranked.filter(matcher.links(F.col("rest"), F.col("n"), F.col("rest")))


def _find_cross_component_pairs(rare: DataFrame, matcher: ShingleMatcher) -> DataFrame:
    """For each prefix shingle, pair the nodes outside its largest component with those in any other component."""
    component_counts = rare.groupBy("shingle", "component").count()
    tile_counts = component_counts.groupBy("shingle").agg(
        F.max_by("component", "count").alias("largest"),
        F.ceil((F.sum("count") - F.max("count")) / _TILE_ROWS).alias("tiles_a"),
        F.ceil(F.sum("count") / _TILE_ROWS).alias("tiles_b"),
    )
    postings = rare.join(materialize(tile_counts.filter("tiles_a > 0")), "shingle")

    def assign_tiles(rows: DataFrame, side: str, other_side: str) -> DataFrame:
        tiled_rows = rows.selectExpr(
            *rare.columns,
            "component = largest AS inside",
            f"pmod(xxhash64(node), tiles_{side}) AS tile_{side}",
            f"explode(sequence(0, tiles_{other_side} - 1)) AS tile_{other_side}",
        )
        return _as_pair_side(
            tiled_rows, side, "component", "inside", "n", "rest", "parity"
        )

    left = assign_tiles(postings.filter("component != largest"), "a", "b")
    right = assign_tiles(postings, "b", "a")
    pairs = left.join(right, ["shingle", "tile_a", "tile_b"]).filter(
        "inside_b OR component_a < component_b"
    )
    can_reach_threshold = matcher.links(
        F.least("rest_a", "rest_b"), F.col("n_a"), F.col("n_b")
    )
    return (
        pairs.filter(can_reach_threshold & _passes_prefilter(matcher))
        .select("a", "b")
        .distinct()
    )


def _find_components(
    nodes: DataFrame, docs: DataFrame, matcher: ShingleMatcher
) -> DataFrame:
    """Return the connected ``component`` of each ``node`` that has at least one edge."""
    candidates = _find_lsh_candidates(nodes)
    signatures = nodes.select("node", "n", "parity")
    pairs = _as_pair_side(
        candidates.join(signatures, "node"), "a", "n", "parity"
    ).withColumn("b", F.explode("partners"))
    pairs = pairs.join(_as_pair_side(signatures, "b", "n", "parity"), "b")
    pairs = materialize(pairs.filter(_passes_prefilter(matcher)).select("a", "b"))
    large_bucket_nodes = candidates.filter("size(crowds) > 0").select("node", "crowds")
    texts = _fetch_node_texts(
        pairs.selectExpr("explode(array(a, b)) AS node").union(
            large_bucket_nodes.select("node")
        ),
        nodes,
        docs,
    )
    components = connected_components(_verify_pairs(pairs, texts, matcher))

    large_bucket_nodes = materialize(
        large_bucket_nodes.join(components, "node", "left").withColumn(
            "component", F.coalesce("component", "node")
        )
    )
    node_leaders = large_bucket_nodes.selectExpr(
        "node", "component", "explode(crowds) AS crowd"
    )
    unresolved_leaders, metrics = materialize_with_metrics(
        _find_cross_component_keys(node_leaders, "crowd"), n=F.count("*")
    )
    if not metrics["n"]:
        return components
    members = (
        node_leaders.join(unresolved_leaders, "crowd", "left_semi")
        .select("node", "component")
        .distinct()
        .join(texts, "node")
    )
    prefix_shingles = materialize(
        _select_prefix_shingles(members, matcher).join(signatures.drop("n"), "node")
    )
    pairs, metrics = materialize_with_metrics(
        _find_cross_component_pairs(prefix_shingles, matcher), n=F.count("*")
    )
    return (
        connected_components(_verify_pairs(pairs, texts, matcher).union(components))
        if metrics["n"]
        else components
    )


def _assign_duplicate_groups(docs: DataFrame, matcher: ShingleMatcher) -> DataFrame:
    """Return each row's ``doc_id``, ``digest``, ``n``, ``component_id``, and its component's ``first_digest``."""
    output_dir = f"{create_scratch_dir(docs.sparkSession)}/groups"
    with scratch_scope():
        sketch = map_texts(
            matcher.sketch, "n long, halves array<long>, parity array<long>"
        ).alias("sketch")
        sketches = docs.select("doc_id", _text_digest().alias("digest"), sketch).select(
            "doc_id", "digest", "sketch.*"
        )
        sketches = materialize(sketches)
        nodes = _build_candidate_nodes(sketches)
        labelled_nodes = nodes.join(
            _find_components(nodes, docs, matcher), "node", "left"
        )
        labelled_nodes = materialize(
            labelled_nodes.selectExpr(
                "digest", "first_id", "coalesce(component, node) AS component"
            )
        )
        canonical_doc = F.expr(
            "min(struct(isnull(first_id), first_id, digest)) AS first"
        )
        canonical_lookup = labelled_nodes.join(
            materialize(labelled_nodes.groupBy("component").agg(canonical_doc)),
            "component",
        )
        assignments = join_lookup(
            sketches,
            materialize(canonical_lookup.select("digest", "first")),
            ["digest"],
            "left",
        ).selectExpr(
            "doc_id",
            "digest",
            "n",
            "coalesce(first.first_id, doc_id) AS component_id",
            "coalesce(first.digest, digest) AS first_digest",
        )
        return materialize(assignments, keep_in=output_dir)


def near_duplicates(
    docs: DataFrame, similarity: float = 0.8, width: int = 5, miss_rate: float = 1e-6
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Each text is split on ASCII whitespace, lowercased (A-Z only) and converted to a set of shingles of
    ``width`` words. Two texts match if their Jaccard similarity is at least ``similarity``.
    ``component_id`` is the smallest id in the connected component, and ``kept`` marks the document with
    that id. There are no false positives. A pair exactly at the threshold is missed with probability
    ``miss_rate``, and more similar pairs far less often.

    A null text or one without words matches nothing. Long texts are not truncated. Duplicate input rows
    each produce an output row. Rows with a null id are matched as usual but never supply the
    ``component_id``, which is null if no member has an id. Other columns are ignored, and empty input
    gives empty output.
    """
    groups = _assign_duplicate_groups(
        docs, ShingleMatcher(similarity, width, miss_rate)
    )
    return groups.selectExpr(
        "doc_id", "n AS n_shingles", "component_id", "doc_id <=> component_id AS kept"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: float = 0.8, width: int = 5, miss_rate: float = 1e-6
) -> DataFrame:
    """Deduplicate ``docs``, keeping one unchanged row per ``near_duplicates`` group: the one with the smallest id."""
    groups = _assign_duplicate_groups(
        docs, ShingleMatcher(similarity, width, miss_rate)
    )
    canonical_keys = groups.filter(
        "doc_id <=> component_id AND digest = first_digest"
    ).select(_row_key("digest"))
    distinct_docs = docs.select(
        _row_key(_text_digest()), F.struct("*").alias("row")
    ).dropDuplicates(["key"])
    return distinct_docs.join(canonical_keys.distinct(), "key", "left_semi").select(
        "row.*"
    )
