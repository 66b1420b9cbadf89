"""Test near-duplicate grouping against brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from spendstar.llm import near_duplicates as module
from spendstar.llm import queries
from spendstar.llm.components import connected_components
from spendstar.llm.near_duplicates import drop_near_duplicates, near_duplicates
from spendstar.llm.shingles import ShingleMatcher
from tests.helpers import to_tuples
from tests.llm.helpers import (
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    run_sql,
    table,
    generate_words,
)


def get_shingles(text):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))
    }


def min_reachable_nodes(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_deduplicate(texts, threshold_pct):
    shingle_sets = [get_shingles(text) for text in texts]
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 100 * len(a & b) >= threshold_pct * len(a | b)
    ]
    canonical_ids = min_reachable_nodes(range(len(shingle_sets)), edges)
    return [
        (i, len(shingles), canonical_ids[i], canonical_ids[i] == i)
        for i, shingles in enumerate(shingle_sets)
    ]


def generate_near_duplicate_texts():
    """Generate near-threshold variants, texts sharing a passage, overlapping sliding windows, and edge cases."""
    rng = random.Random(5)
    base = generate_words(90, 1)
    passage = generate_words(60, 2)
    chain_words = generate_words(400, 3)
    variants = [base.copy() for _ in range(250)]
    for variant in variants:
        for position in rng.sample(range(90), rng.choice([2, 2, 3])):
            variant[position] = rng.choice(["x", "y"])
    shared_passage_docs = [
        generate_words(rng.randrange(1, 40), 100 + i) + passage for i in range(120)
    ]
    sliding_windows = [chain_words[start : start + 100] for start in range(0, 300, 6)]
    # A Jaccard similarity of 17/20 is exactly at the threshold, and 16/19 is just below it.
    boundary_cases = [
        generate_words(24, 4),
        generate_words(24, 4)[:21],
        generate_words(23, 5),
        generate_words(23, 5)[:20],
    ]
    short_texts = [
        "a b",
        "A \tb",
        "b a",
        "a b c d e",
        "a a a a a a a",
        "a a a a a",
        "a a a a",
        "É",
        "é",
        "",
        "",
        " ",
        None,
    ]
    return [
        *map(
            " ".join, variants + shared_passage_docs + sliding_windows + boundary_cases
        ),
        *[" ".join(variants[0])] * 150,
        *short_texts,
    ]


def test_matches_brute_force_with_oversized_buckets(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(module, "_SMALL_BUCKET", 2)
    monkeypatch.setattr(module, "_LEADERS", 1)
    monkeypatch.setattr(module, "_TILE_ROWS", 16)
    texts = generate_near_duplicate_texts()
    assert sorted(
        to_tuples(near_duplicates(make_documents(spark, texts), 0.85))
    ) == brute_force_deduplicate(texts, 85)


def test_half_band_pairs_yield_many_lsh_tables_from_few_minhashes():
    matcher = ShingleMatcher(0.8)
    assert (
        matcher.halves * matcher.minhashes < matcher.halves * (matcher.halves - 1) / 6
    )
    texts = [
        " ".join(generate_words(104, seed)[:length])
        for seed in range(2000)
        for length in (104, 84)
    ]
    half_bands = (
        matcher.sketch(pa.array(texts))
        .field("halves")
        .flatten()
        .to_numpy()
        .reshape(2000, 2, -1)
    )
    collisions = half_bands[:, 0] == half_bands[:, 1]
    assert (
        collisions.mean() == pytest.approx(0.8**matcher.minhashes, abs=0.01)
        and collisions.sum(axis=1).min() >= 2
    )


def test_connected_components_on_path_and_star_graphs_with_small_blocks(spark):
    edges = (
        [(i, i + 1) for i in range(300)]
        + [(1000, 1001 + i) for i in range(300)]
        + [(-5, -6), (-6, -5)]
    )
    labels = dict(
        to_tuples(
            connected_components(
                table(spark, "a long, b long", edges, partitions=5), block_edges=100
            )
        )
    )
    expected = min_reachable_nodes({node for edge in edges for node in edge}, edges)
    assert (
        labels.keys() == expected.keys()
        and len({(labels[node], expected[node]) for node in labels}) == 3
    )
    assert len(set(labels.values())) == 3


def test_near_duplicates_handles_edge_case_documents(spark):
    actual = Counter(to_tuples(near_duplicates(make_edge_case_documents(spark))))
    assert actual == Counter(
        (i, len(get_shingles(text)), 4 if i == 5 else i, i != 5)
        for i, text, _ in EDGE_CASE_ROWS
    )


def test_deduplication_keeps_one_row_per_group(spark):
    text_a = " ".join(generate_words(60, 1))
    text_b = " ".join(generate_words(60, 2))
    rows = [
        (3, text_a),
        (3, text_a),
        (7, f"{text_a} more"),
        (None, text_a),
        (None, text_b),
        (None, f"{text_b} x"),
        (8, ""),
        (9, ""),
    ]
    deduplicated_df = drop_near_duplicates(
        table(spark, "doc_id long, text string", rows).selectExpr(
            "*", "1 AS key", "2 AS row"
        )
    )
    assert deduplicated_df.columns == ["doc_id", "text", "key", "row"]
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == {
        3: 1,
        None: 1,
        8: 1,
        9: 1,
    }


def test_duplicate_groups_match_reference_sql_on_sample_corpus(spark, corpus_dir):
    expected = run_sql(corpus_dir, queries.DUPLICATE_GROUPS_SQL)
    actual = queries.duplicate_groups(spark, corpus_dir).toArrow()
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert sorted(to_tuples(actual)) == sorted(to_tuples(expected))
