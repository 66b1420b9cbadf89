"""Test norm-bucketed top-k retrieval against brute-force search."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendstar.llm import queries
from spendstar.llm.top_k import quantize, top_k
from tests.helpers import to_tuples
from tests.llm.helpers import run_sql, table

SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(query_rows, candidate_rows, k):
    results = []
    for query_id, query in query_rows:
        scores = [
            (-sum(x * y for x, y in zip(query, v, strict=False)), i)
            for i, v in candidate_rows
            if i != query_id
        ]
        results += [
            (query_id, rank, i, -score)
            for rank, (score, i) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(results)


def generate_vectors(kind):
    rng = np.random.default_rng(3)
    if kind == "spread lengths":
        return (rng.normal(size=(900, 12)) * rng.lognormal(2, 1.2, (900, 1))).astype(
            int
        )
    if kind == "tight clusters":
        return (
            rng.integers(-3, 4, (900, 6))
            + 60 * np.eye(6, dtype=int)[rng.integers(0, 6, 900)]
        )
    if kind == "opposed to the queries":
        return (
            rng.integers(1, 60, (900, 3))
            * np.where(np.arange(900) == 0, 1, -1)[:, None]
        )
    return np.where(np.arange(900)[:, None] % 3 == 0, 1, rng.integers(-1, 2, (900, 3)))


@pytest.mark.parametrize(
    "kind",
    ["spread lengths", "tight clusters", "opposed to the queries", "ties and zeros"],
)
def test_matches_brute_force_across_norm_buckets_and_blocks(spark, kind):
    rows = list(enumerate(generate_vectors(kind).tolist()))
    vectors = table(spark, SCHEMA, rows)
    actual_df = top_k(vectors.filter("vec_id % 5 = 0"), vectors, k=4, block_rows=100)
    assert sorted(to_tuples(actual_df)) == brute_force_top_k(rows[::5], rows, 4)


def test_top_k_handles_edge_case_vectors(spark):
    valid_rows = [
        (1, [1, 2]),
        (2, [3]),
        (3, []),
        (4, [2**30 + 1, 2**30 + 3]),
        (5, [2**30 + 5, -7, 9]),
        (-6, [1, 2]),
    ]
    invalid_rows = [(1, [1, 2]), (2, [0, 9]), (None, [9, 9]), (7, None), (8, [1, None])]
    vectors = table(spark, SCHEMA, valid_rows + invalid_rows).withColumns(
        {name: F.lit(0) for name in ("id", "score", "shelf")}
    )
    assert sorted(to_tuples(top_k(vectors, vectors, k=9))) == brute_force_top_k(
        valid_rows, valid_rows, 9
    )
    assert to_tuples(top_k(vectors, vectors.filter("vec_id = 0"), k=1)) == []
    assert to_tuples(top_k(vectors.filter("vec_id = 0"), vectors, k=1)) == []


def test_scores_saturate_on_long_overflow(spark):
    vectors = table(spark, SCHEMA, [(1, [2**62]), (2, [2**62]), (3, [-(2**62)])])
    actual_df = top_k(vectors.filter("vec_id = 1"), vectors, k=2)
    assert sorted(to_tuples(actual_df)) == [(1, 1, 2, 2**63 - 1), (1, 2, 3, 1 - 2**63)]


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(spark):
    df = table(
        spark, "x array<float>", [([0.5, -0.001, math.nan, math.inf, -math.inf, None],)]
    )
    assert to_tuples(df.select(quantize("x", 256))) == [
        ([128, -1, None, None, None, None],)
    ]


def test_best_matches_equal_reference_sql_on_sample_embeddings(spark, corpus_dir):
    expected = run_sql(corpus_dir, queries.BEST_MATCHES_SQL)
    actual = queries.best_matches(spark, corpus_dir).toArrow()
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert sorted(to_tuples(actual)) == sorted(to_tuples(expected)) != []
