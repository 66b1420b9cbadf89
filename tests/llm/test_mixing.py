"""Test source mixing against hand-computed targets and systematic sampling invariants."""

import math
from collections import Counter, defaultdict

import pytest

from spendstar.llm import queries
from spendstar.llm.mixing import mix_sources, plan_mix, word_count
from spendstar.session import temporary_settings
from tests.helpers import to_tuples
from tests.llm.helpers import (
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    uses_python_workers,
    table,
)

SIZED_DOC_SCHEMA = "doc_id long, source string, n long"


def assert_systematic_sampling(plan):
    rows_by_source = defaultdict(list)
    for row in plan:
        rows_by_source[row.source].append(row)
    for rows in rows_by_source.values():
        assert rows[0].source_size == sum(row.size for row in rows)
        rate = rows[0].target / (rows[0].source_size or 1)
        assert {row.copies for row in rows} <= {math.floor(rate), math.ceil(rate)}
        assert abs(sum(row.copies for row in rows) - rate * len(rows)) < 1
        assert abs(sum(row.copies * row.size for row in rows) - rows[0].target) <= max(
            row.size for row in rows
        )


def test_word_count_splits_on_ascii_whitespace_only(spark):
    texts = [None, "", " \t", "a", " a  b\x0b\x0cc\r\n", "a b\x1cc  ", "😀 é"]
    actual = to_tuples(
        make_documents(spark, texts).select("doc_id", word_count("text"))
    )
    assert [count for _, count in sorted(actual)] == [0, 0, 0, 1, 3, 2, 2]


def test_excess_budget_is_redistributed_until_no_source_exceeds_cap(spark):
    # A budget of 1500 is split by weights 5, 2, 1, 5. "B" is capped immediately; "a" only after redistribution.
    rows = [(1, "B", 10), (2, "a", 140), (3, "é", 150), (4, None, 700)]
    plan = plan_mix(
        table(spark, SIZED_DOC_SCHEMA, rows), (5, 2, 1), budget=1.5, size="n"
    )
    assert dict(to_tuples(plan.select("source", "target"))) == pytest.approx(
        {"B": 20, "a": 280, "é": 200, None: 1000}
    )


def test_plan_for_skewed_data_is_independent_of_partitioning(spark, as_if_large):
    rows = [
        (i, "hot" if i % 2 else f"s{i % 7}", 50 if i % 3 else i % 211)
        for i in range(6000)
    ]

    def collect_plan(n_partitions, seed):
        weights = {"hot": 3, "s0": 1.1, "s1": 0.2, "s2": 9}
        with temporary_settings(spark, {"spark.sql.shuffle.partitions": n_partitions}):
            return sorted(
                plan_mix(
                    table(spark, SIZED_DOC_SCHEMA, rows, n_partitions),
                    weights,
                    0.7,
                    3,
                    "n",
                    seed,
                ).collect()
            )

    plan = collect_plan(2, 0)
    assert plan == collect_plan(5, 0) != collect_plan(2, 1)
    assert_systematic_sampling(plan)
    assert sum({row.source: row.target for row in plan}.values()) == pytest.approx(
        0.7 * sum(n for *_, n in rows)
    )
    assert {row.copies for row in plan if row.source == "s3"} == {0}


def test_documents_without_unique_ids_are_sampled_by_text(spark):
    rows = [(7 if i % 2 else None, f"text number {i}", "web") for i in range(200)]
    schema = "doc_id long, text string, source string"
    planned = (
        plan_mix(table(spark, schema, rows, partitions=2), [1], budget=0.5)
        .filter("copies = 1")
        .collect()
    )
    mixed = mix_sources(
        table(spark, schema, rows[::-1], partitions=5), [1], budget=0.5
    ).collect()
    assert len(mixed) == 100 and {row.text for row in mixed} == {
        row.text for row in planned
    }


def test_upsampling_preserves_edge_case_documents(spark):
    docs = make_edge_case_documents(spark)
    mixed_df = mix_sources(docs, [1], budget=9)
    assert mixed_df.columns == docs.columns and not uses_python_workers(mixed_df)
    assert Counter(to_tuples(mixed_df)) == Counter(to_tuples(docs) * 2)
    plan = plan_mix(docs, {None: 1, "books": 4000}, budget=0.5).collect()
    assert len(plan) == len(EDGE_CASE_ROWS)
    assert_systematic_sampling(plan)


def test_handles_empty_input_and_empty_documents(spark):
    docs = make_edge_case_documents(spark)
    assert mix_sources(docs.filter("doc_id = 0"), [1]).collect() == []
    assert to_tuples(
        plan_mix(docs.filter("doc_id = 2"), [1]).select("target", "copies")
    ) == [(0.0, 0)]


def test_source_mix_on_sample_corpus(spark, corpus_dir, sample_texts):
    plan = queries.source_mix(spark, corpus_dir).collect()
    assert {row.doc_id: row.size for row in plan} == {
        i: len(text.encode().split()) for i, text in sample_texts.items()
    }
    assert all(row.taken == row.copies * row.size <= 2 * row.size for row in plan)
    assert sum({row.source: row.target for row in plan}.values()) == pytest.approx(
        1.5 * sum(row.size for row in plan)
    )
    assert_systematic_sampling(plan)
