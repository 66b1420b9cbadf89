"""Test that shards contain every row exactly once, in a reproducible random order."""

import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq

from spendstar.llm import queries
from spendstar.llm.sharding import write_shards
from tests.helpers import to_tuples
from tests.llm.helpers import make_documents, make_edge_case_documents, table


def assert_balanced_and_contiguous(assignments, n_shards):
    sizes = [
        sum(shard == shard_id for shard, _ in assignments)
        for shard_id in range(n_shards)
    ]
    assert max(sizes) - min(sizes) <= 1
    assert sorted(assignments) == [
        (shard, slot) for shard, size in enumerate(sizes) for slot in range(size)
    ]


def test_row_order_is_random_reproducible_and_matches_files(spark, tmp_path):
    def write_and_collect(dir_name, n_partitions, seed):
        docs = make_documents(
            spark, ["same"] * 1000 + [f"text {i}" for i in range(2003)], n_partitions
        )
        shards_df = write_shards(
            docs, str(tmp_path / dir_name), 5, seed, bucket_bytes=20_000
        )
        return sorted(to_tuples(shards_df.select("shard", "slot", "doc_id")))

    rows = write_and_collect("first", 3, 1)
    assert rows == write_and_collect("again", 7, 1) != write_and_collect("other", 3, 2)
    assert_balanced_and_contiguous([row[:2] for row in rows], 5)
    ids = np.array([doc_id for *_, doc_id in rows])
    assert sorted(ids) == list(range(3003))
    assert (
        abs(np.corrcoef(ids, np.arange(3003))[0, 1]) < 0.06
        and abs((np.diff(ids) > 0).mean() - 0.5) < 0.03
    )
    files = sorted((tmp_path / "first").glob("shard=*/*.parquet"))
    assert [
        i for file in files for i in pq.ParquetFile(file).read()["doc_id"].to_pylist()
    ] == ids.tolist()


def test_hot_key_is_distributed_across_all_shards(spark, tmp_path):
    docs = table(
        spark,
        "doc_id long, text string",
        [(None if i % 3 == 0 else i, "x") for i in range(1500)],
    )
    rows = to_tuples(
        write_shards(docs, str(tmp_path / "out"), 4, bucket_bytes=10_000).select(
            "shard", "slot", "doc_id"
        )
    )
    assert_balanced_and_contiguous([row[:2] for row in rows], 4)
    hot_key_counts = Counter(shard for shard, _, doc_id in rows if doc_id is None)
    assert (
        len(rows) == 1500
        and hot_key_counts.total() == 500
        and max(hot_key_counts.values()) < 170
    )


def test_edge_case_documents_round_trip(spark, tmp_path):
    docs = make_edge_case_documents(spark)
    shards_df = write_shards(docs, str(tmp_path / "odd [1]"), 16, bucket_bytes=100_000)
    assert Counter(to_tuples(shards_df.drop("shard", "slot"))) == Counter(
        to_tuples(docs.drop("shard", "slot"))
    )
    assert_balanced_and_contiguous(to_tuples(shards_df.select("shard", "slot")), 16)
    assert (
        to_tuples(
            write_shards(docs.filter("doc_id = 0"), str(tmp_path / "empty"), 2).select(
                "shard", "slot"
            )
        )
        == []
    )


def test_shuffled_shards_on_sample_corpus(spark, corpus_dir, sample_texts):
    rows = to_tuples(queries.shuffled_shards(spark, corpus_dir))
    expected = [
        (i, len(text.encode()) + 1, zlib.crc32(text.encode()), "rows")
        for i, text in sample_texts.items()
    ]
    assert sorted(row[:4] for row in rows) == sorted(expected)
    assert_balanced_and_contiguous([row[4:6] for row in rows], 8)
