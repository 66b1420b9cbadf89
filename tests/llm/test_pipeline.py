"""Test the pipeline end to end, checking that each stage consumes the previous stage's output."""

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from spendstar.llm.bpe import tokenizer_path
from spendstar.llm.corpus import CORPUS_TABLES
from spendstar.llm.queries import TOKENIZER
from tests.llm.helpers import make_edge_case_documents, table


def run_stages(spark, data_dir, output_dir):
    corpus_pipeline.run(spark, str(data_dir), str(output_dir / "stages"))
    return [
        pq.read_table(output_dir / "stages" / name).to_pylist()
        for name, _ in corpus_pipeline.STAGES
    ]


def test_pipeline_applies_every_stage(spark, corpus_dir, tmp_path):
    high_quality, non_toxic, deduplicated, mixed, encoded = run_stages(
        spark, corpus_dir, tmp_path
    )
    docs = {
        row["doc_id"]: row
        for row in pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()
    }
    assert all(
        row == docs[row["doc_id"]]
        for row in [*high_quality, *non_toxic, *deduplicated, *mixed]
    )
    ids_by_stage = [
        {row["doc_id"] for row in rows}
        for rows in (high_quality, non_toxic, deduplicated, mixed)
    ]
    assert (
        set(docs)
        > ids_by_stage[0]
        > ids_by_stage[1]
        > ids_by_stage[2]
        > ids_by_stage[3]
    )

    labels = pq.read_table(f"{corpus_dir}/labels.parquet").to_pylist()
    good_docs_retained = [
        row["doc_id"] in ids_by_stage[1]
        for row in labels
        if row["quality"] and not row["toxic"]
    ]
    bad_docs_retained = [
        row["doc_id"] in ids_by_stage[1]
        for row in labels
        if row["toxic"] or not row["quality"]
    ]
    assert np.mean(good_docs_retained) > 0.97 and np.mean(bad_docs_retained) < 0.15
    assert len({row["text"] for row in deduplicated}) == len(deduplicated)
    word_counts = [
        sum(len(row["text"].encode().split()) for row in rows)
        for rows in (deduplicated, mixed)
    ]
    assert 1.45 < word_counts[1] / word_counts[0] < 1.55

    assert Counter(row["doc_id"] for row in encoded) == Counter(
        row["doc_id"] for row in mixed
    )
    tokenizer = Tokenizer.from_file(tokenizer_path(TOKENIZER))
    for row in encoded:
        assert (
            np.frombuffer(row["token_ids"], "<u4").tolist()
            == tokenizer.encode(docs[row["doc_id"]]["text"]).ids
        )


def test_pipeline_handles_unlabelled_edge_case_documents(spark, tmp_path):
    docs = make_edge_case_documents(spark)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    table(spark, CORPUS_TABLES["labels"], [(1, None, None)]).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    *stage_outputs, encoded = run_stages(spark, tmp_path, tmp_path)
    assert [len(rows) for rows in stage_outputs[:3]] == [11, 11, 9] and len(
        encoded
    ) == len(stage_outputs[3]) > 9
    assert all(list(rows[0]) == docs.columns for rows in stage_outputs)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    for name in ("documents", "labels"):
        table(spark, CORPUS_TABLES[name], []).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert run_stages(spark, tmp_path, tmp_path) == [[]] * 5
