"""Test the unigram baseline against reference counts, and context mixing against probability invariants."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from spendstar.llm import context_mixing, queries, sums
from spendstar.llm.context_mixing import fit_context_model
from spendstar.llm.texts import TokenizedTexts
from spendstar.llm.unigrams import fit_unigrams
from spendstar.session import temporary_settings
from tests.helpers import to_tuples
from tests.llm.helpers import (
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    generate_prose,
)


def tokens(text):
    return [*(text or "").encode().lower().split(), None]


def build_baseline_scorer(train_texts):
    counts = Counter(token for text in train_texts for token in tokens(text))
    smoothed_total = counts.total() + len(counts) + 1

    def score(text):
        token_counts = [counts[token] for token in tokens(text)]
        return (
            len(token_counts),
            sum(map(bool, token_counts)),
            pytest.approx(
                sum(math.log10((c + 1) / smoothed_total) for c in token_counts), 1e-9
            ),
        )

    return score


def build_odds(train_texts):
    partial_counts = context_mixing._count_cells(
        [pa.record_batch({"text": pa.array(train_texts, pa.string())})]
    )
    entries = [
        entry
        for batch in context_mixing._build_context_table(partial_counts)
        for entry in batch["entries"].to_pylist()
    ]
    return context_mixing._LogOddsTable(pa.array(entries, pa.binary()))


def test_word_hashes_use_every_byte_and_ignore_case_and_whitespace():
    variants = {
        "a" * n + infix + "a" * m
        for n in range(26)
        for m in range(26)
        for infix in ("", "b", "\x00")
    } - {""}
    hashes = (
        TokenizedTexts(pa.array([" ".join(variants), "\t\r\n".join(variants).upper()]))
        .hashes()
        .reshape(2, -1)
    )
    assert len(set(hashes[0])) == len(variants) and (hashes[0] == hashes[1]).all()


def test_tree_aggregation_sums_counts_across_levels(spark, monkeypatch):
    monkeypatch.setattr(sums, "_FAN_IN", 2)
    monkeypatch.setattr(sums, "_SLICE_CELLS", 4)

    def count_lengths(texts, totals):
        np.add.at(totals, [len(text) for text in texts.to_pylist()], 1)

    docs = make_documents(
        spark, ["x" * (n % 7) for n in range(70)] + [None], partitions=4
    )
    assert sums.sum_over_texts(docs, count_lengths, 10).tolist() == [
        11,
        *[10] * 6,
        0,
        0,
        0,
    ]


def test_unigrams_score_edge_case_documents_with_small_broadcast_limit(spark):
    docs = make_edge_case_documents(spark)
    model = fit_unigrams(docs.filter("doc_id < 8"), max_broadcast_words=30)
    baseline_scorer = build_baseline_scorer(
        [
            text
            for doc_id, text, _ in EDGE_CASE_ROWS
            if doc_id is not None and doc_id < 8
        ]
    )
    scored_df = model.score(docs.withColumn("a", docs.text))
    assert len(model.frequent.value[0]) <= 30 and "with.dot" in scored_df.columns
    rows = to_tuples(scored_df.select("a", "n_tokens", "n_known", "base_score"))
    assert len(rows) == len(EDGE_CASE_ROWS) and all(
        tuple(actual) == baseline_scorer(text) for text, *actual in rows
    )


def test_next_byte_probabilities_sum_to_one():
    log_odds = build_odds([generate_prose(3000, 1)])
    stream = context_mixing._ByteStream(pa.array([generate_prose(60, 2)] * 257))
    stream.data = stream.data.copy()
    stream.data[(stream.starts + stream.lengths - 1)[:256]] = np.arange(256)
    stream.lengths[256] -= 1
    bits = context_mixing._compute_code_lengths(
        stream, np.arange(257), log_odds, build_odds([])
    )
    assert np.exp2(bits[256] - bits[:256]).sum() == pytest.approx(1, abs=1e-4)


def test_context_mixing_learns_from_corpus_and_adapts_online(spark, monkeypatch):
    model = fit_context_model(
        make_documents(spark, [generate_prose(300, seed) for seed in range(200)])
    )
    unseen = generate_prose(300, 999)
    shuffled = "".join(random.Random(1).sample(unseen, len(unseen)))
    docs = make_documents(
        spark,
        [unseen, f" {unseen.upper()}\t", shuffled, "wuwuwu " * 8, "wuwuwu " * 800],
    )

    def compute_bits_per_byte():
        return [
            bits
            for _, bits in sorted(
                to_tuples(model.score(docs).select("doc_id", "bits_per_byte"))
            )
        ]

    prose_bpb, uppercase_bpb, shuffled_bpb, short_repeat_bpb, long_repeat_bpb = (
        compute_bits_per_byte()
    )
    assert (
        prose_bpb == uppercase_bpb < 2.2
        and shuffled_bpb > 5
        and long_repeat_bpb < short_repeat_bpb / 2
    )
    for rate_name in ("_MIXER_RATE", "_MAP_RATE"):
        monkeypatch.setattr(context_mixing, rate_name, 0)
    assert shuffled_bpb < 0.9 * compute_bits_per_byte()[2]


def test_model_adapts_at_every_step_of_long_text():
    # Synthetic repeated text. All steps are identical, so only online learning can reduce the bits per step.
    texts = pa.array(
        [
            "wuwuwuw " * (context_mixing._STEP_BYTES // 8 * n_steps)
            for n_steps in range(2, 13)
        ]
    )
    stream = context_mixing._ByteStream(texts)
    stream.lengths -= 1
    bits = context_mixing._compute_code_lengths(
        stream,
        np.arange(len(texts))[::-1],
        build_odds([generate_prose(3000, 1)]),
        build_odds([]),
    )
    bits_per_step = np.diff(bits[::-1])
    assert (bits_per_step[1:] < 0.999 * bits_per_step[:-1]).all()


def test_context_mixing_scores_edge_case_documents(spark):
    docs = make_edge_case_documents(spark)
    rows = to_tuples(fit_context_model(docs).score(docs).select("text", "score"))
    assert len(rows) == len(EDGE_CASE_ROWS) and all(
        -math.inf < score < 0 for _, score in rows
    )
    assert len({(tuple(tokens(text)), score) for text, score in rows}) == len(
        {tuple(tokens(t)) for t, _ in rows}
    )


def test_log_odds_match_reference_for_seen_and_unseen_bytes():
    next_bytes = b"aaaaabbcq77~"
    log_odds = build_odds([f"wxyz{chr(byte)}" for byte in next_bytes])
    stream = context_mixing._ByteStream(pa.array(["wxyz"]))

    def compute_log_odds_against(byte, bit):
        bit_counts = Counter(
            other >> 7 - bit & 1
            for other in next_bytes
            if other >> 8 - bit == byte >> 8 - bit
        )
        quantized = round(
            10 * math.log((bit_counts[1] + 0.2) / (bit_counts[0] + 0.2))
        ) or int(bit % 4 == 0 and bool(bit_counts))
        return -quantized if byte >> 7 - bit & 1 else quantized

    for context in stream.cells(stream.starts + 4) >> 8 << 8:
        actual = log_odds.of(context | np.arange(256, dtype=np.uint64))
        assert actual.view(np.int8).tolist() == [
            compute_log_odds_against(byte, bit)
            for byte in range(256)
            for bit in range(8)
        ]


def test_many_unrelated_contexts_do_not_change_scores(spark):
    # Synthetic noise that shares only the start-of-text context with the prose.
    noise = [
        "#" + "".join(random.Random(seed).choices("0123456789#$%&*+-/<=>@", k=20_000))
        for seed in range(20)
    ]
    train_texts = [generate_prose(200, seed) for seed in range(5)]
    docs = make_documents(spark, [generate_prose(200, 0), generate_prose(200, 9)])
    baseline_model, noisy_model = (
        fit_context_model(make_documents(spark, train_texts + extra_texts))
        for extra_texts in (["#"] * 20, noise)
    )
    assert sorted(to_tuples(baseline_model.score(docs).drop("text"))) == sorted(
        to_tuples(noisy_model.score(docs).drop("text"))
    )


@pytest.mark.parametrize("limit", [0, 2000])
def test_joined_and_broadcast_contexts_give_same_scores(spark, limit):
    docs = make_edge_case_documents(spark)
    train_df = make_documents(spark, [generate_prose(300, seed) for seed in range(20)])
    broadcast_model = fit_context_model(train_df)
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 50}
    ):
        join_model = fit_context_model(train_df, max_broadcast_cells=limit)
    assert (
        broadcast_model.rare is None
        and join_model.rare.count()
        and np.count_nonzero(join_model.frequent.value.odds) <= limit
    )
    expected_df, actual_df = (
        model.score(docs) for model in (broadcast_model, join_model)
    )
    assert actual_df.columns == [*docs.columns, "bits_per_byte"]
    assert Counter(map(tuple, actual_df.collect())) == Counter(
        map(tuple, expected_df.collect())
    )


def test_models_handle_empty_training_set(spark):
    empty_df = make_documents(spark, [])
    docs = make_documents(spark, ["two words"])
    scored_df = fit_unigrams(empty_df).score(fit_context_model(empty_df).score(docs))
    assert to_tuples(
        scored_df.select("bits_per_byte", "n_tokens", "n_known", "base_score")
    ) == [(pytest.approx(8), 3, 0, 0)]


def test_language_model_scores_on_sample_corpus(spark, corpus_dir, sample_texts):
    train_texts = {
        i: text
        for i, text in sample_texts.items()
        if zlib.crc32(str(i).encode()) % 7 != 2
    }
    baseline_scorer = build_baseline_scorer(train_texts.values())
    n_train_tokens = sum(len(tokens(text)) for text in train_texts.values())
    rows = queries.language_model_scores(spark, corpus_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(sample_texts)
    for row in rows:
        assert (row.n_tokens, row.n_known, row.base_score) == baseline_scorer(
            sample_texts[row.doc_id]
        )
        assert (row.held_out, row.train_tokens) == (
            row.doc_id not in train_texts,
            n_train_tokens,
        )
    assert np.median([row.bits_per_byte for row in rows if row.held_out]) < 2.5
