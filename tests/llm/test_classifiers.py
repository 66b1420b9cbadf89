"""Test the quality and toxicity classifiers on held-out labels, and their components on known results."""

import zlib
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from spendstar.llm import queries
from spendstar.llm.corpus import labelled_sample
from spendstar.llm.cues import count_cues
from spendstar.llm.label_model import fit_label_model
from spendstar.llm.learning import MlpClassifier, sigmoid
from spendstar.llm.quality import fit_quality
from spendstar.llm.toxicity import fit_toxicity
from tests.helpers import to_tuples
from tests.llm.helpers import (
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    generate_prose,
    table,
    generate_words,
)


@pytest.mark.parametrize(
    ("query", "column", "threshold"),
    [(queries.quality_scores, "quality", 0.5), (queries.toxicity_scores, "toxic", 0.7)],
)
def test_held_out_accuracy(spark, data_root, query, column, threshold):
    rows = query(spark, str(data_root / "sf0.1")).collect()
    assert (
        len({row.doc_id for row in rows})
        == pq.read_metadata(data_root / "sf0.1/documents.parquet").num_rows
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= threshold)
        for row in rows
    )
    labels = dict(
        to_tuples(
            pq.read_table(
                data_root / "sf0.1/labels.parquet", columns=["doc_id", column]
            )
        )
    )
    for label in (0, 1):
        held_out = [
            row for row in rows if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out]) > 0.9


def test_labelled_sample_is_bounded_and_skips_invalid_labels(spark):
    labels = [
        (1, 0),
        (2, None),
        (3, 7),
        (4, 1),
        (4, 1),
        (5, 0),
        (5, 1),
        (None, 1),
        (-7, 0),
        (404, 1),
    ]
    labels = table(spark, "doc_id long, mark int", labels)
    docs = make_edge_case_documents(spark)
    assert sorted(
        to_tuples(labelled_sample(docs, labels, "mark", 9, 0).drop("text"))
    ) == [(-7, 0), (1, 0), (4, 1)]
    assert labelled_sample(docs, labels, "mark", 2, 0).count() == 2


def test_mlp_is_calibrated_on_noisy_labels():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(6000, 20))
    labels = (rng.random(6000) < sigmoid(3 * features[:, 0] * features[:, 1])).astype(
        float
    )
    model = MlpClassifier.fit(features[:2000], labels[:2000], seed=0)
    probabilities = model.probabilities(features[2000:])
    is_correct = (probabilities > 0.5) == labels[2000:]
    assert model.temperature > 1.2 and is_correct.mean() > 0.6
    assert np.maximum(probabilities, 1 - probabilities).mean() == pytest.approx(
        is_correct.mean(), abs=0.05
    )


def assert_scores_edge_case_documents(spark, model):
    scored_df = model.score(make_edge_case_documents(spark))
    rows = [
        (text or "", score)
        for text, score in to_tuples(scored_df.select("text", "score"))
    ]
    assert len(rows) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in rows
    )
    assert (
        len(set(rows)) == len(dict(rows))
        and scored_df.columns == make_edge_case_documents(spark).columns
    )
    assert model.score(make_documents(spark, [])).collect() == []


def test_quality_score_uses_full_text(spark):
    def generate_corrupted(n_words, seed):
        """Generate deliberately corrupted text."""
        return " ".join(
            f"{word.upper()}!!" if seed % 2 else f"{word} " * 9
            for word in generate_words(n_words, seed)
        )

    docs = make_documents(
        spark,
        [
            generate_corrupted(40 + i, i) if i % 3 == 0 else generate_prose(40 + i, i)
            for i in range(150)
        ],
    )
    model = fit_quality(
        docs, docs.selectExpr("doc_id", "int(doc_id % 3 != 0) AS quality")
    )
    unseen = [
        generate_prose(500, 901),
        generate_prose(70_000, 902),
        generate_corrupted(99, 903),
        generate_corrupted(99, 904),
        generate_prose(500, 905) + generate_corrupted(70_000, 907),
    ]
    predicted = sorted(
        to_tuples(
            model.score(make_documents(spark, unseen)).select("doc_id", "predicted")
        )
    )
    assert [label for _, label in predicted] == [1, 1, 0, 0, 0]
    assert_scores_edge_case_documents(spark, model)


def test_quality_without_labels_keeps_all_documents(spark):
    docs = make_edge_case_documents(spark)
    model = fit_quality(docs, table(spark, "doc_id long, quality int", []))
    assert set(to_tuples(model.score(docs).select("score", "predicted"))) == {(0.5, 1)}


def test_cues_match_whole_words_or_prefixes():
    counts, n_words = count_cues(
        pa.array(["¡Öde! öder, ödere; blöde", "", "öde7öde"]), ["öde", "öde-", "ödere"]
    )
    assert (counts @ np.eye(3)).tolist() == [
        [1, 2, 1],
        [0, 0, 0],
        [2, 0, 0],
    ] and n_words.tolist() == [4, 0, 2]


def test_label_model_estimates_accuracies_and_correlations_without_labels(spark):
    rng = np.random.default_rng(2)
    is_toxic = rng.random(20_000) < 0.25
    accuracies = np.array([0.95, 0.9, 0.85, 0.85, 0.8, 0.55, 0.7])
    votes = is_toxic[:, None] == (rng.random((len(is_toxic), 7)) < accuracies)
    votes = np.column_stack([votes, votes[:, 6], votes[:, 6]]) @ (1 << np.arange(9))
    model = fit_label_model(
        table(spark, "votes long, label double", [(int(v), None) for v in votes]),
        [0.15] * 9,
    )
    assert model.accuracies == pytest.approx([*accuracies, 0.7, 0.7], abs=0.03)
    assert model.toxic_share == pytest.approx(0.25, abs=0.03)
    assert model.correlations[7, 8] > 0.99 and abs(model.correlations[0, 1]) < 0.1


def test_toxicity_without_labels_learns_out_of_lexicon_words(spark):
    # Synthetic insults; "grobnik" is not in any lexicon.
    insults = [
        "You stupid grobnik idiot.",
        "Shut up, pathetic grobnik loser!",
        "Worthless scum, you grobnik moron.",
    ]
    docs = make_documents(
        spark,
        [
            f"{generate_prose(60, i)} {insults[i % 3] if i % 5 == 0 else ''}"
            for i in range(300)
        ],
    )
    model = fit_toxicity(docs)
    unseen = [
        generate_prose(60, 901),
        f"{generate_prose(60, 902)} grobnik",
        f"{generate_prose(50_000, 903)} {' '.join(insults)}",
    ]
    clean_score, learned_word_score, long_toxic_score = (
        row.score
        for row in sorted(model.score(make_documents(spark, unseen)).collect())
    )
    assert (
        clean_score < 0.05
        and clean_score < learned_word_score
        and long_toxic_score > 0.7
    )
    assert_scores_edge_case_documents(spark, model)


def test_toxicity_learns_every_word_in_large_vocabulary(spark):
    # Synthetic toxic vocabulary: 1,331 words that share no stem, each in six toxic texts.
    toxic_words = ["".join(letters) for letters in product("bcgjkmqvwxz", repeat=3)]
    toxic_texts = [
        f"{generate_prose(8, i)} {f'{word} ' * 4}"
        for i, word in enumerate(toxic_words * 6)
    ]
    docs = make_documents(
        spark,
        [*toxic_texts, *(generate_prose(12, -i) for i in range(len(toxic_texts)))],
    )
    labels = docs.selectExpr("doc_id", f"int(doc_id < {len(toxic_texts)}) AS toxic")
    model = fit_toxicity(docs, labels, max_training_rows=40_000)
    unseen_df = make_documents(
        spark,
        [
            generate_prose(12, 99_999),
            *(f"{generate_prose(8, 99_999)} {f'{word} ' * 4}" for word in toxic_words),
        ],
    )
    assert [row.predicted for row in sorted(model.score(unseen_df).collect())] == [
        0,
        *[1] * len(toxic_words),
    ]
    assert set(toxic_words) <= set(model.panel.cues)


def test_toxicity_without_labels_keeps_all_predictive_words(spark):
    # Synthetic toxic vocabulary: 343 out-of-lexicon words, each co-occurring with known insults in three texts.
    toxic_words = ["".join(letters) for letters in product("cjkqvxz", repeat=3)]
    toxic_texts = [
        f"{generate_prose(8, i)} Shut up, you stupid pathetic idiot {word}"
        for i, word in enumerate(toxic_words * 3)
    ]
    model = fit_toxicity(
        make_documents(
            spark, [*toxic_texts, *(generate_prose(12, i) for i in range(3000))]
        )
    )
    assert set(toxic_words) <= set(model.panel.cues)
