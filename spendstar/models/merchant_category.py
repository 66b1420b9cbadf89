"""Predict a merchant's category from the words in its name.

Each word casts a weighted vote for its most frequent category. A category-specific word, such as
PADARIA, has nearly full weight; a generic one, such as LTDA, has very little. The model is a
DataFrame of (``word``, ``category``, ``vote``), so the vocabulary can scale with the data. Votes
are integers, so predictions do not depend on summation order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendstar.functions import measures as m
from spendstar.operators.labels import normalize_merchant_name
from spendstar.plans.joins import join_lookup
from spendstar.schema import CATEGORY, MERCHANT, UNKNOWN_CATEGORY
from spendstar.star import Star

_HOLDOUT_MODULUS = 5
# Added to each word's total count, so that a word seen only once does not get full weight.
_VOTE_SMOOTHING = 2
_VOTE_SCALE = 1_000_000
# Token added to every name. Its small vote makes the most frequent category the default.
_WILDCARD_WORD = "*"


@dataclass(frozen=True)
class Evaluation:
    """Test-set accuracy of the model and of a baseline that always predicts the most frequent training label."""

    n_test: int
    accuracy: float | None
    baseline: float | None


def _argmax_category(score_col: str, tiebreak_col: str = "category") -> Column:
    return F.min_by("category", F.struct(-F.col(score_col), tiebreak_col))


def labelled_merchants(star: Star) -> DataFrame:
    """Return every merchant with the ``words`` in its name, its ``known_category`` and its ``split_name``.

    The known category is the most frequent one among its categorised facts. Every fifth id is held out
    as ``test``, the rest are ``train``, and merchants without a known category are ``unlabelled``.
    """
    known_categories = (
        star.group_by(MERCHANT.id, CATEGORY.id, "category")
        .agg(m.n_transactions())
        .filter(F.col("category") != UNKNOWN_CATEGORY)
        .groupBy(MERCHANT.id)
        .agg(_argmax_category("n_transactions", CATEGORY.id).alias("known_category"))
    )
    split = (
        F.when(F.isnull("known_category"), "unlabelled")
        .when(F.col(MERCHANT.id) % _HOLDOUT_MODULUS == 0, "test")
        .otherwise("train")
    )
    return (
        with_words(star.table(MERCHANT.table))
        .join(known_categories, MERCHANT.id, "left")
        .withColumn("split_name", split)
    )


def with_words(merchants: DataFrame) -> DataFrame:
    """Tokenize ``merchant`` into distinct ``words``, the model's only features."""
    words = F.regexp_extract_all(normalize_merchant_name(), F.lit(r"\p{L}+"), 0)
    return merchants.withColumn(
        "words", F.array_union(words, F.array(F.lit(_WILDCARD_WORD)))
    )


def train(merchants: DataFrame) -> DataFrame:
    """Learn each word's category and vote weight from the ``train`` rows of ``labelled_merchants``."""
    confidence = F.max("n") / (F.sum("n") + _VOTE_SMOOTHING)
    return (
        merchants.filter("split_name = 'train'")
        .select(
            F.explode("words").alias("word"), F.col("known_category").alias("category")
        )
        .groupBy("word", "category")
        .agg(F.count("*").alias("n"))
        .groupBy("word")
        .agg(
            _argmax_category("n").alias("category"),
            F.ceil(confidence * confidence * _VOTE_SCALE).alias("vote"),
        )
    )


def predict(model: DataFrame, merchants: DataFrame) -> DataFrame:
    """Add ``predicted_category`` to merchants that have ``words``. It is null only if the model is empty."""
    predictions = (
        join_lookup(
            merchants.select(MERCHANT.id, F.explode("words").alias("word")),
            model,
            ["word"],
        )
        .groupBy(MERCHANT.id, "category")
        .agg(F.sum("vote").alias("votes"))
        .groupBy(MERCHANT.id)
        .agg(_argmax_category("votes").alias("predicted_category"))
    )
    return merchants.join(predictions, MERCHANT.id, "left")


def evaluate(model: DataFrame, predictions: DataFrame) -> Evaluation:
    """Compute model and baseline accuracy on the ``test`` rows of ``predict(model, labelled_merchants(...))``."""
    baseline_row = model.filter(F.col("word") == _WILDCARD_WORD).first()
    prediction_cols = (
        F.col("predicted_category"),
        F.lit(baseline_row.category if baseline_row else None),
    )
    accuracies = (
        F.avg(prediction.eqNullSafe(F.col("known_category")).cast("int"))
        for prediction in prediction_cols
    )
    return Evaluation(
        *predictions.filter("split_name = 'test'")
        .agg(F.count("*"), *accuracies)
        .first()
    )
