"""A toxicity classifier trained with weak supervision.

Lexicon and regex voters (labeling functions) are applied to every document. A label model estimates
their accuracies and correlations from the votes. Its posterior labels then train a linear
classifier, which also learns words and stems that no voter covers.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame

from spendstar.llm.corpus import (
    labelled_sample,
    sample_by_hash,
    with_scores,
    join_texts,
)
from spendstar.llm.cues import collect_matrix, find_predictive_cues
from spendstar.llm.label_model import LabelModel, fit_label_model
from spendstar.llm.learning import LinearModel
from spendstar.llm.texts import map_texts
from spendstar.llm.voters import (
    DEFAULT_VOTERS,
    LexiconVoter,
    VoterEnsemble,
    RegexVoter,
    mine_voters,
)
from spendstar.plans.staging import materialize, scratch_scope

THRESHOLD = 0.7


@dataclass
class ToxicityModel:
    """A ``classifier`` trained on the features of ``panel``, with the ``label_model`` fitted to ``panel.voters``."""

    panel: VoterEnsemble
    label_model: LabelModel
    classifier: LinearModel

    def _probabilities(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            self.classifier.probabilities(self.panel.features(texts)).round(12)
        )

    def probability(self) -> Column:
        """Return the probability that the ``text`` column is toxic."""
        return map_texts(self._probabilities, "double")

    def score(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Add ``score`` and ``predicted`` columns without a shuffle.

        The score depends only on the full text, so identical texts score the same and ids may be null or
        duplicated. Null or empty text matches no cues and gets the lowest score. Empty input produces no rows.
        """
        return with_scores(docs, self.probability(), threshold)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame | None = None,
    voters: Sequence[LexiconVoter | RegexVoter] = DEFAULT_VOTERS,
    max_training_rows: int = 10_000,
    seed: int = 0,
) -> ToxicityModel:
    """Fit the label model on the votes for all ``docs``, then train the classifier on its posterior labels.

    ``labels`` (``doc_id``, ``toxic``) is optional and may be empty. Any labels provided are used to mine
    additional voters and to anchor the label model. ``max_training_rows`` caps both the labelled sample and
    the classifier's training sample. The training sample is stratified: up to a quarter are documents with
    at least one vote, so that it has enough toxic examples even when they are rare.
    """
    labels = (
        docs.selectExpr("doc_id", "0 AS toxic").limit(0) if labels is None else labels
    )
    with scratch_scope():
        labelled_df = materialize(
            labelled_sample(docs, labels, "toxic", max_training_rows, seed)
        )
        ensemble = VoterEnsemble([*voters, *mine_voters(labelled_df)])
        votes_col = map_texts(ensemble.votes, "long").alias("votes")
        votes_df = materialize(docs.select("doc_id", votes_col))
        all_votes_df = votes_df.unionByName(
            labelled_df.select(votes_col, "label"), allowMissingColumns=True
        )
        label_model = fit_label_model(
            all_votes_df, [voter.trust for voter in ensemble.voters]
        )

        max_flagged = max_training_rows // 4
        strata = (votes_df.filter("votes != 0"), max_flagged), (
            votes_df.filter("votes = 0"),
            max_training_rows - max_flagged,
        )
        flagged_ids, unflagged_ids = (
            sample_by_hash(stratum.select("doc_id"), size, seed + 1)
            for stratum, size in strata
        )
        train_df = materialize(
            join_texts(flagged_ids.union(unflagged_ids).distinct(), docs)
        ).withColumn("votes", votes_col)
        train_df = materialize(
            train_df.withColumn("label", label_model.posterior("votes")).drop("votes")
        )
        ensemble = VoterEnsemble(ensemble.voters, find_predictive_cues(train_df))
        classifier = LinearModel.fit(
            *collect_matrix(train_df, ensemble.features, ensemble.n_features)
        )
    return ToxicityModel(ensemble, label_model, classifier)
