"""A generative label model for weak supervision that estimates voter accuracies without ground truth.

Based on Ratner et al., "Data programming" (NIPS 2016). Each voter is a labelling function. Its vote
depends on the latent label and on at most one other voter, so that overlapping lexicons aren't counted
as independent evidence. The dependencies form the maximum spanning forest of the voters' conditional
mutual information given the label (Chow and Liu, 1968). Expectation maximisation (EM) fits the structure
and probabilities jointly. Each iteration is one pass over the distinct vote patterns, and only pairwise
sums are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendstar.llm.learning import sigmoid
from spendstar.plans.staging import materialize_with_metrics

_MAX_ITERATIONS = 25
_TOLERANCE = 0.005
# While the label estimates are poor, all accurate voters appear dependent, and linking them would explain
# away the label. The minimum correlation for a dependency therefore starts high and is lowered gradually.
_LINK_CORRELATIONS = (0.9, 0.8, 0.6, 0.4, 0.25)
_MAX_TASKS = 256


def _unpack_votes(votes: pa.Array, n_voters: int) -> np.ndarray:
    return votes.to_numpy()[:, None] >> np.arange(n_voters) & 1


def _spanning_forest(mutual_info: np.ndarray, threshold: float) -> np.ndarray:
    """Return each voter's parent using Prim's algorithm. Edges must exceed ``threshold``; a root is its own parent."""
    parents = np.arange(len(mutual_info))
    best_weights = np.full(len(mutual_info), threshold)
    unvisited = np.ones(len(mutual_info), bool)
    while unvisited.any():
        node = np.where(unvisited, best_weights, -np.inf).argmax()
        unvisited[node] = False
        improved = unvisited & (mutual_info[node] > best_weights)
        parents[improved], best_weights[improved] = node, mutual_info[node, improved]
    return parents


@dataclass
class LabelModel:
    """Fitted label model parameters. In arrays indexed by label, 0 is clean and 1 is toxic.

    ``rates[label, i]`` is the probability that voter ``i`` votes toxic, and ``correlations[i, j]`` is the
    correlation of two voters conditional on the label. ``log_ratios[i, own vote, parent's vote]`` is the
    log-likelihood ratio of a vote.
    """

    toxic_share: float
    rates: np.ndarray
    correlations: np.ndarray
    parents: np.ndarray
    log_ratios: np.ndarray

    @property
    def accuracies(self) -> np.ndarray:
        """The probability that each voter agrees with the latent label."""
        return (1 - self.toxic_share) * (
            1 - self.rates[0]
        ) + self.toxic_share * self.rates[1]

    def _posterior(self, vote_matrix: np.ndarray) -> np.ndarray:
        log_likelihood_ratio = self.log_ratios[
            np.arange(len(self.parents)), vote_matrix, vote_matrix[:, self.parents]
        ].sum(axis=1)
        return sigmoid(
            log_likelihood_ratio + np.log(self.toxic_share / (1 - self.toxic_share))
        )

    def posterior(self, votes: str) -> Column:
        """Return the posterior probability that a text is toxic, given the bitmask column ``votes``."""

        @F.arrow_udf("double")
        def predict_proba(patterns: pa.Array) -> pa.Array:
            return pa.array(
                self._posterior(_unpack_votes(patterns, len(self.parents))).round(6)
            )

        return predict_proba(votes)

    @classmethod
    def _from_moments(cls, moments: np.ndarray, min_correlation: float) -> LabelModel:
        """Run the M-step. ``moments[label, i, j]`` counts texts where both vote toxic; the last voter is a constant 1."""
        n_texts = moments[:, -1:, -1:]
        n_both = moments[:, :-1, :-1]
        n_i = moments[:, :-1, -1:]
        n_j = moments[:, -1:, :-1]
        joint = (
            np.array(
                [[n_texts - n_i - n_j + n_both, n_j - n_both], [n_i - n_both, n_both]]
            ).clip(0)
            + 0.25
        )
        total = joint.sum(axis=(0, 1))
        marginal_i = joint.sum(axis=1)[:, None]
        marginal_j = joint.sum(axis=0)[None]
        mutual_info = (
            (joint * np.log(joint * total / (marginal_i * marginal_j)))
            .sum(axis=(0, 1, 2))
            .round(6)
        )
        covariance = (n_both - n_i * n_j / np.maximum(n_texts, 1)).sum(axis=0)
        std = np.sqrt(covariance.diagonal().clip(1e-9))
        correlations = covariance / np.outer(std, std)
        # A dependency must also exceed the Bayesian information criterion (BIC) penalty for its two parameters.
        parents = _spanning_forest(
            mutual_info * (np.abs(correlations) > min_correlation),
            np.log(n_texts.sum() + 2),
        )

        voter_ids = np.arange(len(parents))
        likelihood = np.where(
            np.eye(len(voter_ids), dtype=bool), marginal_i / total, joint / marginal_j
        )[..., voter_ids, parents]
        return cls(
            toxic_share=float((n_texts[1].sum() + 0.5) / (n_texts.sum() + 1)),
            rates=((n_i + 0.5) / (n_texts + 1))[..., 0],
            correlations=correlations,
            parents=parents,
            log_ratios=np.log(likelihood[:, :, 1] / likelihood[:, :, 0]).transpose(
                2, 0, 1
            ),
        )


def _compute_moments(
    patterns: DataFrame, n_voters: int, posterior: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    shape = 2, n_voters + 1, n_voters + 1

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            vote_matrix, labels = _unpack_votes(batch["votes"], n_voters), batch[
                "label"
            ].to_numpy(zero_copy_only=False)
            toxic_prob, weight = (
                np.where(np.isnan(labels), posterior(vote_matrix), labels),
                batch["weight"].to_numpy(),
            )
            vote_matrix = np.column_stack([vote_matrix, np.ones(len(vote_matrix))])
            sums += [
                (vote_matrix.T * (weight * class_prob)) @ vote_matrix
                for class_prob in (1 - toxic_prob, toxic_prob)
            ]
        yield pa.record_batch({"sums": [sums.tobytes()]})

    partial_sums = (
        patterns.coalesce(_MAX_TASKS)
        .mapInArrow(aggregate_partition, "sums binary")
        .collect()
    )
    return sum(
        (np.frombuffer(row.sums).reshape(shape) for row in partial_sums),
        np.zeros(shape),
    )


def fit_label_model(
    votes_df: DataFrame, initial_precisions: Sequence[float]
) -> LabelModel:
    """Fit the model on ``votes``, a bitmask with one bit per voter, and ``label``, which is null for unlabelled rows.

    ``initial_precisions`` estimates each voter's precision. Labelled rows, however few, get at least the same
    total weight as unlabelled rows, so that the latent label doesn't drift from them in a very large corpus.
    """
    pattern_counts = votes_df.groupBy(
        "votes", F.col("label").cast("double").alias("label")
    ).count()
    is_labelled = F.col("label").isNotNull()
    pattern_counts, metrics = materialize_with_metrics(
        pattern_counts,
        known=F.sum(F.when(is_labelled, F.col("count"))),
        all=F.sum("count"),
    )
    labelled_weight = (
        max(metrics["all"] / metrics["known"] - 1, 1.0) if metrics["known"] else 1.0
    )
    patterns = pattern_counts.withColumn(
        "weight", F.col("count") * F.when(is_labelled, labelled_weight).otherwise(1.0)
    )

    def initial_posterior(vote_matrix: np.ndarray) -> np.ndarray:
        return 1 - 0.999 * np.prod(
            1 - vote_matrix * np.array(initial_precisions), axis=1
        )

    posterior = initial_posterior
    previous_rates = np.inf
    final_stage = len(_LINK_CORRELATIONS) - 1
    for iteration in range(_MAX_ITERATIONS):
        model = LabelModel._from_moments(
            _compute_moments(patterns, len(initial_precisions), posterior),
            _LINK_CORRELATIONS[min(iteration, final_stage)],
        )
        if iteration >= final_stage and np.allclose(
            previous_rates, model.rates, rtol=0, atol=_TOLERANCE
        ):
            break
        posterior = model._posterior
        previous_rates = model.rates
    return model
