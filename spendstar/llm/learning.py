"""Two small classifiers for corpus filtering, trained in NumPy on a bounded sample."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

from spendstar.llm.arrays import SparseMatrix

_BATCH_ROWS = 256
_CALIBRATION_FRACTION = 0.15


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def _run_adam(
    params: Sequence[np.ndarray],
    grad_fn: Callable[[], Sequence],
    steps: int,
    rate: float,
) -> None:
    """Optimise ``params`` in place with Adam (Kingma and Ba, 2015), decaying the learning rate linearly to zero."""
    first_moments = [np.zeros_like(p) for p in params]
    second_moments = [np.zeros_like(p) for p in params]
    for step in range(1, steps + 1):
        step_size = (
            rate * (1 - step / steps) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        )
        for param, m, v, grad in zip(
            params, first_moments, second_moments, grad_fn(), strict=True
        ):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad * grad - v)
            param -= step_size * m / (np.sqrt(v) + 1e-9)


@dataclass
class LinearModel:
    """Logistic regression with non-negative weights, so a feature can only increase the probability."""

    weights: np.ndarray
    bias: np.ndarray

    def probabilities(self, features: SparseMatrix) -> np.ndarray:
        return sigmoid(features @ self.weights + self.bias)

    @classmethod
    def fit(
        cls, features: SparseMatrix, targets: np.ndarray, penalty: float = 0.1
    ) -> LinearModel:
        """Fit on sparse features by minimising cross-entropy against ``targets``, which may be soft labels."""
        weights = np.zeros(features.shape[1])
        bias = np.full(1, -4.0)

        def compute_gradients() -> list:
            weights.clip(0, out=weights)
            errors = sigmoid(features @ weights + bias) - targets
            return [
                features.transposed() @ errors + penalty * (1 + weights),
                errors.sum(),
            ]

        _run_adam([weights, bias], compute_gradients, steps=400, rate=0.2)
        return cls(weights.clip(0), bias)


@dataclass
class MlpClassifier:
    """Two-layer perceptron with ReLU hidden units. Logits are divided by a calibrated ``temperature``."""

    centre: np.ndarray
    spread: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def _forward(
        self, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        w1, b1, w2, b2 = self.layers
        inputs = (features - self.centre) / self.spread
        hidden = np.maximum(inputs @ w1 + b1, 0)
        return inputs, hidden, hidden @ w2 + b2

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self._forward(features)[2] / self.temperature)

    def _calibrate(self, features: np.ndarray, labels: np.ndarray) -> None:
        """Set the temperature that minimises cross-entropy on held-out rows.

        Platt's smoothed targets keep it from collapsing to zero when every row is classified correctly.
        """
        targets = np.where(
            labels == 1, 1 - 1 / (labels.sum() + 2), 1 / ((1 - labels).sum() + 2)
        )
        temperatures = np.geomspace(0.1, 10, 201)
        logits = self._forward(features)[2] / temperatures[:, None]
        self.temperature = float(
            temperatures[
                (np.logaddexp(0, logits) - targets * logits).sum(axis=1).argmin()
            ]
        )

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        seed: int,
        units: int = 32,
        decay: float = 1e-3,
    ) -> MlpClassifier:
        """Fit on binary labels. If either class is missing, the model predicts the smoothed positive rate."""
        rng = np.random.default_rng(seed % 2**64)
        n_features = features.shape[1]
        prior_logit = np.log([(labels.sum() + 1) / ((1 - labels).sum() + 1)])
        layers = [
            rng.normal(0, 0.5 / np.sqrt(n_features), (n_features, units)),
            np.zeros(units),
            np.zeros(units),
            prior_logit,
        ]
        if len(np.unique(labels)) < 2:
            return cls(np.zeros(n_features), np.ones(n_features), layers)
        model = cls(features.mean(axis=0), features.std(axis=0) + 1e-3, layers)
        calibration_idx, train_idx = np.split(
            rng.permutation(len(labels)), [int(_CALIBRATION_FRACTION * len(labels))]
        )

        def compute_gradients() -> list:
            batch_idx = rng.choice(train_idx, _BATCH_ROWS)
            inputs, hidden, logits = model._forward(features[batch_idx])
            errors = (sigmoid(logits) - labels[batch_idx]) / _BATCH_ROWS
            grad_hidden = np.outer(errors, layers[2]) * (hidden > 0)
            grad_w1 = inputs.T @ grad_hidden + decay * layers[0]
            grad_w2 = errors @ hidden + decay * layers[2]
            return [grad_w1, grad_hidden.sum(axis=0), grad_w2, errors.sum()]

        _run_adam(layers, compute_gradients, steps=1500, rate=0.01)
        if len(np.unique(labels[calibration_idx])) == 2:
            model._calibrate(features[calibration_idx], labels[calibration_idx])
        return model
