"""A two-layer MLP for binary classification, calibrated with temperature scaling."""

from dataclasses import dataclass, replace

import numpy as np

_HIDDEN_UNITS, _STEPS, _BATCH_ROWS = 32, 1200, 128
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 1e-3
_INPUT_NOISE = 0.3
_CALIBRATION_FOLDS = 4
_TEMPERATURES = np.geomspace(0.25, 8, 101)


@dataclass(frozen=True)
class MlpClassifier:
    """A binary classifier with standardised inputs, one ReLU hidden layer and a sigmoid output.

    Inputs are clipped to the range seen in training to avoid extrapolating on outliers.
    """

    limits: tuple[np.ndarray, np.ndarray]
    center: np.ndarray
    spread: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        inputs = (np.clip(features, *self.limits) - self.center) / self.spread
        return _forward(self.layers, inputs)[1] / self.temperature

    def probability(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.log_odds(features))


def fit_mlp(features: np.ndarray, labels: np.ndarray, seed: int = 42) -> MlpClassifier:
    """Train on all rows and calibrate the temperature on out-of-fold predictions."""
    folds = np.empty(len(labels), int)
    folds[np.argsort(labels, kind="stable")] = (
        np.arange(len(labels)) % _CALIBRATION_FOLDS
    )
    oof_logits = np.empty(len(labels))
    for fold in np.unique(folds):
        model = _train(features, labels, np.flatnonzero(folds != fold), seed)
        for holdout_idx in _batch_indices(np.flatnonzero(folds == fold)):
            oof_logits[holdout_idx] = model.log_odds(features[holdout_idx])
    temperature = fit_temperature(oof_logits, labels)
    return replace(
        _train(features, labels, np.arange(len(labels)), seed), temperature=temperature
    )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid search for the temperature that minimises log loss.

    Labels are smoothed as in Platt scaling to avoid overconfidence on a perfectly separated sample.
    """
    positives = labels.sum()
    targets = np.where(
        labels, (positives + 1) / (positives + 2), 1 / (len(labels) - positives + 2)
    )
    losses = [
        np.sum(np.logaddexp(0, logits / t) - targets * logits / t)
        for t in _TEMPERATURES
    ]
    return float(_TEMPERATURES[np.argmin(losses)])


def _train(
    features: np.ndarray, labels: np.ndarray, train_idx: np.ndarray, seed: int
) -> MlpClassifier:
    """Train with Adam on noisy mini-batches of ``train_idx``, decaying the learning rate to 0."""
    rng = np.random.default_rng(seed)
    chunks = _batch_indices(train_idx)
    n_features = features.shape[1]
    mean = sum(features[rows].sum(axis=0, dtype=float) for rows in chunks) / len(
        train_idx
    )
    squares = sum(((features[rows] - mean) ** 2).sum(axis=0) for rows in chunks)
    std = np.sqrt(squares / len(train_idx)) + 1e-4
    layers = [
        rng.normal(0, 0.1 * n_features**-0.5, (n_features, _HIDDEN_UNITS)),
        np.zeros(_HIDDEN_UNITS),
        rng.normal(0, _HIDDEN_UNITS**-0.5, _HIDDEN_UNITS),
        np.zeros(1),
    ]
    grad_means, squares = ([np.zeros_like(layer) for layer in layers] for _ in range(2))
    for step in range(1, _STEPS + 1):
        rows = train_idx[rng.integers(len(train_idx), size=_BATCH_ROWS)]
        batch = rng.normal((features[rows] - mean) / std, _INPUT_NOISE)
        lr = (
            _LEARNING_RATE
            * (1 - step / _STEPS)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        gradients = _gradients(layers, batch, labels[rows])
        for layer, first_moment, second_moment, grad in zip(
            layers, grad_means, squares, gradients
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad**2 - second_moment)
            layer -= lr * first_moment / (np.sqrt(second_moment) + 1e-8)
    return MlpClassifier(
        (features.min(axis=0), features.max(axis=0)), mean, std, layers
    )


def _batch_indices(indices: np.ndarray) -> list[np.ndarray]:
    """Split row indices into small batches to avoid copying the full feature matrix."""
    return np.array_split(indices, len(indices) // 1024 + 1)


def _forward(
    layers: list[np.ndarray], inputs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hidden_weights, hidden_bias, output_weights, output_bias = layers
    hidden = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
    return hidden, hidden @ output_weights + output_bias


def _gradients(
    layers: list[np.ndarray], inputs: np.ndarray, labels: np.ndarray
) -> list:
    hidden_weights, _, output_weights, _ = layers
    hidden, logits = _forward(layers, inputs)
    error = (_sigmoid(logits) - labels) / len(labels)
    hidden_error = np.outer(error, output_weights) * (hidden > 0)
    return [
        inputs.T @ hidden_error + _WEIGHT_DECAY * hidden_weights,
        hidden_error.sum(axis=0),
        hidden.T @ error + _WEIGHT_DECAY * output_weights,
        error.sum(keepdims=True),
    ]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
