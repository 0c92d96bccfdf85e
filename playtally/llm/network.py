"""A two-layer neural network for binary classification, calibrated with temperature scaling."""

from dataclasses import dataclass, replace

import numpy as np

_STEPS = 2000
_BATCH = 128
_LEARNING_RATE = 3e-3
_WEIGHT_DECAY = 1e-2
_CALIBRATION_INTERVAL = 5
_TEMPERATURES = np.geomspace(0.1, 20, 200)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


@dataclass(frozen=True)
class Network:
    """A multilayer perceptron with standardised inputs, one ReLU hidden layer and a single output logit."""

    centre: np.ndarray
    scale: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        hidden = np.maximum(
            (features - self.centre) / self.scale @ self.hidden_weights
            + self.hidden_bias,
            0,
        )
        return hidden @ self.output_weights + self.output_bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.logits(features) / self.temperature)


def fit_network(
    features: np.ndarray, labels: np.ndarray, hidden: int, seed: int = 0
) -> Network:
    """Train on 80% of the rows and fit the temperature on the rest. With no rows, the network always predicts 0.5."""
    rng = np.random.default_rng(seed)
    num_features = features.shape[1]
    weights = [
        rng.normal(0, num_features**-0.5, (num_features, hidden)),
        np.zeros(hidden),
        np.zeros(hidden),
        np.zeros(1),
    ]
    if not len(labels):
        return Network(np.zeros(num_features), np.ones(num_features), *weights)
    is_holdout = np.arange(1, len(labels) + 1) % _CALIBRATION_INTERVAL == 0
    mean = features.mean(axis=0)
    scale = features.std(axis=0) + 1e-3
    _train_with_adam(
        weights, (features[~is_holdout] - mean) / scale, labels[~is_holdout], rng
    )
    network = Network(mean, scale, *weights)
    return replace(
        network,
        temperature=fit_temperature(
            network.logits(features[is_holdout]), labels[is_holdout]
        ),
    )


def _train_with_adam(
    weights: list[np.ndarray],
    inputs: np.ndarray,
    labels: np.ndarray,
    rng: np.random.Generator,
) -> None:
    """Minimise the cross-entropy loss with Adam, updating `weights` in place."""
    hidden_weights, hidden_bias, output_weights, output_bias = weights
    moments = [(np.zeros_like(weight), np.zeros_like(weight)) for weight in weights]
    for step in range(1, _STEPS + 1):
        batch_indices = rng.integers(len(labels), size=_BATCH)
        hidden = np.maximum(inputs[batch_indices] @ hidden_weights + hidden_bias, 0)
        output_grad = (
            sigmoid(hidden @ output_weights + output_bias) - labels[batch_indices]
        ) / _BATCH
        hidden_grad = np.outer(output_grad, output_weights) * (hidden > 0)
        gradients = [
            inputs[batch_indices].T @ hidden_grad + _WEIGHT_DECAY * hidden_weights,
            hidden_grad.sum(axis=0),
            hidden.T @ output_grad + _WEIGHT_DECAY * output_weights,
            output_grad.sum(keepdims=True),
        ]
        step_size = (
            _LEARNING_RATE
            * (1 - step / _STEPS)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for weight, gradient, (first_moment, second_moment) in zip(
            weights, gradients, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            weight -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search the temperature for `logits` that maximises the likelihood of `labels`.

    Labels are smoothed with the rule of succession, as in Platt scaling, so that a small sample with
    no misclassifications does not make the network overconfident.
    """
    if not len(labels):
        return 1.0
    num_positives = labels.sum()
    targets = np.where(
        labels,
        (num_positives + 1) / (num_positives + 2),
        1 / (len(labels) - num_positives + 2),
    )
    scaled_logits = logits / _TEMPERATURES[:, None]
    return float(
        _TEMPERATURES[
            (np.logaddexp(0, scaled_logits) - targets * scaled_logits)
            .sum(axis=1)
            .argmin()
        ]
    )
