"""A two-layer neural network for binary classification, calibrated with temperature scaling."""

import math
from dataclasses import dataclass, replace

import numpy as np

_TRAINING_STEPS = 3000
_BATCH_ROWS = 128
_LEARNING_RATE = 3e-3
_L2_PENALTY = 2e-3
_CALIBRATION_DIVISOR = 5
_TEMPERATURES = np.geomspace(0.25, 16, 121)
_MAX_ABS_INPUT = 6


@dataclass(frozen=True)
class Network:
    """A binary classifier with standardised inputs, one ReLU hidden layer and a sigmoid output."""

    centre: np.ndarray
    spread: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def layers(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run a forward pass and return the standardised inputs, hidden activations and uncalibrated logits."""
        inputs = np.clip(
            (features - self.centre) / self.spread, -_MAX_ABS_INPUT, _MAX_ABS_INPUT
        )
        hidden = np.maximum(inputs @ self.hidden_weights + self.hidden_bias, 0)
        return inputs, hidden, hidden @ self.output_weights + self.output_bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.layers(features)[2] / self.temperature)


def fit_network(
    features: np.ndarray,
    labels: np.ndarray,
    feature_weights: np.ndarray,
    hidden_units: int,
    seed: int,
) -> Network:
    """Train the weights on a stratified 80% of the rows and calibrate the temperature on the remaining 20%.

    Each feature is scaled so that its standard deviation equals its entry in ``feature_weights``.
    If either class is missing, the network predicts the smoothed positive rate for every row.
    """
    num_features = features.shape[1]
    prior_logit = np.array(
        [math.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))]
    )
    rng = np.random.default_rng(seed)
    hidden_weights = rng.normal(
        0, math.sqrt(1 / num_features), (num_features, hidden_units)
    )
    network = Network(
        np.zeros(num_features),
        np.ones(num_features),
        hidden_weights,
        *np.zeros((2, hidden_units)),
        prior_logit
    )
    if len(np.unique(labels)) < 2:
        return network

    rank_in_class = np.where(
        labels == 1, np.cumsum(labels == 1), np.cumsum(labels == 0)
    )
    holdout_mask = rank_in_class % _CALIBRATION_DIVISOR == 0
    network = replace(
        network,
        centre=features.mean(axis=0),
        spread=(features.std(axis=0) + 1e-6) / feature_weights,
    )
    _train(network, features[~holdout_mask], labels[~holdout_mask], rng)
    return replace(
        network,
        temperature=fit_temperature(
            network.layers(features[holdout_mask])[2], labels[holdout_mask]
        ),
    )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that maximises the likelihood of the labels, or 1 if there are no labels.

    Label smoothing prevents overconfidence when a small sample happens to be classified perfectly.
    """
    if not len(labels):
        return 1.0
    smoothed_labels = (labels * len(labels) + 1) / (len(labels) + 2)
    scaled_logits = logits / _TEMPERATURES[:, None]
    return float(
        _TEMPERATURES[
            np.argmin(
                (np.logaddexp(0, scaled_logits) - smoothed_labels * scaled_logits).sum(
                    axis=1
                )
            )
        ]
    )


def _train(
    network: Network, features: np.ndarray, labels: np.ndarray, rng: np.random.Generator
) -> None:
    """Minimise the cross-entropy loss with Adam, updating the network's parameters in place."""
    parameters = [
        network.hidden_weights,
        network.hidden_bias,
        network.output_weights,
        network.output_bias,
    ]
    first_moments, second_moments = (
        [np.zeros_like(parameter) for parameter in parameters] for _ in range(2)
    )
    for step in range(1, _TRAINING_STEPS + 1):
        batch_indices = rng.integers(len(labels), size=_BATCH_ROWS)
        inputs, hidden, logits = network.layers(features[batch_indices])
        output_error = (_sigmoid(logits) - labels[batch_indices]) / _BATCH_ROWS
        hidden_error = np.outer(output_error, network.output_weights) * (hidden > 0)
        gradients = [
            inputs.T @ hidden_error + _L2_PENALTY * network.hidden_weights,
            hidden_error.sum(axis=0),
            output_error @ hidden + _L2_PENALTY * network.output_weights,
            output_error.sum(),
        ]
        step_size = (
            _LEARNING_RATE
            * (1 - step / _TRAINING_STEPS)
            * math.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for parameter, gradient, first_moment, second_moment in zip(
            parameters, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            parameter -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
