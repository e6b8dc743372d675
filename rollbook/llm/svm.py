"""One-vs-one linear support vector machines (SVMs) for L2-normalized feature vectors."""

import itertools
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np

_L2_PENALTY = 1e-4
_TRAINING_STEPS = 150
_PLATT_SLOPES = np.geomspace(0.25, 32, 57)


@dataclass(frozen=True)
class OneVsOneClassifier:
    """One binary SVM per pair of ``classes``. Each row of ``weights`` gives the log odds of the pair's first class."""

    classes: tuple[str, ...]
    weights: np.ndarray

    def decide(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the class with the most pairwise votes for each row, and its probability, which also breaks ties.

        Probabilities use the pairwise coupling of Price et al., "Pairwise Neural Network Classifiers with
        Probabilistic Outputs" (1994).
        """
        votes = np.zeros((len(features), len(self.classes)))
        odds_against = np.zeros_like(votes)
        pairs = itertools.combinations(range(len(self.classes)), 2)
        pairwise_log_odds = self.weights.reshape(-1, features.shape[1]) @ features.T
        for (first, second), log_odds in zip(
            pairs, np.clip(pairwise_log_odds, -50, 50)
        ):
            votes[:, first] += log_odds > 0
            votes[:, second] += log_odds < 0
            odds_against[:, first] += np.exp(-log_odds)
            odds_against[:, second] += np.exp(log_odds)
        probability = 1 / (1 + odds_against)
        predicted = np.argmax(votes + probability, axis=1)
        return (
            np.array(self.classes, object)[predicted],
            probability[np.arange(len(predicted)), predicted],
        )


def fit_one_vs_one(features_by_class: Mapping[str, np.ndarray]) -> OneVsOneClassifier:
    """Fit a binary SVM for each pair of classes. With a single class, none is fitted and that class is predicted."""
    classes = tuple(sorted(features_by_class))
    pairwise_weights = []
    for positives, negatives in itertools.combinations(
        map(features_by_class.get, classes), 2
    ):
        weights = _fit_binary_svm(positives, negatives)
        pairwise_weights.append(
            weights
            * _fit_platt_slope(
                np.concatenate([positives @ weights, negatives @ -weights])
            )
        )
    return OneVsOneClassifier(classes, np.array(pairwise_weights, np.float64))


def _fit_binary_svm(positives: np.ndarray, negatives: np.ndarray) -> np.ndarray:
    """Minimize the squared hinge loss by Nesterov accelerated gradient descent, with balanced class weights."""

    def compute_negative_gradient(
        features: np.ndarray, coefficients: np.ndarray
    ) -> np.ndarray:
        return np.maximum(0, 1 - features @ coefficients) @ features / len(features)

    weights = lookahead = np.zeros(positives.shape[1], positives.dtype)
    for step in range(_TRAINING_STEPS):
        gradient = (
            _L2_PENALTY * lookahead
            - compute_negative_gradient(positives, lookahead)
            + compute_negative_gradient(negatives, -lookahead)
        )
        # With unit-norm features, the gradient's Lipschitz constant is at most 2 plus the L2 penalty.
        weights, previous_weights = lookahead - gradient / (2 + _L2_PENALTY), weights
        lookahead = weights + step / (step + 3) * (weights - previous_weights)
    return weights


def _fit_platt_slope(margins: np.ndarray) -> float:
    """Fit the slope that converts margins to log odds. Platt's label smoothing keeps it finite on separable data."""
    smoothing = 1 / (len(margins) / 2 + 2)
    log_odds = np.outer(_PLATT_SLOPES, margins)
    return float(
        _PLATT_SLOPES[
            np.argmin((np.logaddexp(0, -log_odds) + smoothing * log_odds).sum(axis=1))
        ]
    )
