"""Logistic regression on a bounded sample with a small number of features."""

import numpy as np

MAX_ITERATIONS = 100


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, prior: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit weights that minimise logistic loss plus ``penalty / 2`` times their squared L2 distance from ``prior``.

    Uses Newton's method, halving any step that increases the loss. Returns the prior if there are no examples.
    """

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (np.logaddexp(0, logits) - labels * logits).sum() + penalty / 2 * (
            (weights - prior) ** 2
        ).sum()

    weights = np.array(prior, float)
    for _ in range(MAX_ITERATIONS):
        probabilities = sigmoid(features @ weights)
        gradient = features.T @ (probabilities - labels) + penalty * (weights - prior)
        hessian = (
            features.T * (probabilities * (1 - probabilities))
        ) @ features + penalty * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        current_loss = loss(weights)
        while loss(weights - step) > current_loss:
            step /= 2
        weights -= step
        if np.abs(step).max() < 1e-8:
            break
    return weights
