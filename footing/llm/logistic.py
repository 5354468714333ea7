"""Logistic regression on small in-memory tables, for converting features into probabilities."""

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    sample_weights: np.ndarray,
    prior: np.ndarray,
    pull: float,
) -> np.ndarray:
    """Fit weights to ``targets`` by Newton's method, L2-regularized towards ``prior``.

    ``pull`` is the regularization strength, and ``sample_weights`` is the number of examples each
    row represents. With no rows, the result is the prior.
    """

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        log_loss = sample_weights @ (np.logaddexp(0, logits) - targets * logits)
        return log_loss + pull / 2 * np.sum((weights - prior) ** 2)

    weights = prior.astype(float)
    for _ in range(100):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (sample_weights * (probs - targets)) + pull * (
            weights - prior
        )
        hessian = (features.T * (sample_weights * probs * (1 - probs))) @ features
        step = np.linalg.solve(hessian + pull * np.eye(len(weights)), gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
        if np.abs(step).max() < 1e-9:
            break
    return weights
