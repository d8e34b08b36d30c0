"""Small logistic regression on hashed features, for models that are trained on bounded samples."""

from __future__ import annotations

import numpy as np


def fit_logistic(
    rows: np.ndarray, buckets: np.ndarray, values: np.ndarray, target: np.ndarray, weight: np.ndarray, size: int,
    steps: int = 150, decay: float = 1e-5,
) -> tuple[np.ndarray, float]:
    """Weights and bias for probabilities ``target`` of the rows, by adaptive gradient steps.

    ``rows``, ``buckets`` and ``values`` list the non-zero features.
    """
    w, bias = np.zeros(size), 0.0
    seen, seen_bias = np.full(size, 1e-8), 1e-8
    total = weight.sum()
    for _ in range(steps):
        logit = np.bincount(rows, w[buckets] * values, len(target)) + bias
        error = (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - target) * weight / total
        gradient = np.bincount(buckets, error[rows] * values, size) + decay * w
        seen += gradient**2
        seen_bias += error.sum() ** 2
        w -= 0.5 * gradient / np.sqrt(seen)
        bias -= 0.5 * error.sum() / np.sqrt(seen_bias)
    return w, float(bias)


def probability(logit: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
