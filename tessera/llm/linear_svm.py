"""A linear support vector machine for a bounded training set held in memory."""

from __future__ import annotations

import numpy as np


def fit_svm(x: np.ndarray, positive: np.ndarray, penalty: float = 10.0, rounds: int = 300) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise ``|w|^2 / 2`` plus the mean squared hinge loss times ``penalty``.

    Both classes weigh the same, however many rows they have.  Accelerated gradient steps with a
    fixed start, so the same rows give the same model.
    """
    y = np.where(positive, 1.0, -1.0).astype(np.float32)
    share = np.where(positive, 0.5 / max(1, positive.sum()), 0.5 / max(1, (~positive).sum())).astype(np.float32)
    x1 = np.column_stack([x, np.ones(len(x), np.float32)]).astype(np.float32)
    step = 1.0 / (1.0 + 2 * penalty * float((share * (x1**2).sum(1)).sum()))
    w = ahead = np.zeros(x1.shape[1], np.float32)
    for k in range(rounds):
        slack = np.maximum(0, 1 - y * (x1 @ ahead))
        gradient = ahead - 2 * penalty * ((share * y * slack) @ x1)
        new = ahead - step * gradient
        ahead, w = new + k / (k + 3) * (new - w), new
    return w[:-1], float(w[-1])
