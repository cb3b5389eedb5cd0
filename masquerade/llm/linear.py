"""Logistic regression in numpy, for models fitted on bounded samples."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Linear:
    """A fitted model over standardized features; without training rows it answers 0.5."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float

    def logit(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.mean) / self.scale @ self.weights + self.bias, -30, 30)

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.logit(x)))


def fit_linear(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, steps: int = 12) -> Linear:
    """Newton's method with a squared penalty on all weights but the bias."""
    x, y = np.asarray(x, dtype=np.float64), np.asarray(y, dtype=np.float64)
    if not len(x):
        return Linear(np.zeros(x.shape[1]), np.ones(x.shape[1]), np.zeros(x.shape[1]), 0.0)
    mean, scale = x.mean(axis=0), x.std(axis=0)
    scale[scale < 1e-9] = 1.0
    z = np.column_stack([(x - mean) / scale, np.ones(len(x))])
    weights = np.zeros(z.shape[1])
    ridge = np.full(z.shape[1], penalty)
    ridge[-1] = 1e-3
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(z @ weights, -30, 30)))
        curve = np.maximum(p * (1 - p), 1e-6)
        step = np.linalg.solve(z.T @ (z * curve[:, None]) + np.diag(ridge), z.T @ (y - p) - ridge * weights)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return Linear(mean, scale, weights[:-1], float(weights[-1]))


def out_of_fold_logits(x: np.ndarray, y: np.ndarray, folds: int = 5, penalty: float = 1.0) -> np.ndarray:
    """Logit of each row from a model that did not see it; row i is in fold i mod folds."""
    fold = np.arange(len(x)) % folds
    logits = np.zeros(len(x))
    for k in range(folds):
        if (fold == k).any():
            logits[fold == k] = fit_linear(x[fold != k], y[fold != k], penalty).logit(x[fold == k])
    return logits
