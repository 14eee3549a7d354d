"""Logistic regression on a bounded sample, using Newton's method with conjugate gradients (Newton-CG)."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from forkline.llm.batches import counts_to_offsets

_NEWTON_STEPS, _INNER_STEPS = 50, 25
# Stop once a step's predicted improvement falls below this fraction of the loss.
_TOLERANCE = 1e-4


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


class SparseRows:
    """A sparse matrix built from per-row column indices and values. Every row must have at least one entry."""

    # Make NumPy defer `vector @ matrix` to `__rmatmul__`.
    __array_ufunc__ = None

    def __init__(
        self, columns: pa.ChunkedArray, values: pa.ChunkedArray, width: int
    ) -> None:
        self._lengths = pc.list_value_length(columns).to_numpy()
        self._columns = pc.list_flatten(columns).to_numpy().astype(np.intp)
        self._values = pc.list_flatten(values).to_numpy()
        self.shape = len(self._lengths), width

    def __matmul__(self, vector: np.ndarray) -> np.ndarray:
        products = vector.astype(self._values.dtype).take(self._columns) * self._values
        return np.add.reduceat(products, counts_to_offsets(self._lengths)[:-1]).astype(
            np.float64
        )

    def __rmatmul__(self, vector: np.ndarray) -> np.ndarray:
        products = np.repeat(vector, self._lengths)
        products *= self._values
        return np.bincount(self._columns, products, minlength=self.shape[1])


def fit_logistic(
    features: np.ndarray | SparseRows, targets: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the weights that minimise the mean logistic loss plus `penalty / 2` times their squared L2 norm."""
    n_samples, n_features = features.shape

    def compute_loss(logits: np.ndarray, weights: np.ndarray) -> float:
        return (
            np.mean(np.logaddexp(0, logits) - targets * logits)
            + penalty / 2 * weights @ weights
        )

    def hessian_vector_product(direction: np.ndarray) -> np.ndarray:
        return (
            probs * (1 - probs) * (features @ direction)
        ) @ features / n_samples + penalty * direction

    weights, logits = np.zeros(n_features), np.zeros(n_samples)
    for _ in range(_NEWTON_STEPS if n_samples else 0):
        probs, current_loss = sigmoid(logits), compute_loss(logits, weights)
        gradient = (probs - targets) @ features / n_samples + penalty * weights
        step = _solve_newton_step(hessian_vector_product, gradient)
        if gradient @ step <= _TOLERANCE * current_loss:
            break
        logit_step = features @ step
        while compute_loss(logits - logit_step, weights - step) > current_loss:
            logit_step, step = logit_step / 2, step / 2
        weights, logits = weights - step, logits - logit_step
    return weights


def _solve_newton_step(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Solve a positive definite system by conjugate gradients. A 10% relative residual is enough for a Newton step."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs
    for _ in range(_INNER_STEPS):
        residual_norm_sq = residual @ residual
        if residual_norm_sq <= 0.01 * (rhs @ rhs):
            break
        product = matvec(direction)
        step_size = residual_norm_sq / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = residual + residual @ residual / residual_norm_sq * direction
    return solution


@dataclass(frozen=True)
class Calibration:
    """Platt scaling (Platt 1999): maps a raw model score to the log-odds that a document is high quality."""

    slope: float = 1.0
    intercept: float = 0.0

    @classmethod
    def fit(
        cls, scores: np.ndarray, targets: np.ndarray, penalty: float = 1e-6
    ) -> Calibration:
        mean, std = scores.mean(), scores.std() or 1.0
        features = np.column_stack([(scores - mean) / std, np.ones(len(scores))])
        slope, intercept = fit_logistic(features, targets, penalty)
        return cls(float(slope / std), float(intercept - slope * mean / std))

    def log_odds(self, scores: np.ndarray) -> np.ndarray:
        return self.slope * scores + self.intercept
