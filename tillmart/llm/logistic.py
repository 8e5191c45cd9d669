"""In-memory logistic regression for bounded samples, avoiding a Spark job per iteration."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_NEWTON_STEPS = 30
_CONJUGATE_GRADIENT_STEPS = 40


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product. ``vector`` has one element per column."""
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed(self) -> SparseRows:
        """Return the transpose."""
        return SparseRows(self.columns, self.rows, self.values, self.shape[::-1])


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(
    features: SparseRows,
    is_positive: np.ndarray,
    l2_penalty: float,
    counts: np.ndarray | None = None,
) -> tuple[np.ndarray, float]:
    """Fit a class-balanced, L2-regularized model by Newton's method and return (weights, bias).

    ``counts`` is the number of identical examples that each row represents.
    """
    counts = np.ones(len(is_positive)) if counts is None else counts
    labels = is_positive.astype(int)
    sample_weights = counts * counts.sum() / (2 * np.bincount(labels, counts)[labels])
    penalties = np.append(np.full(features.shape[1], l2_penalty), 1e-3)

    def compute_logits(params: np.ndarray) -> np.ndarray:
        return features.times(params[:-1]) + params[-1]

    def compute_gradient(errors: np.ndarray, params: np.ndarray) -> np.ndarray:
        errors = sample_weights * errors
        return (
            np.append(features.transposed().times(errors), errors.sum())
            + penalties * params
        )

    def compute_loss(params: np.ndarray) -> float:
        log_losses = np.logaddexp(0, (1 - 2 * labels) * compute_logits(params))
        return sample_weights @ log_losses + penalties @ params**2 / 2

    def compute_newton_step(params: np.ndarray) -> np.ndarray:
        probs = sigmoid(compute_logits(params))
        curvature = probs * (1 - probs)
        return _solve_conjugate_gradient(
            lambda v: compute_gradient(curvature * compute_logits(v), v),
            -compute_gradient(probs - labels, params),
        )

    params = np.zeros(features.shape[1] + 1)
    for _ in range(_NEWTON_STEPS):
        prev_loss = compute_loss(params)
        step = compute_newton_step(params)
        while compute_loss(params + step) > prev_loss:
            step /= 2
        params += step
        if prev_loss - compute_loss(params) <= 1e-6 * prev_loss:
            break
    return params[:-1], float(params[-1])


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Approximately solve the positive definite system ``matvec(x) = rhs``."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs
    for _ in range(_CONJUGATE_GRADIENT_STEPS):
        residual_norm_sq = residual @ residual
        if residual_norm_sq <= 1e-3 * (rhs @ rhs):
            break
        product = matvec(direction)
        step_size = residual_norm_sq / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = residual + (residual @ residual) / residual_norm_sq * direction
    return solution
