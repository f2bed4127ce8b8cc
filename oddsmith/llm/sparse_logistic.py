"""Logistic regression on a bounded number of sparse rows."""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_MEMORY, _MAX_STEPS, _TOLERANCE = 10, 200, 1e-4


class SparseRows(NamedTuple):
    """A CSR sparse matrix with no empty rows. Row ``i`` spans the entries from ``bounds[i]`` to ``bounds[i + 1]``."""

    bounds: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by the ``weights`` vector."""
        return np.add.reduceat(
            weights.astype(self.values.dtype)[self.columns] * self.values,
            self.bounds[:-1],
        )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_logistic(
    rows: SparseRows,
    targets: np.ndarray,
    initial_weights: np.ndarray,
    l2_penalty: float,
) -> np.ndarray:
    """Fit weights that minimise log loss plus ``l2_penalty`` / 2 times their squared L2 norm."""
    row_sizes = np.diff(rows.bounds)

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        margins = rows.times(weights).astype(float)
        loss = (
            np.sum(np.logaddexp(0, margins) - targets * margins)
            + l2_penalty / 2 * weights @ weights
        )
        gradient_terms = np.repeat(sigmoid(margins) - targets, row_sizes)
        gradient_terms *= rows.values
        return (
            loss,
            np.bincount(rows.columns, gradient_terms, len(weights))
            + l2_penalty * weights,
        )

    return _minimize_lbfgs(loss_and_gradient, initial_weights)


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], point: np.ndarray
) -> np.ndarray:
    """Minimise a strictly convex objective using L-BFGS with backtracking line search."""
    (loss, gradient), history = objective(point), deque(maxlen=_MEMORY)
    for _ in range(_MAX_STEPS):
        if not gradient.any():
            break
        step = -_apply_inverse_hessian(gradient, history)
        while (trial := objective(point + step))[
            0
        ] > loss + 1e-4 * gradient @ step and np.abs(step).max() > 1e-9:
            step /= 2
        history.append((step, trial[1] - gradient))
        improvement, point, (loss, gradient) = loss - trial[0], point + step, trial
        if improvement <= _TOLERANCE * loss:
            break
    return point


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the inverse Hessian approximated from ``history`` (L-BFGS two-loop recursion)."""
    if not history:
        return gradient / np.linalg.norm(gradient)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
