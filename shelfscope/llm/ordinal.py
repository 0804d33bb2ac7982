"""Cumulative-link ordinal regression (McCullagh, 1980) on a sparse matrix.

All grades share one linear score ``x @ weights``. The probability that the grade is at most ``k``
is the logistic function of ``thresholds[k] - score``.
"""

import warnings
from collections import deque
from collections.abc import Callable

import numpy as np

_TOLERANCE = 1e-6
_MAX_ITERATIONS = 2000
_LBFGS_HISTORY_SIZE = 10


def _logistic(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def grade_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return the probability of each grade, with one row per score."""
    return np.diff(_logistic(thresholds - scores[:, None]), prepend=0, append=1)


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], x: np.ndarray
) -> np.ndarray:
    """Run L-BFGS with a backtracking line search until the gradient is within tolerance."""
    loss, grad = objective(x)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(_MAX_ITERATIONS):
        if np.abs(grad).max() < _TOLERANCE:
            return x
        direction, alphas = -grad, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            step, grad_diff = history[-1]
            direction *= step @ grad_diff / (grad_diff @ grad_diff)
        for (step, grad_diff), alpha in zip(history, reversed(alphas), strict=True):
            direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
        while (trial := objective(x + direction))[0] > loss + 1e-4 * grad @ direction:
            direction /= 2
        if direction @ (trial[1] - grad) > 0:
            history.append((direction, trial[1] - grad))
        x, (loss, grad) = x + direction, trial
    warnings.warn(
        f"The ordinal regression did not converge in {_MAX_ITERATIONS} steps",
        stacklevel=2,
    )
    return x


def fit_ordinal(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    grades: np.ndarray,
    ridge: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weights and ascending thresholds that maximize the penalized likelihood.

    Args:
        rows, columns, values: nonzero entries of the feature matrix, in COO format.
        grades: zero-based grade of each row. Must cover at least two grades, with no gaps.
        ridge: L2 regularization strength for the weights.
    """
    num_thresholds = grades.max()
    num_features = columns.max(initial=-1) + 1

    def loss_and_grad(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        thresholds, weights = np.split(parameters, [num_thresholds])
        if (np.diff(thresholds) <= 0).any():
            return np.inf, parameters
        scores = np.bincount(rows, values * weights[columns], len(grades))
        edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
        lower = edges[grades] - scores
        upper = edges[grades + 1] - scores
        # Express the difference of two logistic functions as a product to avoid underflow.
        gap_factor = -np.expm1(-np.diff(edges))[grades]
        loss = np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(gap_factor)
        grad_upper = -_logistic(-upper) - (1 - gap_factor) / gap_factor
        grad_lower = _logistic(lower) + (1 - gap_factor) / gap_factor
        grad_thresholds = (
            np.bincount(grades, grad_upper)[:-1] + np.bincount(grades, grad_lower)[1:]
        )
        neg_grad_weights = np.bincount(
            columns, values * (grad_upper + grad_lower)[rows], num_features
        )
        total_loss = loss.sum() + ridge * weights @ weights / 2
        grad = np.concatenate([grad_thresholds, ridge * weights - neg_grad_weights])
        return total_loss / len(grades), grad / len(grades)

    cdf = np.cumsum(np.bincount(grades))[:-1] / len(grades)
    solution = _minimize(
        loss_and_grad, np.concatenate([np.log(cdf / (1 - cdf)), np.zeros(num_features)])
    )
    return solution[num_thresholds:], solution[:num_thresholds]
