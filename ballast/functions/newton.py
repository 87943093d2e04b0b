"""Newton's method for unregularized logistic regression, split into aggregation and update steps.

:func:`compute_loss_stats` sums over rows, so it can be computed on each partition of a group and the
results added together. :func:`newton_step` uses the totals to compute the next solver state.
"""

from __future__ import annotations

import sys
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so executors need NumPy and PyArrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class NewtonState(NamedTuple):
    """Solver state: trial weights (intercept first), the best weights and their mean loss, and a convergence flag."""

    trial: np.ndarray
    best: np.ndarray
    best_loss: float
    converged: bool


def init_state(n_features: int) -> NewtonState:
    """Return the initial state, whose zero weights predict a probability of 0.5 for every row."""
    return NewtonState(
        np.zeros(n_features + 1), np.zeros(n_features + 1), np.inf, False
    )


def stack_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack a column of equal-length arrays into a matrix with one row per array."""
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def loss_stats_size(n_features: int) -> int:
    """Return the length of the vector produced by :func:`compute_loss_stats`."""
    return 2 + (n_features + 1) + (n_features + 1) ** 2


def compute_loss_stats(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the row count and the summed loss, gradient and Hessian as one flat vector."""
    design = np.column_stack([np.ones(len(labels)), features])
    margin = design @ weights
    probability = np.exp(-np.logaddexp(0, -margin))
    loss = np.logaddexp(0, margin * (1 - 2 * labels)).sum()
    gradient = design.T @ (probability - labels)
    hessian = (design.T * (probability * (1 - probability))) @ design
    return np.concatenate([[len(labels), loss], gradient, hessian.ravel()])


def newton_step(
    state: NewtonState, loss_stats: np.ndarray, tolerance: float
) -> NewtonState:
    """Return the next solver state, given loss statistics summed over all rows at ``state.trial``."""
    n_weights = len(state.trial)
    loss = loss_stats[1] / loss_stats[0]
    converged = bool(abs(state.best_loss - loss) <= tolerance)
    if not loss <= state.best_loss:
        return state._replace(trial=(state.trial + state.best) / 2, converged=converged)
    # Use least squares because collinear features make the Hessian singular.
    step = np.linalg.lstsq(
        loss_stats[2 + n_weights :].reshape(n_weights, n_weights),
        loss_stats[2 : 2 + n_weights],
        1e-12,
    )[0]
    return NewtonState(state.trial - step, state.trial, loss, converged)


def solve(
    features: np.ndarray, labels: np.ndarray, max_iter: int, tolerance: float
) -> np.ndarray:
    """Fit the model on in-memory data and return its weights."""
    state = init_state(features.shape[1])
    for _ in range(max_iter):
        state = newton_step(
            state, compute_loss_stats(features, labels, state.trial), tolerance
        )
        if state.converged:
            break
    return state.best
