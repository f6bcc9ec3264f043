"""Newton's method for minimizing a summed loss plus an L2 penalty, for any number of features.

The full Hessian is never materialized. Conjugate gradients need only Hessian-vector products, and are preconditioned
with the Hessian block of the *leading* columns and the diagonal for the rest. If all columns are leading, the
preconditioner gives the exact Newton step and conjugate gradients are skipped.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Generator
from typing import NamedTuple

import numpy as np

from lectern.learning.losses import Loss

# Keeps the Hessian invertible: softmax intercepts are shift-invariant, and those of absent ratings have zero curvature.
_DAMPING = 1e-8
_RESIDUAL_TOLERANCE = 1e-3


class EvaluationRequest(NamedTuple):
    """An aggregation at ``point``: the Hessian times ``direction`` if given, otherwise the loss and its derivatives."""

    point: np.ndarray
    direction: np.ndarray | None = None


class Solution(NamedTuple):
    """The coefficients of each decision function, intercept first, and whether the solver converged."""

    coefficients: np.ndarray
    converged: bool


def _build_preconditioner(
    loss: Loss, leading_cols: np.ndarray, triangles: np.ndarray, diagonal: np.ndarray
) -> Callable[[np.ndarray], np.ndarray]:
    blocks = np.zeros((loss.functions, len(leading_cols)) * 2)
    rows, cols = np.tril_indices(len(leading_cols))
    for i, j, triangle in zip(*loss.pairs, triangles.reshape(-1, len(rows))):
        blocks[i, rows, j, cols] = blocks[i, cols, j, rows] = triangle
        blocks[j, :, i, :] = blocks[i, :, j, :]
    hessian = blocks.reshape(loss.functions * len(leading_cols), -1)
    np.fill_diagonal(hessian, diagonal[:, leading_cols].ravel() * (1 + 1e-12))

    def precondition(residual: np.ndarray) -> np.ndarray:
        result = residual / diagonal
        result[:, leading_cols] = np.linalg.solve(
            hessian, residual[:, leading_cols].ravel()
        ).reshape(loss.functions, -1)
        return result

    return precondition


def _conjugate_gradients(
    point: np.ndarray,
    gradient: np.ndarray,
    penalty: np.ndarray,
    precondition: Callable[[np.ndarray], np.ndarray],
) -> Generator[EvaluationRequest, np.ndarray, np.ndarray]:
    step = np.zeros_like(point)
    residual = gradient
    direction = precondition(gradient)
    initial_sq_norm = sq_norm = np.vdot(residual, direction)
    for _ in range(point.size):
        if sq_norm <= _RESIDUAL_TOLERANCE * initial_sq_norm:
            break
        hessian_product = (yield EvaluationRequest(point, direction)) + (
            penalty + _DAMPING
        ) * direction
        step_size = sq_norm / np.vdot(direction, hessian_product)
        step = step + step_size * direction
        residual = residual - step_size * hessian_product
        preconditioned = precondition(residual)
        prev_sq_norm = sq_norm
        sq_norm = np.vdot(residual, preconditioned)
        direction = preconditioned + sq_norm / prev_sq_norm * direction
    return step


def minimize(
    loss: Loss,
    start: np.ndarray,
    leading_cols: np.ndarray,
    tolerance: float,
    max_iter: int,
    max_delta: np.ndarray,
) -> Generator[EvaluationRequest, np.ndarray, Solution]:
    """Minimize the objective by yielding requests and receiving their sums, so that many models can share each scan.

    Steps are scaled so that no column's coefficients change by more than its ``max_delta``, and halved if the objective
    increases. The solver converges when a step's predicted decrease is below ``tolerance``.
    """
    penalty = np.ones_like(start)
    penalty[:, 0] = loss.penalizes_intercept
    point = start
    best_point = start
    best_objective = math.inf
    for _ in range(max_iter):
        sums = yield EvaluationRequest(point)
        [total_loss], loss_gradient, diagonal, triangles = np.split(
            sums, np.cumsum([1, point.size, point.size])
        )
        objective = total_loss + np.vdot(penalty, point**2) / 2
        if objective > best_objective * (1 + 1e-13):
            point = (point + best_point) / 2
            if np.abs(point - best_point).max() < 1e-9:
                return Solution(best_point, True)
            continue
        best_point, best_objective = point, objective
        gradient = loss_gradient.reshape(point.shape) + penalty * point
        solve = _build_preconditioner(
            loss,
            leading_cols,
            triangles,
            diagonal.reshape(point.shape) + penalty + _DAMPING,
        )
        is_exact = len(leading_cols) == point.shape[1]
        step = (
            solve(gradient)
            if is_exact
            else (yield from _conjugate_gradients(point, gradient, penalty, solve))
        )
        point = point - step / max(1, np.abs(step / max_delta).max())
        if np.vdot(step, gradient) < tolerance + 1e-12 * objective:
            return Solution(point, True)
    return Solution(best_point, False)
