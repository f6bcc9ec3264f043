"""Non-negative least squares (NNLS), vectorized over a batch of right-hand sides."""

from __future__ import annotations

import numpy as np

_TOLERANCE = 1e-13
_WELL_SEPARATED = 0.25
_SWEEPS = 12
# Unknowns per coordinate descent batch, sized to stay in the CPU cache across all sweeps.
_SWEEP_BATCH_CELLS = 32_768


def _solve_on_support(
    gram: np.ndarray, support: np.ndarray, products: np.ndarray
) -> np.ndarray:
    """Solve each row's normal equations for its free variables. Rows with equal support share one inverse."""
    packed = np.packbits(support, axis=1)
    key_dtype = f"u{packed.shape[1]}" if packed.shape[1] <= 2 else f"V{packed.shape[1]}"
    _, first_rows, pattern_ids = np.unique(
        packed.view(key_dtype).ravel(), return_index=True, return_inverse=True
    )
    support_mask = support[first_rows, :, None] & support[first_rows, None, :]
    systems = np.where(support_mask, gram, np.eye(len(gram)))
    try:
        inverses = np.linalg.inv(systems)
    except np.linalg.LinAlgError:
        inverses = np.linalg.pinv(systems, hermitian=True)
    return np.einsum("nij,nj->ni", (inverses * support_mask)[pattern_ids], products)


def _is_well_separated(gram: np.ndarray) -> bool:
    norms = np.sqrt(np.diag(gram))
    return (
        norms.all()
        and np.linalg.eigvalsh(gram / np.outer(norms, norms))[0] >= _WELL_SEPARATED
    )


def _coordinate_descent(gram: np.ndarray, products: np.ndarray) -> np.ndarray:
    sq_norms, results = np.diag(gram)[:, None], []
    couplings = gram / sq_norms - np.eye(len(gram))
    for batch in np.array_split(
        products, products.size // _SWEEP_BATCH_CELLS + 1, axis=1
    ):
        solutions = np.zeros(batch.shape)
        buffer = np.empty(batch.shape[1])
        zeros = np.zeros(batch.shape[1])
        for coupling, scaled_rhs, solution in (
            list(zip(couplings, batch / sq_norms, solutions)) * _SWEEPS
        ):
            np.subtract(scaled_rhs, np.dot(coupling, solutions, out=buffer), out=buffer)
            np.maximum(buffer, zeros, out=solution)
        results.append(solutions)
    return np.hstack(results)


def nonnegative_least_squares(gram: np.ndarray, products: np.ndarray) -> np.ndarray:
    """For each column ``b`` of ``products``, return the exact ``w >= 0`` that minimizes ``w @ gram @ w - 2 * w @ b``.

    Uses the Lawson-Hanson active-set method. A variable is freed only if that lowers the error, so duplicate or zero
    basis vectors are safe. If the basis is well conditioned, the solver is warm-started from the support found by
    coordinate descent and rarely needs a second iteration.
    """
    rhs = np.ascontiguousarray(products.T)
    solutions = np.zeros_like(rhs)
    rows = np.arange(len(rhs))
    current = (
        _coordinate_descent(gram, products).T.copy()
        if _is_well_separated(gram)
        else solutions.copy()
    )
    free = current * np.diag(gram) > _TOLERANCE * np.abs(products).max(axis=0)[:, None]
    current = current * free
    is_feasible = ~free.any(axis=1)
    for _ in range(10 * len(gram) + 10):
        neg_gradient = np.where(free, 0, rhs - current @ gram)
        entering = neg_gradient.argmax(axis=1)
        expands_support = is_feasible & (
            neg_gradient.max(axis=1) > _TOLERANCE * np.abs(rhs).max(axis=1)
        )
        free[expands_support, entering[expands_support]] = True
        unsolved = expands_support | ~is_feasible
        if not unsolved.any():
            break
        rows = rows[unsolved]
        rhs = rhs[unsolved]
        current = current[unsolved]
        free = free[unsolved]

        trial = _solve_on_support(gram, free, rhs)
        is_negative = free & (trial < 0)
        step_limits = np.divide(
            current, current - trial, out=np.ones_like(trial), where=is_negative
        )
        step = step_limits.min(axis=1, keepdims=True)
        is_feasible = ~is_negative.any(axis=1)
        free &= ~(is_negative & (step_limits <= step))
        current = np.where(
            is_feasible[:, None],
            trial,
            np.maximum(current + step * (trial - current), 0) * free,
        )
        solutions[rows] = current
    return solutions.T + 0.0


def approximate_nnls(gram: np.ndarray, products: np.ndarray) -> np.ndarray:
    """Approximate :func:`nonnegative_least_squares` for use in an inner training loop.

    Uses a few much cheaper coordinate descent sweeps if the basis is well conditioned, and the exact solver otherwise.
    """
    solve = (
        _coordinate_descent if _is_well_separated(gram) else nonnegative_least_squares
    )
    return solve(gram, products)
