"""Fit small classifiers on a bounded sample of labelled rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MAX_STEPS = 200


def hash_sample(df: DataFrame, key: Column, expected_rows: int) -> DataFrame:
    """Deterministically sample about ``expected_rows`` rows by hashing ``key``. Return all rows if there are fewer."""
    fraction = expected_rows / max(df.count(), 1)
    return df.filter(F.shiftrightunsigned(F.xxhash64(key), 1) < fraction * 2.0**63)


def fit_logistic(
    features: np.ndarray, prior: np.ndarray, reg_param: float
) -> np.ndarray:
    """Return the weights ``w`` that minimise ``mean(log(1 + exp(-features @ w))) + reg_param / 2 * |w - prior|^2``.

    Each row of ``features`` should receive a positive score: it is either an example multiplied by the sign of its
    label, or the difference between a preferred and a rejected example. Empty input returns the prior. Uses Newton's
    method with a backtracking line search that halves each step until it lowers the loss.
    """

    def loss(weights: np.ndarray) -> float:
        return np.logaddexp(
            0, -(features @ weights)
        ).sum() / num_rows + reg_param / 2 * np.sum((weights - prior) ** 2)

    num_rows, weights = max(len(features), 1), prior
    for _ in range(_MAX_STEPS):
        p_error = np.exp(-np.logaddexp(0, features @ weights))
        gradient = reg_param * (weights - prior) - p_error @ features / num_rows
        hessian = (
            features.T * (p_error * (1 - p_error))
        ) @ features / num_rows + reg_param * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        if gradient @ step < 1e-12:
            return weights
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
    raise ArithmeticError(f"The logistic fit did not converge in {_MAX_STEPS} steps.")
