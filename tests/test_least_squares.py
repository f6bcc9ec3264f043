"""Test the accuracy of non-negative least squares and the number of linear solves it needs."""

import numpy as np
import pytest

from lectern.learning import least_squares


def test_nnls_with_distinct_topics_is_exact_after_about_one_solve_per_document(
    monkeypatch,
):
    rng = np.random.default_rng(0)
    topics = rng.random((10, 400)) ** 8
    documents = rng.random((5000, 400)) < 0.1
    gram = topics @ topics.T
    products = topics @ documents.T
    original_solve = least_squares._solve_on_support
    solve_counts = []

    def spy_solve(gram, support, products):
        solve_counts.append(len(support))
        return original_solve(gram, support, products)

    monkeypatch.setattr(least_squares, "_solve_on_support", spy_solve)
    weights = least_squares.nonnegative_least_squares(gram, products)
    negative_gradient = products - gram @ weights
    assert weights.min() == 0 and negative_gradient.max() < 1e-12
    assert negative_gradient[weights > 0] == pytest.approx(0, abs=1e-12)
    assert sum(solve_counts) < 1.1 * len(documents)
