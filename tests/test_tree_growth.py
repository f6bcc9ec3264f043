"""Test single-tree growth: the fitted leaf values and the number of per-row feature lookups."""

import numpy as np
import pyarrow as pa
import pytest

from lectern.learning.arrays import to_lists
from lectern.learning.ensembles import Sample
from lectern.learning.forest import RandomForest
from lectern.learning.gradient_trees import TreeLimits, grow_tree
from lectern.learning.trees import BinnedRows, quantile_edges

ROWS, BINS = 3000, 64


def generate_training_data(topics, flag_count):
    """Generate a sample whose labels depend on the topic weights and the first and last flags."""
    rng = np.random.default_rng(1)
    dense = rng.random((ROWS, topics))
    flags = rng.random((ROWS, flag_count)) < 0.2
    labels = (
        dense.sum(axis=1) + flags[:, 0] + 2 * flags[:, -1] + rng.random(ROWS)
    ).astype(int) % 5
    edges = quantile_edges(dense, BINS)
    flag_indices = pa.array(list(map(np.flatnonzero, flags)))
    binned = BinnedRows(to_lists(dense), flag_indices, flag_count, edges)
    return Sample(binned, edges, np.arange(ROWS), labels, np.ones(ROWS, int))


def traverse_tree(tree, binned):
    """Return the leaf index of each row and the total number of traversal steps across all rows."""
    nodes, steps = np.zeros(ROWS, np.intp), 0
    while active_count := np.count_nonzero(~tree.is_leaf()[nodes]):
        nodes = tree.step(binned, np.arange(ROWS), nodes)
        steps = steps + active_count
    return nodes, steps


@pytest.fixture
def lookups(monkeypatch):
    lookup_sizes = []
    original_codes = BinnedRows.codes

    def spy_codes(binned, rows, features):
        lookup_sizes.append(len(rows))
        return original_codes(binned, rows, features)

    monkeypatch.setattr(BinnedRows, "codes", spy_codes)
    return lookup_sizes


def test_forest_evaluates_flag_splits_without_per_row_lookups(lookups):
    sample = generate_training_data(topics=5, flag_count=27)
    tree, _ = RandomForest()._grow(
        sample, np.ones((1, ROWS), int), np.random.default_rng(2)
    )
    assert sum(lookups) < 2.5 * traverse_tree(tree, sample.binned)[1]


@pytest.mark.parametrize("topics, flag_count", [(0, 8), (5, 64), (10, 200)])
def test_forest_leaf_values_match_balanced_class_proportions(topics, flag_count):
    sample = generate_training_data(topics, flag_count)
    rng = np.random.default_rng(2)
    counts = rng.poisson(1, ROWS)
    tree, leaf_values = RandomForest()._grow(sample, counts[None], rng)
    (leaves, _), weights, is_leaf = (
        traverse_tree(tree, sample.binned),
        np.zeros_like(leaf_values),
        tree.is_leaf(),
    )
    np.add.at(
        weights,
        (leaves, sample.labels),
        counts / np.bincount(sample.labels, counts)[sample.labels],
    )
    assert leaf_values[is_leaf] == pytest.approx(
        weights[is_leaf] / weights[is_leaf].sum(axis=1, keepdims=True)
    )
    assert np.bincount(leaves, counts)[is_leaf].min() >= 2
    assert {topics, topics + flag_count - 1} <= set(tree.feature[~is_leaf])


def compute_initial_gradient_stats(sample):
    return np.array([0.2 - (sample.labels == 2), np.full(ROWS, 0.16), np.ones(ROWS)])


def test_shallow_boosted_tree_partitions_rows_without_per_row_lookups(lookups):
    sample = generate_training_data(topics=5, flag_count=27)
    tree, _, _ = grow_tree(
        sample.binned,
        compute_initial_gradient_stats(sample),
        TreeLimits(max_depth=6),
        BINS,
        np.ones(32, bool),
    )
    assert len(tree) > 20
    assert not lookups


@pytest.mark.parametrize(
    "topics, flag_count, depth", [(0, 200, 6), (1, 200, 6), (10, 27, 40)]
)
@pytest.mark.parametrize("column_splits", [2, 64])
def test_boosted_leaf_values_match_newton_step(
    topics, flag_count, depth, column_splits, monkeypatch
):
    monkeypatch.setattr("lectern.learning.gradient_trees._COLUMN_SPLITS", column_splits)
    sample = generate_training_data(topics, flag_count)
    feature_mask = np.ones(topics + flag_count, bool)
    gradients, hessians, _ = stats = compute_initial_gradient_stats(sample)
    tree, leaf_values, row_leaves = grow_tree(
        sample.binned, stats, TreeLimits(max_depth=depth), BINS, feature_mask
    )
    leaves, _ = traverse_tree(tree, sample.binned)
    assert row_leaves.tolist() == leaves.tolist()
    expected = (
        -np.bincount(leaves, gradients)[leaves] / np.bincount(leaves, hessians)[leaves]
    )
    assert leaf_values[leaves] == pytest.approx(expected, abs=1e-9)
