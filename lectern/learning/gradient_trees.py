"""Level-wise, histogram-based construction of a single gradient-boosted tree.

A histogram holds three statistics: the gradient sum, the Hessian sum and the row count. It has one slot per bin of each
topic weight, followed by one slot per flag for the rows where that flag is set.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np

from lectern.learning.trees import BinnedRows, Trees

_MIN_GAIN = 1e-7
# Up to this many splits, comparing a whole byte column per split is faster than looking up each row's split.
_COLUMN_SPLITS = 64


@dataclass(frozen=True)
class TreeLimits:
    """Tree growth constraints. ``leaf_penalty`` is the L2 regularization weight on leaf values."""

    max_depth: int
    max_leaves: int | None = None
    min_leaf_rows: int = 1
    min_leaf_curvature: float = 1e-3
    leaf_penalty: float = 0.0


def _build_histograms(
    binned: BinnedRows,
    bins: int,
    row_nodes: np.ndarray,
    target_nodes: np.ndarray,
    stats: Sequence[np.ndarray],
) -> np.ndarray:
    """Aggregate the per-row ``stats`` into a histogram for each target node.

    ``stats`` holds ``gradient + 1j * hessian``, packed so that one pass sums both, and the row counts.
    """
    n_slots = binned.feature_count + binned.dense_count * (bins - 1)
    sums = [np.zeros(len(target_nodes) * n_slots, stat.dtype) for stat in stats]

    def accumulate(
        first_slot: int, cells: np.ndarray, values: Sequence[np.ndarray]
    ) -> None:
        for total, value in zip(sums, values):
            np.add.at(total[first_slot:], cells, value)

    if target_nodes[0] == 0:
        offsets, codes, flag_rows, flag_cells = (
            np.intp(0),
            binned.bins,
            binned.flag_rows,
            binned.flag_features,
        )
    else:
        rows = _rows_in_nodes(row_nodes, target_nodes)
        starts = np.zeros(target_nodes.max() + 1, np.intp)
        starts[target_nodes] = np.arange(len(target_nodes)) * n_slots
        offsets, stats = starts.take(row_nodes.take(rows)), [
            stat.take(rows) for stat in stats
        ]
        packed = (
            words.take(rows).view(np.uint8).reshape(-1, 8)
            for words in binned.packed_bins
        )
        codes = [column for block in packed for column in block.T][: binned.dense_count]
        flag_rows, flag_cells = binned.flags_of(rows)
        flag_cells += offsets.take(flag_rows)
    for feature, feature_codes in enumerate(codes):
        accumulate(feature * bins, offsets + feature_codes, stats)
    accumulate(
        n_slots - binned.feature_count,
        flag_cells,
        [stat.take(flag_rows) for stat in stats],
    )
    return np.array([sums[0].real, sums[0].imag, sums[1]]).reshape(
        -1, len(target_nodes), n_slots
    )


def _rows_in_nodes(row_nodes: np.ndarray, target_nodes: np.ndarray) -> np.ndarray:
    """Return the indices of the rows assigned to any of ``target_nodes``."""
    if len(target_nodes) > _COLUMN_SPLITS:
        return np.flatnonzero(np.isin(row_nodes, target_nodes))
    return np.flatnonzero(
        reduce(np.logical_or, (row_nodes == node for node in target_nodes.tolist()))
    )


def _route_to_children(
    binned: BinnedRows, tree: Trees, row_nodes: np.ndarray, split_nodes: np.ndarray
) -> np.ndarray:
    """Route the rows in ``split_nodes`` to their children, and return the updated node of every row."""
    if len(split_nodes) > _COLUMN_SPLITS:
        return tree.step(binned, np.arange(len(row_nodes)), row_nodes)
    row_nodes = row_nodes.astype(np.min_scalar_type(len(tree)))
    for node in split_nodes.tolist():
        goes_right = binned.column(tree.feature[node]) > tree.threshold[node]
        child_offsets = goes_right.view(np.uint8) + row_nodes.dtype.type(
            tree.left[node] - node
        )
        row_nodes += (row_nodes == node).view(np.uint8) * child_offsets
    return row_nodes


class _TreeBuilder:
    """Builds a tree level by level. ``wanted`` lists the nodes that need histograms next, and is empty when done."""

    def __init__(
        self,
        limits: TreeLimits,
        dense_count: int,
        bins: int,
        feature_mask: np.ndarray,
        totals: np.ndarray,
    ) -> None:
        self.shape = Trees.stumps(1)
        self.depth = 0
        self.wanted = np.zeros(1, np.intp)
        self._limits = limits
        self._bins = bins
        self._dense_slots = dense_count * bins
        features = np.arange(len(feature_mask))
        self._slot_features = features.repeat(np.where(features < dense_count, bins, 1))
        self._allowed = feature_mask[self._slot_features]
        self._parents = np.zeros(1, np.intp)
        self._gains: dict[int, float] = {}
        self._totals = totals[:, None]
        self._parent_sums = None

    def extend(self, histograms: np.ndarray) -> np.ndarray:
        """Grow a level from ``histograms[statistic, wanted node, slot]``, and return the nodes that were split."""
        nodes, sums = self._with_siblings(self._accumulate(histograms))
        totals = self._totals[:, nodes, None]
        complement = totals - sums
        child_min = np.minimum(sums[1:], complement[1:])
        is_valid = (child_min[0] >= self._limits.min_leaf_curvature) & (
            child_min[1] >= self._limits.min_leaf_rows
        )
        gains = (self._worth(sums) + self._worth(complement) - self._worth(totals)) * (
            is_valid & self._allowed
        )
        # Round to single precision so that summation order does not break ties between equally good splits.
        gains = gains.astype(np.float32)
        selected = self._choose(nodes, gains.max(axis=1))
        nodes = nodes[selected]
        slots = gains[selected].argmax(axis=1)

        # Bin slots hold the left child's sums; flag slots hold the right child's.
        is_bin = slots < self._dense_slots
        sides = np.stack(
            [sums[:, selected, slots], complement[:, selected, slots]], axis=2
        )
        child_sums = np.where(is_bin[:, None], sides, sides[:, :, ::-1])
        left_ids = self.shape.split(
            nodes, self._slot_features[slots], slots % self._bins * is_bin
        )
        self._totals = np.hstack([self._totals, child_sums.reshape(3, -1)])
        self._parents = np.concatenate([self._parents, nodes.repeat(2)])
        self._parent_sums = sums[:, selected]
        self.depth += 1
        self.wanted = (
            left_ids + child_sums[2].argmin(axis=1)
            if self.depth < self._limits.max_depth
            else left_ids[:0]
        )
        return nodes

    def values(self) -> np.ndarray:
        """Return the Newton step of each node. Descendants of a pruned node inherit its value."""
        values = -self._totals[0] / self._damped_curvature(self._totals)
        for node in np.flatnonzero(self.shape.is_leaf()[self._parents]):
            values[node] = values[self._parents[node]]
        return values

    def _damped_curvature(self, sums: np.ndarray) -> np.ndarray:
        return np.maximum(sums[1] + self._limits.leaf_penalty, 1e-12)

    def _worth(self, sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / self._damped_curvature(sums)

    def _accumulate(self, histograms: np.ndarray) -> np.ndarray:
        bins = histograms[:, :, : self._dense_slots]
        cumsums = bins.reshape(-1, self._bins).cumsum(axis=1).reshape(bins.shape)
        return np.concatenate([cumsums, histograms[:, :, self._dense_slots :]], axis=2)

    def _with_siblings(self, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Add each node's sibling by histogram subtraction from the parent, so only the smaller child is scanned."""
        if self.depth == 0:
            return self.wanted, sums
        siblings = 2 * self.shape.left[self._parents[self.wanted]] + 1 - self.wanted
        return np.concatenate([self.wanted, siblings]), np.concatenate(
            [sums, self._parent_sums - sums], axis=1
        )

    def _choose(self, nodes: np.ndarray, gains: np.ndarray) -> np.ndarray:
        """Return the indices into ``nodes`` of the nodes to split.

        With a leaf limit, this simulates best-first (leaf-wise) growth using the gains known so far. A high-gain deep
        split can therefore cause an earlier, lower-gain split to be pruned.
        """
        candidates = np.flatnonzero(gains > _MIN_GAIN)
        max_leaves = self._limits.max_leaves
        if max_leaves is None:
            return candidates
        self._gains.update(zip(nodes[candidates].tolist(), gains[candidates].tolist()))
        is_split = np.zeros(len(self.shape), bool)
        left_ids = self.shape.left.tolist()
        leaves = [0] if self._gains else []
        for _ in range(max_leaves - 1):
            if not leaves:
                break
            best = max(leaves, key=self._gains.get)
            leaves.remove(best)
            is_split[best] = True
            if left_ids[best] != best:
                leaves += filter(self._gains.get, (left_ids[best], left_ids[best] + 1))
        self.shape.prune(np.flatnonzero(~is_split))
        return np.flatnonzero(is_split[nodes])


def grow_tree(
    binned: BinnedRows,
    stats: np.ndarray,
    limits: TreeLimits,
    bins: int,
    feature_mask: np.ndarray,
) -> tuple[Trees, np.ndarray, np.ndarray]:
    """Grow a tree from per-row ``stats``, and return it with each node's Newton step and each row's node."""
    builder = _TreeBuilder(
        limits, binned.dense_count, bins, feature_mask, stats.sum(axis=1)
    )
    row_nodes = np.zeros(len(binned), np.uint8)
    packed_stats = (stats[0] + 1j * stats[1], stats[2])
    while len(builder.wanted):
        split_nodes = builder.extend(
            _build_histograms(binned, bins, row_nodes, builder.wanted, packed_stats)
        )
        row_nodes = _route_to_children(binned, builder.shape, row_nodes, split_nodes)
    return builder.shape, builder.values(), row_nodes
