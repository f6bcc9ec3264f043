"""A class-balanced random forest. Every tree has its own bootstrap sample and is grown from the root."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from lectern.functions.ratings import RATINGS
from lectern.learning.arrays import expand_ranges
from lectern.learning.ensembles import MAX_ROWS, VOTES, Sample, TreeModel, fit_parts
from lectern.learning.training import TrainingSet
from lectern.learning.trees import MAX_BINS, PACKED_FLAGS, Ensemble, Trees

_CLASSES = len(RATINGS)
# Approximate total number of rows in a batch of trees that are grown together.
_ROWS_PER_BATCH = 100_000

# Histogram cell indices and the per-class statistics of each cell.
_Cells = tuple[np.ndarray, np.ndarray]


def _scatter_add(indices: np.ndarray, values: np.ndarray, *shape: int) -> np.ndarray:
    """Sum ``values`` at their flat ``indices`` into a new array of the given shape."""
    sums = np.zeros(math.prod(shape), complex)
    np.add.at(sums, indices, values)
    return sums.reshape(shape)


def _unique_with_inverse(
    values: np.ndarray, upper_bound: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique values and inverse indices without sorting. All values must be below ``upper_bound``."""
    is_present = np.zeros(upper_bound, bool)
    positions = np.empty(upper_bound, np.int32)
    is_present[values] = True
    distinct = np.flatnonzero(is_present)
    positions[distinct] = np.arange(len(distinct))
    return distinct, positions.take(values).astype(np.intp)


class _TreeLevel:
    """The bootstrapped rows in the ``size`` nodes at one depth. A node's rows stay contiguous and in original order.

    Row statistics are packed as ``weight + 1j * count``, so that one pass sums both.
    """

    def __init__(self, sample: Sample, bootstraps: np.ndarray) -> None:
        self.size = len(bootstraps)
        self._binned = sample.binned
        self._nodes, self._rows = in_bag = np.nonzero(bootstraps)
        self._labels = sample.labels[self._rows].astype(np.uint8)
        counts = bootstraps[in_bag].astype(float)
        classes = self._nodes * _CLASSES + self._labels
        self._tallies = (
            counts * len(sample.labels) / np.bincount(classes, counts)[classes]
            + 1j * counts
        )
        self._packed = [
            col.take(self._rows)
            for col in (*sample.binned.packed_bins, sample.binned.packed_flags)
        ]

    def totals(self) -> np.ndarray:
        """Return the summed statistics per node (row) and class (column)."""
        return _scatter_add(
            self._nodes * _CLASSES + self._labels,
            self._tallies,
            self.size + 1,
            _CLASSES,
        )[:-1]

    def keep(self, is_splittable: np.ndarray) -> None:
        """Keep only the rows of splittable nodes, and partition them so that each node's rows are contiguous."""
        sides = (
            np.append(is_splittable << np.arange(self.size) % 2, 0)
            .astype(np.uint8)
            .take(self._nodes)
        )
        indices = np.concatenate([np.flatnonzero(sides == side) for side in (1, 2)])
        columns = self._nodes, self._rows, self._labels, self._tallies, *self._packed
        self._nodes, self._rows, self._labels, self._tallies, *self._packed = (
            col.take(indices) for col in columns
        )
        self._starts = np.flatnonzero(
            np.append(len(indices) > 0, self._nodes[1:] != self._nodes[:-1])
        )
        self._lined_up, self._lengths = self._nodes.take(self._starts), np.diff(
            self._starts, append=len(indices)
        )

    def draw_features(self, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
        """Sample candidate (node, feature) pairs, ordered by node.

        Each node samples ``sqrt(feature_count)`` features, and continues until at least one is non-constant within the
        node. Only non-constant features are returned, so the cost does not depend on the number of flags.
        """
        (nodes, features), n_features = self._varying(), self._binned.feature_count
        n_varying = np.bincount(nodes)
        n_sampled = np.clip(
            rng.hypergeometric(
                n_varying, n_features - n_varying, math.isqrt(n_features)
            ),
            n_varying > 0,
            None,
        )
        _, positions = expand_ranges(np.cumsum(n_varying) - n_varying, n_sampled)
        selected = np.argsort(nodes + rng.random(len(nodes)) / 2)[positions]
        return nodes[selected], features[selected]

    def histograms(
        self, nodes: np.ndarray, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate pairs' sparse histogram cells and sums, as expected by :func:`_find_best_splits`."""
        flags = features - self._binned.dense_count
        is_packed = (flags >= 0) & (flags < PACKED_FLAGS)
        flag_cells = self._flag_cells(nodes, flags, np.flatnonzero(is_packed))
        chunks = (
            self._coded_cells(nodes, features, np.flatnonzero(~is_packed)),
            *flag_cells,
        )
        cells, stats = map(np.concatenate, zip(*chunks))
        order = np.argsort(cells, kind="stable")
        return cells.take(order), np.vstack([*stats.real.T, sum(stats.imag.T)]).take(
            order, axis=1
        )

    def descend(
        self, nodes: np.ndarray, features: np.ndarray, thresholds: np.ndarray
    ) -> None:
        """Route the rows of split nodes to their children, and all other rows to a trailing sentinel node."""
        children = self._per_row(nodes, 2 * np.arange(len(nodes)), 2 * len(nodes))
        codes = self._binned.codes(self._rows, self._per_row(nodes, features))
        children += codes > self._per_row(nodes, thresholds.astype(np.uint8), MAX_BINS)
        self._nodes, self.size = children, 2 * len(nodes)

    def _per_row(
        self, nodes: np.ndarray, values: np.ndarray, default: int = 0
    ) -> np.ndarray:
        """Expand per-node values to one value per row, using ``default`` for unlisted nodes."""
        lookup = np.full(self.size, default, values.dtype)
        lookup[nodes] = values
        return lookup.take(self._lined_up).repeat(self._lengths)

    def _varying(self) -> np.ndarray:
        """Return the (node, feature) pairs, one per column, where the feature is non-constant within the node."""
        binned = self._binned
        n_features = max(self._binned.feature_count, 1)
        varying_bits = np.zeros((self.size, len(self._packed)), np.uint64)
        for col, packed in zip(varying_bits.T, self._packed):
            any_set, all_set = (
                op.reduceat(packed, self._starts)
                for op in (np.bitwise_or, np.bitwise_and)
            )
            col[self._lined_up] = any_set ^ all_set
        bin_bits, flag_bits = np.hsplit(
            varying_bits.view(np.uint8), [-PACKED_FLAGS // 8]
        )
        nodes, flags = np.divmod(
            np.flatnonzero(np.unpackbits(flag_bits, bitorder="little").view(bool)),
            PACKED_FLAGS,
        )
        pairs = nodes * n_features + flags + binned.dense_count
        if n_features > binned.dense_count + PACKED_FLAGS:
            rows, features = binned.flags_of(self._rows)
            is_unpacked = features >= binned.dense_count + PACKED_FLAGS
            keys, counts = np.unique(
                (self._nodes[rows] * n_features + features)[is_unpacked],
                return_counts=True,
            )
            pairs = np.sort(
                np.append(
                    pairs, keys[counts < np.bincount(self._nodes)[keys // n_features]]
                )
            )
        return np.hstack([np.nonzero(bin_bits), np.divmod(pairs, n_features)])

    def _coded_cells(
        self, nodes: np.ndarray, features: np.ndarray, pairs: np.ndarray
    ) -> _Cells:
        """Build the histogram cells of the given pairs by looking up each row's bin code."""
        runs = np.empty(self.size, np.intp)
        runs[self._lined_up] = np.arange(len(self._lined_up))
        starts, lengths = (
            array.take(runs[nodes[pairs]]) for array in (self._starts, self._lengths)
        )
        pair_indices, row_indices = expand_ranges(starts, lengths)
        codes = self._binned.codes(
            self._rows.take(row_indices), features[pairs].repeat(lengths)
        )
        cells, inverse = _unique_with_inverse(
            pair_indices * MAX_BINS + codes, len(pairs) * MAX_BINS
        )
        class_cells = inverse * _CLASSES + self._labels.take(row_indices)
        stats = _scatter_add(
            class_cells, self._tallies.take(row_indices), len(cells), _CLASSES
        )
        return (
            cells + (pairs - np.arange(len(pairs))).take(cells // MAX_BINS) * MAX_BINS,
            stats,
        )

    def _flag_cells(
        self, nodes: np.ndarray, flags: np.ndarray, pairs: np.ndarray
    ) -> Iterator[_Cells]:
        """Yield the histogram cells of pairs with bit-packed flags. Each pass over the rows tests one bit per node."""
        packed = self._packed[-1]
        unset_cells = self._nodes * (2 * _CLASSES) + 2 * self._labels
        while len(pairs):
            is_first = np.diff(nodes[pairs], prepend=-1) > 0
            batch, pairs = pairs[is_first], pairs[~is_first]
            is_set = (
                packed
                & self._per_row(nodes[batch], 1 << flags[batch].astype(packed.dtype))
                > 0
            )
            stats = _scatter_add(
                unset_cells + is_set, self._tallies, self.size, _CLASSES, 2
            ).take(nodes[batch], axis=0)
            yield from ((batch * MAX_BINS + code, stats[:, :, code]) for code in (0, 1))


def _find_best_splits(
    cells: np.ndarray, sums: np.ndarray, pair_nodes: np.ndarray, min_leaf_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pair index and threshold with the largest Gini impurity decrease for each splittable node.

    A cell is encoded as ``pair * MAX_BINS + code``. ``sums`` holds its per-class weights, followed by its row count.
    """
    pairs, codes = np.divmod(cells, MAX_BINS)
    bounds = np.searchsorted(pairs, np.arange(len(pair_nodes) + 1))
    cumsums = np.zeros((len(sums), len(cells) + 1))
    np.cumsum(sums, axis=1, out=cumsums[:, 1:])
    start = bounds[pairs]
    end = bounds[pairs + 1]
    cum_rows = cumsums[-1]
    splits = np.flatnonzero(
        np.minimum(cum_rows[1:] - cum_rows[start], cum_rows[end] - cum_rows[1:])
        >= min_leaf_rows
    )
    at_split = cumsums.take(splits + 1, axis=1)
    left = at_split - cumsums.take(start[splits], axis=1)
    right = cumsums.take(end[splits], axis=1) - at_split
    purity = sum(
        (side[:-1] ** 2).sum(axis=0) / side[:-1].sum(axis=0) for side in (left, right)
    )
    # Break ties in favor of the most balanced split, which keeps trees shallow on skewed data.
    purity += 1e-7 * np.minimum(left[-1], right[-1])

    nodes = pair_nodes[pairs[splits]]
    max_purity = np.zeros(pair_nodes.max(initial=0) + 1)
    np.maximum.at(max_purity, nodes, purity)
    is_best = purity == max_purity[nodes]
    splits = splits[is_best][np.unique(nodes[is_best], return_index=True)[1]]
    return pairs[splits], (codes[splits] + codes[splits + 1] - 1) // 2


@dataclass(frozen=True)
class RandomForest:
    """A random forest estimator and its hyperparameters.

    Trees have no depth limit. A node becomes a leaf if it is pure, or if no split on its sampled features leaves
    ``min_leaf_rows`` on both sides. Each sub-forest of ``trees_per_grove`` trees bootstraps from its own sample of at
    most about ``max_rows`` reviews.
    """

    trees: int = 300
    min_leaf_rows: int = 2
    seed: int = 42
    bins: int = MAX_BINS
    trees_per_grove: int = 20
    max_rows: int = MAX_ROWS

    def fit(self, training: TrainingSet) -> TreeModel:
        """Train one forest for each fit in the training set."""
        n_parts = -(-self.trees // self.trees_per_grove)
        return fit_parts(
            training, self._grove, VOTES, n_parts, self.bins, self.max_rows, self.seed
        )

    def _grove(self, sample: Sample, part: int) -> Ensemble:
        rng = np.random.default_rng([self.seed, part])
        n_rows = sample.copies.sum()
        n_trees = min(self.trees_per_grove, self.trees - part * self.trees_per_grove)
        bootstraps = rng.multinomial(n_rows, sample.copies / n_rows, n_trees)
        batches = np.array_split(
            bootstraps, min(n_trees, bootstraps.size // _ROWS_PER_BATCH + 1)
        )
        batch_trees, class_probs = zip(
            *(self._grow(sample, batch, rng) for batch in batches)
        )
        trees, offsets = Trees.side_by_side(batch_trees)
        _, roots = expand_ranges(offsets, np.array([len(batch) for batch in batches]))
        return Ensemble(
            sample.edges, trees, roots, np.vstack(class_probs, dtype=np.float32)
        )

    def _grow(
        self, sample: Sample, bootstraps: np.ndarray, rng: np.random.Generator
    ) -> tuple[Trees, np.ndarray]:
        """Grow one tree per bootstrap, level by level, and return the trees with each node's class probabilities."""
        trees = Trees.stumps(len(bootstraps))
        class_probs = []
        level = _TreeLevel(sample, bootstraps)
        while level.size:
            totals = level.totals()
            class_probs.append(totals.real / totals.real.sum(axis=1, keepdims=True))
            level.keep(
                (totals.imag.sum(axis=1) >= 2 * self.min_leaf_rows)
                & (class_probs[-1].max(axis=1) < 1)
            )
            nodes, features = level.draw_features(rng)
            best, thresholds = _find_best_splits(
                *level.histograms(nodes, features), nodes, self.min_leaf_rows
            )
            trees.split(
                nodes[best] + len(trees) - level.size, features[best], thresholds
            )
            level.descend(nodes[best], features[best], thresholds)
        return trees, np.vstack(class_probs)
