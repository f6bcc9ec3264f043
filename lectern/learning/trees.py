"""Decision trees stored as flat arrays, operating on binned topic weights and sparse binary flags."""

from __future__ import annotations

import io
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa

from lectern.learning.arrays import expand_ranges, parent_indices, to_matrix

MAX_BINS = 255
# Number of flags per row that are also packed into an integer bitmask.
PACKED_FLAGS = 64

_LEAF_THRESHOLD = np.iinfo(np.uint8).max
# Number of features stored in a dense matrix. Flags beyond this are found by binary search over the set flags.
_MATRIX_WIDTH = 128
_SCORING_CELLS = 40_000
_TRAVERSAL_BATCH_ROWS = 16_000
_FEATURE_BITS = 24
# Maximum number of leaves per tree that fit in a single leaf bitmask.
_MASK_BITS = 64


def quantile_edges(dense: np.ndarray, bins: int) -> np.ndarray:
    """Return ``bins - 1`` ascending quantile edges per column, midway between values and padded with infinity."""
    if not 2 <= bins <= MAX_BINS:
        raise ValueError(f"There must be from 2 to {MAX_BINS} bins.")
    edges = np.full((dense.shape[1], bins - 1), np.inf)
    for column_edges, column in zip(edges, np.sort(dense.T.round(9))):
        values = np.unique(column)
        lower_values = (
            values
            if len(values) <= bins
            else np.unique(column[np.arange(1, bins) * len(column) // bins])
        )
        upper_indices = (
            np.searchsorted(values, lower_values[lower_values < values[-1]]) + 1
        )
        column_edges[: len(upper_indices)] = (
            values[upper_indices - 1] + values[upper_indices]
        ) / 2
    return edges


class BinnedRows:
    """A batch of features encoded as uint8 codes: the bin of each topic weight, followed by 0 or 1 for each flag.

    ``bins`` holds the topic weight codes, with shape (topic weights, rows).
    """

    def __init__(
        self, dense: pa.Array, flags: pa.Array, flag_count: int, edges: np.ndarray
    ) -> None:
        self.dense_count = len(edges)
        self.feature_count = len(edges) + flag_count
        self._codes = np.zeros(
            (len(dense), max(len(edges), min(self.feature_count, _MATRIX_WIDTH), 1)),
            np.uint8,
        )
        self.bins = np.array(
            list(map(np.searchsorted, edges, to_matrix(dense).T)), np.uint8
        ).reshape(-1, len(dense))
        self._codes[:, : len(edges)] = self.bins.T
        self._flag_counts = flags.value_lengths().to_numpy().astype(np.intp)
        self._flag_starts = np.cumsum(self._flag_counts) - self._flag_counts
        self.flag_rows = parent_indices(self._flag_counts)
        self.flag_features = flags.flatten().to_numpy().astype(np.intp) + len(edges)
        in_matrix = self.flag_features < self._codes.shape[1]
        self._codes[self.flag_rows[in_matrix], self.flag_features[in_matrix]] = 1
        self._set_cells = np.append(
            -1, self.flag_rows * self.feature_count + self.flag_features
        )

    def __len__(self) -> int:
        return len(self._codes)

    @cached_property
    def packed_bins(self) -> np.ndarray:
        """The bins packed eight topic weights per uint64, with shape (groups of eight, rows)."""
        return (
            np.pad(self.bins.T.copy(), [(0, 0), (0, -self.dense_count % 8)])
            .view(np.uint64)
            .T.copy()
        )

    @cached_property
    def packed_flags(self) -> np.ndarray:
        """The first ``PACKED_FLAGS`` flags of each row as an integer bitmask."""
        flags = self.flag_features - self.dense_count
        packed = np.zeros(len(self), np.uint64)
        in_range = flags < PACKED_FLAGS
        np.bitwise_or.at(
            packed, self.flag_rows[in_range], 1 << flags[in_range].astype(np.uint64)
        )
        return packed.astype(np.min_scalar_type(packed.max(initial=0)))

    def byte_codes(self) -> np.ndarray:
        """Return ``bins`` followed by the flags in the dense matrix, packed eight per byte."""
        return np.vstack(
            [
                self.bins,
                np.packbits(
                    self._codes[:, self.dense_count :], axis=1, bitorder="little"
                ).T,
            ]
        )

    def codes(self, rows: np.ndarray, features: np.ndarray) -> np.ndarray:
        """Return the code for each (row, feature) pair."""
        width = self._codes.shape[1]
        flat_indices = rows * width
        flat_indices += features
        codes = self._codes.take(flat_indices, mode="clip")
        if width < self.feature_count:
            sparse_indices = np.flatnonzero(features >= width)
            cells = rows[sparse_indices] * self.feature_count + features[sparse_indices]
            codes[sparse_indices] = (
                self._set_cells.take(
                    np.searchsorted(self._set_cells, cells), mode="clip"
                )
                == cells
            )
        return codes

    def column(self, feature: int) -> np.ndarray:
        """Return every row's code for one feature."""
        if feature < len(self._columns):
            return self._columns[feature]
        codes = np.zeros(len(self), np.uint8)
        codes[self.flag_rows[self.flag_features == feature]] = 1
        return codes

    @cached_property
    def _columns(self) -> np.ndarray:
        return self._codes.T.copy()

    def flags_of(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the position within ``rows`` and the feature index of each flag set in those rows."""
        row_positions, entries = expand_ranges(
            self._flag_starts.take(rows), self._flag_counts.take(rows)
        )
        return row_positions, self.flag_features.take(entries)


@dataclass
class Trees:
    """Flat node arrays for any number of trees.

    A row moves from a node to ``left`` if its code for ``feature`` is at most ``threshold``, and otherwise to
    ``left + 1``. Leaves point to themselves, so rows at different depths can advance in one vectorized step.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    packed: np.ndarray | None = None

    @classmethod
    def stumps(cls, count: int) -> Trees:
        """Create ``count`` single-node trees."""
        return cls(
            np.zeros(count, np.intp),
            np.full(count, _LEAF_THRESHOLD, np.uint8),
            np.arange(count),
        )

    @classmethod
    def side_by_side(cls, parts: list[Trees]) -> tuple[Trees, np.ndarray]:
        """Concatenate the nodes of all parts and return them with each part's start offset."""
        offsets = np.cumsum([0, *map(len, parts)])[:-1]
        shifted = (
            (part.feature, part.threshold, part.left + offset)
            for part, offset in zip(parts, offsets)
        )
        return cls(*map(np.concatenate, zip(*shifted))), offsets

    def __len__(self) -> int:
        return len(self.left)

    def is_leaf(self) -> np.ndarray:
        """Return a boolean mask of the leaf nodes."""
        return self.threshold == _LEAF_THRESHOLD

    def split(
        self, nodes: np.ndarray, features: np.ndarray, thresholds: np.ndarray
    ) -> np.ndarray:
        """Split each given leaf into two children, appended in order, and return the left children."""
        children = np.arange(len(self), len(self) + 2 * len(nodes))
        self.feature = np.concatenate([self.feature, np.zeros(len(children), np.intp)])
        self.threshold = np.concatenate(
            [self.threshold, np.full(len(children), _LEAF_THRESHOLD, np.uint8)]
        )
        self.left = np.concatenate([self.left, children])
        self.feature[nodes], self.threshold[nodes], self.left[nodes] = (
            features,
            thresholds,
            children[::2],
        )
        return children[::2]

    def prune(self, nodes: np.ndarray) -> None:
        """Turn the nodes back into leaves."""
        self.threshold[nodes], self.left[nodes] = _LEAF_THRESHOLD, nodes

    def inner_levels(self, roots: np.ndarray) -> list[np.ndarray]:
        """Return the internal nodes reachable from the roots, grouped by depth."""
        levels, nodes = [], roots
        while len(internal := nodes[self.threshold[nodes] != _LEAF_THRESHOLD]):
            levels.append(internal)
            nodes = np.append(self.left[internal], self.left[internal] + 1)
        return levels

    def step(
        self, binned: BinnedRows, rows: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        """Advance each row one level from its current node and return the new nodes."""
        if self.packed is None:
            return self.left.take(nodes) + (
                binned.codes(rows, self.feature.take(nodes))
                > self.threshold.take(nodes)
            )
        next_nodes = self.packed.take(nodes, mode="clip")
        codes = binned.codes(rows, next_nodes & (1 << _FEATURE_BITS) - 1)
        next_nodes >>= _FEATURE_BITS
        next_nodes += codes
        next_nodes >>= 8
        return next_nodes

    def finished(self) -> Trees:
        """Return the trees with each node ``packed`` into one integer, for traversal once they are fully grown.

        From high to low bits: ``left``, a byte that carries into it when a code above the threshold is added, and the
        feature index.
        """
        if self.feature.max(initial=0) >> _FEATURE_BITS:
            return self
        return replace(
            self,
            packed=(self.left << 8 | _LEAF_THRESHOLD - self.threshold) << _FEATURE_BITS
            | self.feature,
        )


@dataclass(frozen=True)
class Ensemble:
    """Trees that start at ``roots`` and share their bin ``edges``, with one row of ``values`` per node."""

    edges: np.ndarray
    trees: Trees
    roots: np.ndarray
    values: np.ndarray

    def to_bytes(self) -> bytes:
        """Serialize the ensemble as plain NumPy arrays."""
        buffer = io.BytesIO()
        is_leaf = self.trees.is_leaf()
        feature = self.trees.feature[~is_leaf]
        left_deltas = np.diff(self.trees.left[~is_leaf], prepend=0)
        splits = np.array([feature, left_deltas], np.int32)
        np.savez(
            buffer,
            self.edges,
            self.roots,
            self.trees.threshold,
            splits,
            self.values[is_leaf],
        )
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> Ensemble:
        """Deserialize an ensemble written by :meth:`to_bytes`."""
        edges, roots, threshold, (feature, left_deltas), leaf_values = np.load(
            io.BytesIO(data)
        ).values()
        trees = Trees.stumps(len(threshold))
        internal = threshold != _LEAF_THRESHOLD
        values = np.zeros((len(threshold), leaf_values.shape[1]), leaf_values.dtype)
        trees.threshold, trees.feature[internal], trees.left[internal] = (
            threshold,
            feature,
            np.cumsum(left_deltas),
        )
        values[~internal] = leaf_values
        return cls(edges, trees, roots, values)

    def totals(self, dense: pa.Array, flags: pa.Array, flag_count: int) -> np.ndarray:
        """Return each row's leaf values summed over all trees."""
        binned = BinnedRows(dense, flags, flag_count, self.edges)
        if binned.feature_count <= _MATRIX_WIDTH and len(
            self.trees
        ) <= 8 * _MASK_BITS * len(self.roots):
            levels = self.trees.inner_levels(self.roots)
            leaf_counts = np.ones(len(self.trees), np.intp)
            for nodes in reversed(levels):
                leaf_counts[nodes] = (
                    leaf_counts[self.trees.left[nodes]]
                    + leaf_counts[self.trees.left[nodes] + 1]
                )
            if levels and leaf_counts.max() <= _MASK_BITS:
                return self._looked_up(binned, levels, leaf_counts)
        return self._walked(binned)

    def _looked_up(
        self, binned: BinnedRows, levels: list[np.ndarray], leaf_counts: np.ndarray
    ) -> np.ndarray:
        """Score small trees with QuickScorer (Lucchese et al., 2015), given the number of leaves under each node.

        A split that would send a row right excludes the leaves of its left subtree, and the first remaining leaf is the
        exit leaf. Lookup tables hold the leaves that each code excludes in every tree, so no traversal is needed.
        """
        trees = self.trees
        codes = binned.byte_codes()
        tree_count = len(self.roots)
        slots = np.zeros(len(trees), np.intp)
        values = np.zeros((tree_count * _MASK_BITS, self.values.shape[1]))
        slots[self.roots] = tree_offsets = np.arange(tree_count) * _MASK_BITS
        values[tree_offsets] = self.values[self.roots]
        for internal in levels:
            left = trees.left[internal]
            slots[left], slots[left + 1] = (
                slots[internal],
                slots[internal] + leaf_counts[left],
            )
            values[slots[left]], values[slots[left + 1]] = (
                self.values[left],
                self.values[left + 1],
            )

        internal = np.concatenate(levels)
        tree_indices, first_leaf = np.divmod(slots[internal], _MASK_BITS)
        left_masks = (
            (1 << leaf_counts[trees.left[internal]].astype(np.uint64)) - 1
        ) << first_leaf.astype(np.uint64)
        flag_indices = trees.feature[internal] - binned.dense_count
        table_indices = binned.dense_count + np.where(
            flag_indices < 0, flag_indices, flag_indices // 8
        )
        min_codes = np.where(
            flag_indices < 0, trees.threshold[internal] + 1, 1 << flag_indices % 8
        )
        tables = np.zeros((len(codes), 256, tree_count), np.uint64)
        np.bitwise_or.at(tables, (table_indices, min_codes, tree_indices), left_masks)
        bin_tables, flag_tables = np.split(tables, [binned.dense_count])
        np.bitwise_or.accumulate(bin_tables, axis=1, out=bin_tables)
        for bit in 1 << np.arange(8):
            flag_tables[:, bit : 2 * bit] = flag_tables[:, :bit] | flag_tables[:, [bit]]

        totals = []
        for batch in np.array_split(
            codes, len(binned) * tree_count // _SCORING_CELLS + 1, axis=1
        ):
            excluded = tables[0].take(batch[0], axis=0)
            for table, code in zip(tables[1:], batch[1:]):
                excluded |= table.take(code, axis=0)
            exit_slots = np.bitwise_count(excluded ^ (excluded + 1)) + (
                tree_offsets - 1
            )
            totals.append(values.take(exit_slots, axis=0).sum(axis=1))
        return np.concatenate(totals)

    def _walked(self, binned: BinnedRows) -> np.ndarray:
        """Score trees of any size by traversal, running many rows through a few trees at a time for cache locality."""
        trees = self.trees.finished()
        is_internal = ~self.trees.is_leaf()
        totals = np.zeros((len(binned), self.values.shape[1]))
        batches = np.array_split(
            np.arange(len(binned)), len(binned) // _TRAVERSAL_BATCH_ROWS + 1
        )
        trees_per_batch = _TRAVERSAL_BATCH_ROWS // len(batches[0])
        for roots in np.split(
            self.roots, range(trees_per_batch, len(self.roots), trees_per_batch)
        ):
            for batch in batches:
                rows = np.tile(batch, len(roots))
                nodes = np.repeat(roots, len(batch))
                active = np.flatnonzero(is_internal.take(nodes))
                while len(active):
                    active_rows = rows.take(active)
                    active_nodes = nodes.take(active)
                    for _ in range(8):
                        active_nodes = trees.step(binned, active_rows, active_nodes)
                    nodes[active] = active_nodes
                    active = active.compress(is_internal.take(active_nodes))
                for leaves in nodes.reshape(len(roots), len(batch)):
                    totals[batch[0] : batch[-1] + 1] += self.values.take(leaves, axis=0)
        return totals
