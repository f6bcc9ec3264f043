"""Best-fit-decreasing bin packing over a histogram of item sizes.

The best-fit bin for a given size remains the best fit until it cannot hold another item of that size. Equal-sized items
are therefore assigned in batches, so the cost depends on the number of distinct sizes and bins, not on the item count.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

Histogram = Sequence[tuple[int, int]]
"""``(size, count)`` pairs with positive sizes, sorted by size in descending order."""

# Relative tolerance of the binary search for the minimum capacity.
_CAPACITY_TOLERANCE = 1e-5


class BinAssignment(NamedTuple):
    """Assignment of the items in ``[start, stop)``, indexed in descending size order, to ``bin``."""

    start: int
    stop: int
    bin: int


@dataclass(slots=True)
class _Node:
    """Treap node for an open bin, keyed by free space and bin ID, with a hash of the ID as its priority."""

    key: tuple[int, int]
    priority: int
    left: _Node | None = None
    right: _Node | None = None


def _split(
    tree: _Node | None, key: tuple[int, int]
) -> tuple[_Node | None, _Node | None]:
    """Split a treap into the nodes with keys less than ``key`` and the remaining nodes."""
    if tree is None:
        return None, None
    if tree.key < key:
        tree.right, right = _split(tree.right, key)
        return tree, right
    left, tree.left = _split(tree.left, key)
    return left, tree


def _merge(left: _Node | None, right: _Node | None) -> _Node | None:
    if left is None or right is None:
        return left or right
    if left.priority > right.priority:
        left.right = _merge(left.right, right)
        return left
    right.left = _merge(left, right.left)
    return right


class _OpenBins:
    """Balanced search tree of the bins that still have free space."""

    def __init__(self) -> None:
        self._root: _Node | None = None

    def add(self, free_space: int, bin_id: int) -> None:
        left, right = _split(self._root, (free_space, bin_id))
        self._root = _merge(
            _merge(left, _Node((free_space, bin_id), hash((bin_id, bin_id)))), right
        )

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for ``size`` as ``(free_space, bin_id)``, or return None. Ties go to the lowest ID."""
        node, best_fit = self._root, None
        while node is not None:
            node, best_fit = (
                (node.left, node.key) if node.key[0] >= size else (node.right, best_fit)
            )
        if best_fit is not None:
            left, right = _split(self._root, best_fit)
            self._root = _merge(left, _split(right, (best_fit[0], best_fit[1] + 1))[1])
        return best_fit


def pack_best_fit(histogram: Histogram, capacity: int) -> list[BinAssignment]:
    """Assign each item, largest first, to the fullest bin that can hold it, opening a new bin if none can.

    An item larger than ``capacity`` gets its own bin.
    """
    open_bins = _OpenBins()
    assignments = []
    num_placed = 0
    num_bins = 0
    for size, count in histogram:
        stop = num_placed + count
        while num_placed < stop:
            free_space, bin_id = open_bins.take_tightest(size) or (capacity, num_bins)
            num_items = min(stop - num_placed, max(1, free_space // size))
            assignments.append(
                BinAssignment(num_placed, num_placed + num_items, bin_id)
            )
            num_placed = num_placed + num_items
            num_bins = max(num_bins, bin_id + 1)
            if free_space > num_items * size:
                open_bins.add(free_space - num_items * size, bin_id)
    return assignments


def _balanced_capacity(histogram: Histogram, num_bins: int) -> int:
    """Return the average load per bin, rounded up, after giving each item larger than that its own bin."""
    total = sum(size * count for size, count in histogram)
    for size, count in histogram:
        if size * num_bins <= total or count >= num_bins:
            break
        total = total - size * count
        num_bins = num_bins - count
    return max(1, -(-total // num_bins))


def pack_into_bins(histogram: Histogram, num_bins: int) -> list[BinAssignment]:
    """Pack items into at most ``num_bins`` balanced bins using :func:`pack_best_fit` with a near-minimal capacity."""

    def fits(capacity: int) -> bool:
        return all(
            assignment.bin < num_bins
            for assignment in pack_best_fit(histogram, capacity)
        )

    lower_bound = _balanced_capacity(histogram, num_bins) - 1
    tolerance = step = max(1, int(lower_bound * _CAPACITY_TOLERANCE))
    while not fits(lower_bound + step):
        lower_bound, step = lower_bound + step, 2 * step
    while step > tolerance:
        step //= 2
        if not fits(lower_bound + step):
            lower_bound += step
    return pack_best_fit(histogram, lower_bound + step)
