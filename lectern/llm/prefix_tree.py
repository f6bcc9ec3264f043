"""Jaccard similarity join for one tile, using a prefix tree of sorted sets that all probe sets traverse together.

Sets with a common prefix share a path, so its overlap with a probe is computed once. A subtree is pruned for a probe as
soon as the probe or the subtree's longest path has too few elements left for the overlap to reach the threshold.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import groupby

import numpy as np

from lectern.llm.tokens import distinct


@dataclass(slots=True)
class _Node:
    """A prefix tree node whose incoming edge holds a non-branching sequence of elements."""

    edge: np.ndarray
    ending_sets: list[int]
    longest_rest: int
    smallest_size: int
    children: list[_Node] = field(default_factory=list)


def _build_tree(paths: Sequence[np.ndarray], sizes: Sequence[int]) -> _Node:
    """Build a path-compressed prefix tree from ascending sequences."""
    roots: list[_Node] = []
    stack = [
        (
            roots,
            sorted(
                range(len(paths)),
                key=lambda set_id: paths[set_id].astype(">u4").tobytes(),
            ),
            0,
        )
    ]
    while stack:
        siblings, set_ids, depth = stack.pop()
        first = paths[set_ids[0]]
        last = paths[set_ids[-1]]
        min_length = min(len(first), len(last))
        mismatches = np.flatnonzero(first[depth:min_length] != last[depth:min_length])
        end = depth + int(mismatches[0]) if len(mismatches) else min_length
        terminal_ids = [set_id for set_id in set_ids if len(paths[set_id]) == end]
        max_length = max(len(paths[set_id]) for set_id in set_ids)
        node = _Node(
            first[depth:end],
            terminal_ids,
            max_length - end,
            min(sizes[set_id] for set_id in set_ids),
        )
        siblings.append(node)
        branches = groupby(
            set_ids[len(terminal_ids) :], key=lambda set_id: paths[set_id][end]
        )
        stack.extend((node.children, list(branch), end) for _, branch in branches)
    return roots[0]


def _ranks(elements: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """Return the indices of ``elements`` in the sorted ``vocabulary``, skipping any that are missing."""
    indices = np.searchsorted(vocabulary, elements)
    return indices[vocabulary.take(indices, mode="clip") == elements]


def _bit_set(indices: np.ndarray | slice, num_words: int) -> np.ndarray:
    flags = np.zeros(64 * num_words, bool)
    flags[indices] = True
    return np.packbits(flags, bitorder="little").view("<u8")


def _intersection_sizes(
    bit_sets: np.ndarray, indices: np.ndarray | slice
) -> np.ndarray:
    return np.bitwise_count(bit_sets & _bit_set(indices, bit_sets.shape[1])).sum(
        axis=1, dtype=np.int64
    )


def find_similar_sets(
    indexed_sets: Sequence[np.ndarray],
    probes: Sequence[np.ndarray] | None,
    threshold_pct: int,
) -> np.ndarray:
    """Flag each indexed set (row) and probe (column) whose Jaccard similarity is at least ``threshold_pct`` percent.

    Sets must be non-empty and sorted. If ``probes`` is None, the indexed sets are self-joined and each matching pair is
    flagged once, above the diagonal. Elements that no pair shares count toward set sizes but are omitted from the tree.
    """
    if probes is None:
        elements = np.sort(np.concatenate(indexed_sets))
        return np.triu(
            _join(
                indexed_sets,
                indexed_sets,
                distinct(elements[1:][elements[1:] == elements[:-1]]),
                threshold_pct,
            ),
            1,
        )
    vocabularies = (
        distinct(np.concatenate([np.empty(0, np.uint64), *side]))
        for side in (indexed_sets, probes)
    )
    return _join(
        indexed_sets,
        probes,
        np.intersect1d(*vocabularies, assume_unique=True),
        threshold_pct,
    )


def _join(
    indexed_sets: Sequence[np.ndarray],
    probes: Sequence[np.ndarray],
    shared_elements: np.ndarray,
    threshold_pct: int,
) -> np.ndarray:
    matches = np.zeros((len(indexed_sets), len(probes)), bool)
    if not len(shared_elements):
        return matches
    indexed_sizes = [len(elements) for elements in indexed_sets]
    probe_sizes = np.array([len(elements) for elements in probes])
    root = _build_tree(
        [_ranks(elements, shared_elements) for elements in indexed_sets], indexed_sizes
    )
    bit_sets = np.array(
        [
            _bit_set(_ranks(elements, shared_elements), len(shared_elements) // 64 + 1)
            for elements in probes
        ]
    )

    def meets_threshold(
        overlap: np.ndarray, active_probes: np.ndarray, size: int
    ) -> np.ndarray:
        return (100 + threshold_pct) * overlap >= threshold_pct * (
            probe_sizes[active_probes] + size
        )

    # Each entry holds a node, the first rank after the path so far, the active probes, their overlaps, and how many
    # elements each has from that rank onward.
    stack = [
        (
            root,
            0,
            np.arange(len(probes)),
            np.zeros(len(probes), np.int64),
            _intersection_sizes(bit_sets, slice(None)),
        )
    ]
    while stack:
        node, start, active_probes, overlap, remaining = stack.pop()
        stop = int(node.edge[-1]) + 1 if len(node.edge) else start
        bit_offset = start - start % 64
        probe_bits = bit_sets[active_probes, bit_offset // 64 : stop // 64 + 1]
        overlap = overlap + _intersection_sizes(probe_bits, node.edge - bit_offset)
        for set_id in node.ending_sets:
            matches[set_id, active_probes] = meets_threshold(
                overlap, active_probes, indexed_sizes[set_id]
            )
        if node.children:
            remaining = remaining - _intersection_sizes(
                probe_bits, slice(start - bit_offset, stop - bit_offset)
            )
        for child in node.children:
            max_overlap = overlap + np.minimum(
                remaining, len(child.edge) + child.longest_rest
            )
            can_match = meets_threshold(max_overlap, active_probes, child.smallest_size)
            if can_match.any():
                stack.append(
                    (
                        child,
                        stop,
                        active_probes[can_match],
                        overlap[can_match],
                        remaining[can_match],
                    )
                )
    return matches
