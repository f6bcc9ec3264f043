"""Compute the minimum s-t cut of a page's graph using augmenting paths."""

from __future__ import annotations

from collections.abc import Iterable, Sequence


def find_source_side(
    gains: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return a mask of the smallest node set that maximises total gain minus the capacity of the cut edges.

    A positive gain is a node's capacity from the source, and a negative gain is its capacity to the sink. ``edges`` are
    undirected. Flow is augmented along shortest paths. Nodes visited by a search that cannot reach the sink are
    permanently assigned to the source side and skipped in later searches.
    """
    excess = list(gains)
    residual: list[dict[int, int]] = [{} for _ in excess]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity
    on_source_side = [False] * len(excess)

    def find_augmenting_path(start: int) -> tuple[int | None, dict[int, int]]:
        predecessors, queue = {start: start}, [start]
        for node in queue:
            if excess[node] < 0:
                return node, predecessors
            for neighbour, residual_capacity in residual[node].items():
                if (
                    residual_capacity
                    and neighbour not in predecessors
                    and not on_source_side[neighbour]
                ):
                    predecessors[neighbour] = node
                    queue.append(neighbour)
        return None, predecessors

    for start in range(len(excess)):
        while excess[start] > 0 and not on_source_side[start]:
            end, predecessors = find_augmenting_path(start)
            if end is None:
                for node in predecessors:
                    on_source_side[node] = True
                break
            path, node = [], end
            while node != start:
                path.append((predecessors[node], node))
                node = predecessors[node]
            flow = min(
                excess[start],
                -excess[end],
                *(residual[tail][head] for tail, head in path),
            )
            excess[start] -= flow
            excess[end] += flow
            for tail, head in path:
                residual[tail][head] -= flow
                residual[head][tail] += flow
    return on_source_side
