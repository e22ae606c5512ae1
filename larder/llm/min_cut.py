"""Minimum-cost binary labeling of a small graph using max-flow/min-cut."""

from __future__ import annotations

from collections.abc import Iterable, Sequence


def find_min_cut(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return whether each node is on the source side of a minimum cut. Ties resolve to the smallest source side.

    A positive terminal capacity is an edge from the source to the node, and a negative one is an edge from the
    node to the sink. Each `(a, b, capacity)` in `edges` gives the cost of separating two nodes.
    """
    excess = list(terminal_capacities)
    residual: list[dict[int, int]] = [{} for _ in excess]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity

    is_source_side = [False] * len(excess)
    for start in range(len(excess)):
        while excess[start] > 0 and not is_source_side[start]:
            path = _find_augmenting_path(start, excess, residual, is_source_side)
            if path:
                end = path[0][1]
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
    return is_source_side


def _find_augmenting_path(
    start: int,
    excess: list[int],
    residual: list[dict[int, int]],
    is_source_side: list[bool],
) -> list[tuple[int, int]]:
    """Return a shortest augmenting path's edges in reverse order. If none exists, mark visited nodes as source side."""
    parents, queue = {start: start}, [start]
    for node in queue:
        if excess[node] < 0:
            path = []
            while node != start:
                path.append((parents[node], node))
                node = parents[node]
            return path
        for neighbor, capacity in residual[node].items():
            if capacity and neighbor not in parents and not is_source_side[neighbor]:
                parents[neighbor] = node
                queue.append(neighbor)
    for node in queue:
        is_source_side[node] = True
    return []
