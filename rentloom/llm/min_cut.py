"""Minimum s-t cut for small sparse graphs, using shortest augmenting paths."""

from collections import Counter
from collections.abc import Iterable, Sequence


def find_min_cut_source_side(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return whether each node is on the source side of a minimum cut. Ties go to the smallest source side.

    A positive terminal capacity is an edge from the source, and a negative one is an edge to the sink. ``edges``
    are undirected (node, node, capacity) tuples.
    """
    excess = list(terminal_capacities)
    on_source_side = [False] * len(terminal_capacities)
    residual: list[Counter[int]] = [Counter() for _ in terminal_capacities]
    for u, v, capacity in edges:
        residual[u][v] += capacity
        residual[v][u] += capacity

    def augment(start: int, end: int, parents: dict[int, int]) -> None:
        path, node = [], end
        while node != start:
            path.append((parents[node], node))
            node = parents[node]
        flow = min(
            excess[start], -excess[end], *(residual[tail][head] for tail, head in path)
        )
        excess[start] -= flow
        excess[end] += flow
        for tail, head in path:
            residual[tail][head] -= flow
            residual[head][tail] += flow

    for start in range(len(terminal_capacities)):
        while excess[start] > 0 and not on_source_side[start]:
            parents, queue = {start: start}, [start]
            for node in queue:
                if excess[node] < 0:
                    augment(start, node, parents)
                    break
                for neighbour, capacity in residual[node].items():
                    if (
                        capacity
                        and neighbour not in parents
                        and not on_source_side[neighbour]
                    ):
                        parents[neighbour] = node
                        queue.append(neighbour)
            else:
                # The sink is unreachable from these nodes, and later augmentations cannot change that.
                for node in queue:
                    on_source_side[node] = True
    return on_source_side
