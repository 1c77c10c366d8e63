"""Two-label energy minimisation by maximum flow."""

from __future__ import annotations

from collections.abc import Iterable, Sequence


def find_source_side(
    gains: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return a mask of the smallest node set that maximises total gain minus cut edge weight.

    A positive gain is the capacity from the source to its node, and a negative gain is the capacity
    from the node to the sink. Each edge (u, v, weight) is undirected. Every pass builds a
    breadth-first forest from the source and augments flow along all its paths to the sink. The
    nodes reachable in the last pass form the source side of a minimum cut.
    """
    excess = list(gains)
    residual: list[dict[int, int]] = [{} for _ in excess]
    for u, v, weight in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + weight

    while True:
        queue = [node for node, remaining in enumerate(excess) if remaining > 0]
        parent: dict[int, int | None] = dict.fromkeys(queue)
        deficit_nodes = []
        for u in queue:
            for v, capacity in residual[u].items():
                if capacity and v not in parent:
                    parent[v] = u
                    (deficit_nodes if excess[v] < 0 else queue).append(v)
        if not deficit_nodes:
            return [node in parent for node in range(len(excess))]

        for target in deficit_nodes:
            path, origin = [], target
            while (predecessor := parent[origin]) is not None:
                path.append((predecessor, origin))
                origin = predecessor
            flow = min(
                excess[origin], -excess[target], *(residual[u][v] for u, v in path)
            )
            excess[origin] -= flow
            excess[target] += flow
            for u, v in path:
                residual[u][v] -= flow
                residual[v][u] += flow
