"""Minimum-cost binary labeling of graph nodes using max-flow/min-cut."""

from collections.abc import Iterable, Sequence


def label_nodes(
    scores: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return the minimum-cost labeling, breaking ties in favor of the fewest ``True`` labels.

    A node costs ``abs(score)`` if it is labeled ``False`` with a positive score or ``True`` with a negative
    score. An edge ``(u, v, weight)`` costs ``weight`` if its endpoints have different labels. These costs
    are the capacities of a flow network, and nodes on the source side of its minimum cut are ``True``.
    """
    source, sink = len(scores), len(scores) + 1
    network = _FlowNetwork(sink + 1)
    for node, score in enumerate(scores):
        network.connect(*((source, node) if score > 0 else (node, sink)), abs(score), 0)
    for u, v, weight in edges:
        network.connect(u, v, weight, weight)
    while (levels := network.levels(source))[sink]:
        network.saturate(levels, source, sink)
    return [level > 0 for level in levels[:source]]


class _FlowNetwork:
    """Residual network for Dinic's algorithm. Arcs are stored in pairs, so ``arc ^ 1`` is the reverse arc."""

    def __init__(self, size: int):
        self._arcs: list[list[int]] = [[] for _ in range(size)]
        self._heads: list[int] = []
        self._room: list[int] = []

    def connect(
        self, tail: int, head: int, capacity: int, reverse_capacity: int
    ) -> None:
        self._arcs[tail].append(len(self._heads))
        self._arcs[head].append(len(self._heads) + 1)
        self._heads += head, tail
        self._room += capacity, reverse_capacity

    def levels(self, source: int) -> list[int]:
        """Return each node's BFS level in the residual graph: 1 for the source, 0 if unreachable."""
        levels, queue = [0] * len(self._arcs), [source]
        levels[source] = 1
        for node in queue:
            for arc in self._arcs[node]:
                if self._room[arc] and not levels[head := self._heads[arc]]:
                    levels[head] = levels[node] + 1
                    queue.append(head)
        return levels

    def saturate(self, levels: list[int], source: int, sink: int) -> None:
        """Push a blocking flow, saturating every shortest augmenting path."""
        heads, residual = self._heads, self._room
        pending_arcs = [arcs[::-1] for arcs in self._arcs]
        path = []
        while path or pending_arcs[source]:
            node = heads[path[-1]] if path else source
            if node == sink:
                flow = min(residual[arc] for arc in path)
                for arc in path:
                    residual[arc] -= flow
                    residual[arc ^ 1] += flow
                path.clear()
            elif not pending_arcs[node]:
                pending_arcs[heads[path.pop() ^ 1]].pop()
            elif (
                residual[arc := pending_arcs[node][-1]]
                and levels[heads[arc]] == levels[node] + 1
            ):
                path.append(arc)
            else:
                pending_arcs[node].pop()
