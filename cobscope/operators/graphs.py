"""Searches in the PERFORM graph of one program, whose headers are numbered from 0."""

from __future__ import annotations


def steps_from_entry(headers: int, chain_end: int, ranges: list[list[int]]) -> list[int | None]:
    """Least number of steps from header 0 to each header; None where no way leads.

    ``ranges`` lists ``[src, first, last]`` for each PERFORM; control also falls
    through from each header before ``chain_end`` to the next.  A header that was
    reached is skipped from then on, so long ranges cost no more than short ones.
    """
    performed: dict[int, list[tuple[int, int]]] = {}
    for src, first, last in ranges:
        performed.setdefault(src, []).append((first, last))
    steps: list[int | None] = [None] * headers
    further = list(range(headers + 1))

    def unreached(at: int) -> int:
        while further[at] != at:
            further[at] = further[further[at]]
            at = further[at]
        return at

    steps[0], further[0], queue = 0, 1, [0]
    for at in queue:
        through = [(at + 1, at + 1)] if at < chain_end else []
        for first, last in through + performed.get(at, []):
            while (to := unreached(first)) <= last:
                steps[to], further[to] = steps[at] + 1, to + 1
                queue.append(to)
    return steps


def successors(edges: list[list[int]]) -> dict[int, list[int]]:
    found: dict[int, list[int]] = {}
    for src, dst in edges:
        found.setdefault(src, []).append(dst)
    return found


def components(edges: list[list[int]]) -> dict[int, int]:
    """The strongly connected component of each node, named by one of its nodes (Tarjan's search without recursion)."""
    to_nodes = successors(edges)
    order: dict[int, int] = {}
    low: dict[int, int] = {}
    component: dict[int, int] = {}
    unnamed: list[int] = []
    for root in to_nodes:
        path = []
        if root not in order:
            order[root] = low[root] = len(order)
            unnamed.append(root)
            path.append((root, iter(to_nodes[root])))
        while path:
            node, ways = path[-1]
            for to in ways:
                if to not in order:
                    order[to] = low[to] = len(order)
                    unnamed.append(to)
                    path.append((to, iter(to_nodes.get(to, ()))))
                    break
                if to not in component:
                    low[node] = min(low[node], order[to])
            else:
                path.pop()
                if path:
                    low[path[-1][0]] = min(low[path[-1][0]], low[node])
                while low[node] == order[node] and node not in component:
                    component[unnamed.pop()] = node
    return component


def shortest_cycles(edges: list[list[int]]) -> dict[int, int]:
    """For each node on a cycle, the number of edges of the shortest one."""
    to_nodes = successors(edges)
    found = {}
    for start in to_nodes:
        seen: set[int] = set()
        layer, length = [start], 0
        while layer and start not in seen:
            length += 1
            reached = {to for at in layer for to in to_nodes.get(at, ())} - seen
            seen |= reached
            layer = list(reached)
        if start in seen:
            found[start] = length
    return found
