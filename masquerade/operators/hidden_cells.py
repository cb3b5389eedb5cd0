"""Complementary suppression: cells to hide so that nobody can work out the small ones from the totals.

A table with totals is a graph. Its rows and columns are the nodes, "all" is
one of each, and every cell or total is the edge between its row and its
column. As the numbers at a node add up, a hidden number follows from the
shown ones exactly if its edge lies on no cycle of hidden edges (Gusfield,
"A graph theoretic approach to statistical data security", 1988).
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Hashable, Iterable

Cell = tuple[Hashable, Hashable]


def _links(cells: Iterable[Cell]) -> dict[tuple, list[tuple[tuple, Cell]]]:
    links = defaultdict(list)
    for cell in cells:
        row, column = ("row", cell[0]), ("column", cell[1])
        links[row].append((column, cell))
        links[column].append((row, cell))
    return links


def derivable(hidden: Iterable[Cell]) -> set[Cell]:
    """The hidden cells whose numbers follow from all others by adding and subtracting."""
    links = _links(hidden)
    entered: dict[tuple, int] = {}
    lowest: dict[tuple, int] = {}
    found = set()
    for root in links:
        if root in entered:
            continue
        entered[root] = lowest[root] = len(entered)
        path = [(root, None, iter(links[root]))]
        while path:
            node, via, rest = path[-1]
            for other, cell in rest:
                if cell == via:
                    continue
                if other not in entered:
                    entered[other] = lowest[other] = len(entered)
                    path.append((other, cell, iter(links[other])))
                    break
                lowest[node] = min(lowest[node], entered[other])
            else:
                path.pop()
                if path:
                    before = path[-1][0]
                    lowest[before] = min(lowest[before], lowest[node])
                    if lowest[node] > entered[before]:
                        found.add(via)
    return found


def _cheapest_way(links: dict, cell: Cell, cost: dict[Cell, float]) -> list[Cell]:
    """Cells that close a cycle with cell at the least cost."""
    start, goal = ("row", cell[0]), ("column", cell[1])
    best, queue, count = {start: (0.0, None, None)}, [(0.0, 0, start)], 0
    while queue:
        spent, _, node = heapq.heappop(queue)
        if node == goal:
            break
        for other, via in links[node]:
            total = spent + cost[via]
            if via != cell and (other not in best or total < best[other][0]):
                best[other] = (total, node, via)
                count += 1
                heapq.heappush(queue, (total, count, other))
    way = []
    while goal != start:
        _, goal, via = best[goal]
        way.append(via)
    return way


def cells_to_hide(few: set[Cell], cost: dict[Cell, float]) -> set[Cell]:
    """The cells in few and as many others as protect them, none of them in vain.

    cost names all cells and totals (None stands for "all") with what hiding
    them loses. It must hold the totals of every row and column, which give
    each cell a cycle.
    """
    links, hidden, left = _links(cost), set(few), cost | dict.fromkeys(few, 0.0)
    while open_cells := derivable(hidden) & few:
        for cell in sorted(open_cells, key=repr):
            way = _cheapest_way(links, cell, left)
            hidden.update(way)
            left |= dict.fromkeys(way, 0.0)
    for cell in sorted(hidden - few, key=lambda cell: (-cost[cell], repr(cell))):
        if not derivable(hidden - {cell}) & few:
            hidden.remove(cell)
    return hidden
