"""Least-cost searches within one block of a graph. This runs inside a task.

Searches from several origins run at once, over flat arrays with one *cell* per origin and vertex.
"""

from collections.abc import Iterator
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SECONDS_PER_DAY = 86_400
ALL_ORIGINS = -1

ReportMode = Literal["all", "exits"]

_MAX_CELLS = 2**20


class _OutEdgeIndex:
    """Finds the edges that leave given vertices."""

    def __init__(self, tails: np.ndarray, size: int):
        self._by_tail = np.argsort(tails, kind="stable")
        self._counts = np.bincount(tails, minlength=size)
        self._ends = np.cumsum(self._counts)

    def __call__(self, vertices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For every such edge: the position of its tail in `vertices`, and its own index."""
        counts = self._counts[vertices]
        owner = np.repeat(np.arange(len(vertices)), counts)
        shift = self._ends[vertices] - np.cumsum(counts)
        return owner, self._by_tail[np.arange(len(owner)) + shift[owner]]


def _iter_topological_levels(
    tails: np.ndarray, heads: np.ndarray, size: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """The nodes of an acyclic graph, each after all that lead to it, and the edges leaving them."""
    leaving = _OutEdgeIndex(tails, size)
    waiting = np.bincount(heads, minlength=size)
    ready = np.unique(tails[waiting[tails] == 0])
    while len(ready):
        _, edge = leaving(ready)
        yield ready, edge
        reached = heads[edge]
        np.subtract.at(waiting, reached, 1)
        ready = np.sort(reached[waiting[reached] == 0])
        ready = np.concatenate([ready[:1], ready[1:][ready[1:] != ready[:-1]]])


def _propagate_amounts(
    amounts: np.ndarray, tails: np.ndarray, heads: np.ndarray, ways: np.ndarray
) -> None:
    """Add to each node's amount those of the nodes before it, once for every way from them."""
    for _, edge in _iter_topological_levels(tails, heads, len(amounts)):
        np.add.at(amounts, heads[edge], amounts[tails[edge]] * ways[edge])


def _relax_costs(
    best: np.ndarray,
    total: np.ndarray,
    cell: np.ndarray,
    cost: np.ndarray,
    routes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Enter the offers that lower a cell's `best` cost or add to its `total` of cheapest routes.

    Returns the cells that changed, and the routes that each of them gained.
    """
    is_cheaper = cost < best[cell]
    total[cell[is_cheaper]] = 0
    np.minimum.at(best, cell, cost)
    accepted = (cost == best[cell]) & (is_cheaper | (routes > 0))
    changed, same_cell = np.unique(cell[accepted], return_inverse=True)
    gained = np.bincount(same_cell, routes[accepted])
    total[changed] += gained
    return changed, gained


class Block:
    """The edges among `size` consecutive vertices and their rim. A null `dst` marks a way out."""

    def __init__(self, edges: pa.Table, index: int, size: int):
        inner = edges.filter(edges["dst"].is_valid())
        own = np.arange(index * size, (index + 1) * size)
        self.vertices = np.unique(np.concatenate([own, edges["src"], inner["dst"]]))
        self.width, self.is_own = len(self.vertices), self.vertices // size == index
        self.is_exit = np.zeros(self.width, dtype=bool)
        self.is_exit[self.local(edges["src"].filter(edges["dst"].is_null()))] = True
        self.src, self.dst = self.local(inner["src"]), self.local(inner["dst"])
        self.parallel = inner["parallel"].to_numpy()
        costs = inner["costs"].combine_chunks().flatten().to_numpy()
        self.costs = costs.reshape(len(inner), -1) if len(inner) else np.zeros((0, 1))
        self.fanout = _OutEdgeIndex(self.src, self.width)

    def local(self, vertices: pa.ChunkedArray) -> np.ndarray:
        """The numbers that vertices of the graph have in this block."""
        return np.searchsorted(self.vertices, vertices.to_numpy())

    def arrival(self, edge: np.ndarray, time: np.ndarray) -> np.ndarray:
        """When edges are left that are entered at `time`."""
        knots = self.costs.shape[1]
        if knots == 1:
            return time + self.costs[edge, 0]
        knot, share = np.divmod(time * knots / SECONDS_PER_DAY, 1)
        before, after = (
            self.costs[edge, (knot.astype(int) + step) % knots] for step in (0, 1)
        )
        return time + before + (after - before) * share

    def chunks(
        self, labels: pa.Table
    ) -> Iterator[tuple[np.ndarray, np.ndarray, pa.Table]]:
        """The labels, a bounded number of origins at a time: origins, the labels' cells, labels."""
        origins, row = np.unique(labels["origin"].to_numpy(), return_inverse=True)
        vertex = self.local(labels["vertex"])
        step = max(1, _MAX_CELLS // self.width)
        for start in range(0, len(origins), step):
            chosen = np.flatnonzero((row >= start) & (row < start + step))
            cells = (row[chosen] - start) * self.width + vertex[chosen]
            yield origins[start : start + step], cells, labels.take(chosen)

    def search(
        self, origins: int, cell: np.ndarray, labels: pa.Table, limit: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """The least cost of every cell from the labelled ones, and the routes that achieve it.

        Each pass takes the nearer half of the pending offers. That is close enough to Dijkstra's
        order that few cells are corrected later, and leaves enough for one pass over arrays.
        """
        best = np.full(origins * self.width, np.inf)
        total = np.zeros(origins * self.width)
        cost = labels["cost"].to_numpy()
        routes = labels["routes"].to_numpy()
        entered_at = np.full(origins, np.inf)
        np.minimum.at(entered_at, cell // self.width, cost)
        pending = np.isfinite(cost) & (cost <= limit)
        while pending.any():
            cell = cell[pending]
            cost = cost[pending]
            routes = routes[pending]
            distance = cost - entered_at[cell // self.width]
            middle = (len(distance) - 1) // 2
            due = distance <= np.partition(distance, middle)[middle]
            changed, gained = _relax_costs(
                best, total, cell[due], cost[due], routes[due]
            )

            owner, edge = self.fanout(changed % self.width)
            tail = changed[owner]
            cell = np.concatenate([cell[~due], tail + self.dst[edge] - self.src[edge]])
            cost = np.concatenate([cost[~due], self.arrival(edge, best[tail])])
            routes = np.concatenate([routes[~due], gained[owner] * self.parallel[edge]])
            pending = cost <= np.minimum(best[cell], limit)
        return best, total

    def on_routes(self, best: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The edges of least-cost routes: the cells of their tails and heads, and `parallel`."""
        by_origin = np.where(np.isfinite(best), best, np.nan).reshape(-1, self.width)
        row, edge = np.nonzero(
            by_origin[:, self.src] + self.costs[:, 0] == by_origin[:, self.dst]
        )
        tails = row * self.width + self.src[edge]
        heads = row * self.width + self.dst[edge]
        return tails, heads, self.parallel[edge]

    def pull_back(self, best: np.ndarray, own: np.ndarray, onward: np.ndarray) -> None:
        """Add to `onward` what lies beyond each cell on least-cost routes, farthest cells first."""
        tails, heads, parallel = self.on_routes(best)
        for _, edge in _iter_topological_levels(heads, tails, len(best)):
            beyond = heads[edge]
            np.add.at(
                onward, tails[edge], (own[beyond] + onward[beyond]) * parallel[edge]
            )

    def rows(
        self, origins: np.ndarray, cell: np.ndarray, **values: np.ndarray
    ) -> pa.Table:
        """The given cells as a table of `origin`, `vertex` and their entries in `values`."""
        place = {
            "origin": origins[cell // self.width],
            "vertex": self.vertices[cell % self.width],
        }
        return pa.table(place | {name: value[cell] for name, value in values.items()})


def spread_labels(
    block: Block, labels: pa.Table, report: ReportMode, limit: float
) -> Iterator[pa.Table]:
    """Extend labels through the block. Report them at all of its own vertices, or at its exits."""
    is_wanted = block.is_exit if report == "exits" else block.is_own
    for origins, cells, chunk in block.chunks(labels):
        best, routes = block.search(len(origins), cells, chunk, limit)
        reached = np.flatnonzero(np.isfinite(best).reshape(-1, block.width) & is_wanted)
        yield block.rows(origins, reached, cost=best, routes=routes)


def outline_routes(block: Block, labels: pa.Table) -> Iterator[pa.Table]:
    """Contract the least-cost routes from final labels to what other blocks need to know of them.

    A *gate* is a vertex at which routes enter the block, or at which routes from different gates
    meet. Any other vertex lies behind the one gate that all its routes pass. Gates and exits get a
    row without `src` that has their `cost` and the number of vertices `behind` them, a gate itself
    included. The other rows lead from a gate `src` to such a `vertex` by `parallel` routes.
    """
    for origins, cells, chunk in block.chunks(labels):
        best, _ = block.search(len(origins), cells, chunk, np.inf)
        tails, heads, parallel = block.on_routes(best)
        is_entry = np.zeros(len(best), dtype=bool)
        is_entry[cells[chunk["cost"].to_numpy() == best[cells]]] = True
        gate = np.arange(len(best))
        ways = np.ones(len(best))
        into = _OutEdgeIndex(heads, len(best))
        for level, _ in _iter_topological_levels(tails, heads, len(best)):
            level = level[~is_entry[level]]
            owner, edge = into(level)
            before = tails[edge]
            one_gate = np.empty_like(level)
            one_gate[owner] = gate[before]
            is_behind = np.bincount(owner, gate[before] != one_gate[owner]) == 0
            gate[level[is_behind]] = one_gate[is_behind]
            ways[level[is_behind]] = np.bincount(owner, ways[before] * parallel[edge])[
                is_behind
            ]

        reached = np.flatnonzero(np.isfinite(best))
        behind = np.bincount(gate[reached], minlength=len(best))
        exits = reached[block.is_exit[reached % block.width] & (behind[reached] == 0)]
        kept = np.concatenate([np.flatnonzero(behind), exits])
        nodes = block.rows(origins, kept, cost=best, behind=behind)
        meeting = np.flatnonzero(behind[heads])
        before = np.concatenate([tails[meeting], exits])
        routes = ways[before] * np.concatenate([parallel[meeting], np.ones(len(exits))])
        links = (
            block.rows(origins, np.concatenate([heads[meeting], exits]))
            .append_column("src", [block.vertices[gate[before] % block.width]])
            .append_column("parallel", [routes])
        )
        yield pa.concat_tables([nodes, links], promote_options="default")


def settle_borders(outline: pa.Table) -> pa.Table:
    """Count routes and trips along the whole outlines of some origins, tied by links that `cross`.

    Gives the `routes` that enter a block at a vertex, and the `demand` per route that leaves one
    there, if one trip goes to every vertex.
    """
    nodes, links = (
        outline.filter(test(outline["src"])) for test in (pc.is_null, pc.is_valid)
    )
    nodes = nodes.sort_by([("origin", "ascending"), ("vertex", "ascending")])
    origin = nodes["origin"].to_numpy()
    vertex = nodes["vertex"].to_numpy()
    origins = np.unique(origin)
    width = vertex.max() + 1

    def cell(rows: pa.Table, name: str) -> np.ndarray:
        return (
            np.searchsorted(origins, rows["origin"].to_numpy()) * width
            + rows[name].to_numpy()
        )

    cells = cell(nodes, "vertex")
    tails, heads = (
        np.searchsorted(cells, cell(links, name)) for name in ("src", "vertex")
    )
    parallel = links["parallel"].to_numpy()
    is_start = origin == vertex
    routes = is_start.astype(float)
    _propagate_amounts(routes, tails, heads, parallel)
    demand = nodes["behind"].to_numpy() / np.maximum(routes, 1)
    _propagate_amounts(demand, heads, tails, parallel)

    cross = links["cross"].to_numpy()
    tails = tails[cross]
    heads = heads[cross]
    parallel = parallel[cross]
    entering = is_start.astype(float)
    leaving = np.zeros(len(nodes))
    np.add.at(entering, heads, routes[tails] * parallel)
    np.add.at(leaving, tails, demand[heads] * parallel)
    labels = {"origin": origin, "vertex": vertex, "cost": nodes["cost"]}
    return pa.table(labels | {"routes": entering, "demand": leaving}).filter(
        entering + leaving > 0
    )


def spread_demand(block: Block, labels: pa.Table) -> Iterator[pa.Table]:
    """Follow trips back along their least-cost routes (Brandes, 2001).

    The trips are `weight` to each vertex of the block, and `demand` per route that leaves it. Gives
    the demand per route where routes enter, and under `ALL_ORIGINS` the trips through each vertex.
    """
    origin = labels["origin"].to_numpy()
    busy = origin[labels["weight"].to_numpy() + labels["demand"].to_numpy() > 0]
    for origins, cells, chunk in block.chunks(labels.filter(np.isin(origin, busy))):
        best, routes = block.search(len(origins), cells, chunk, np.inf)
        weight = np.zeros(len(origins))
        onward = np.zeros(len(best))
        np.maximum.at(weight, cells // block.width, chunk["weight"].to_numpy())
        np.add.at(onward, cells, chunk["demand"].to_numpy())
        own = weight.repeat(block.width) / np.maximum(routes, 1)
        block.pull_back(best, own, onward)

        demand = own + onward
        entries = cells[chunk["cost"].to_numpy() == best[cells]]
        yield block.rows(origins, entries[demand[entries] > 0], demand=demand)
        through = (routes * onward * (best > 0)).reshape(-1, block.width).sum(axis=0)
        yield block.rows(
            np.array([ALL_ORIGINS]), np.flatnonzero(through), demand=through
        )
