"""Naive reference implementations for verifying the distributed graph algorithms."""

import heapq
from collections import Counter, defaultdict
from collections.abc import Iterable


def shortest_path_costs(edges: Iterable[tuple], source, at=0) -> dict:
    """Run Dijkstra over `(src, dst, cost)` edges, where a cost may be a function of arrival time."""
    out_edges = defaultdict(list)
    for src, dst, cost in edges:
        out_edges[src].append((dst, cost))
    settled, queue = {}, [(at, source)]
    while queue:
        distance, vertex = heapq.heappop(queue)
        if vertex not in settled:
            settled[vertex] = distance
            for dst, cost in out_edges[vertex]:
                heapq.heappush(
                    queue,
                    (distance + (cost(distance) if callable(cost) else cost), dst),
                )
    return settled


def reachable(edges: Iterable[tuple], source) -> set:
    return set(shortest_path_costs(((a, b, 1) for a, b in edges), source))


def to_undirected(edges: Iterable[tuple]) -> list[tuple]:
    return [edge for a, b in edges for edge in ((a, b), (b, a))]


def components(edges: Iterable[tuple]) -> dict:
    """Map each vertex to the set of vertices in its connected component."""
    neighbours = defaultdict(set)
    component_by_vertex = {}
    for a, b in to_undirected(edges):
        neighbours[a].add(b)
    for source in neighbours:
        if source in component_by_vertex:
            continue
        members, frontier = set(), {source}
        while frontier:
            members |= frontier
            frontier = {
                neighbour for vertex in frontier for neighbour in neighbours[vertex]
            } - members
        component_by_vertex |= dict.fromkeys(members, frozenset(members))
    return component_by_vertex


def strong_components(edges: list[tuple], vertices: Iterable) -> dict:
    reachable_from = {vertex: reachable(edges, vertex) for vertex in vertices}
    return {
        v: frozenset(w for w in reachable_from[v] if v in reachable_from[w])
        for v in reachable_from
    }


def groups(labels: Iterable[tuple]) -> dict:
    """Map each vertex to the set of vertices sharing its label, given `(vertex, label)` pairs."""
    members = defaultdict(set)
    for vertex, label in labels:
        members[label].add(vertex)
    return {vertex: frozenset(group) for group in members.values() for vertex in group}


def bridges(edges: set[tuple]) -> dict:
    """Map each bridge to the number of vertices on its smaller side."""
    size_by_bridge = {}
    for a, b in edges:
        remaining_edges = to_undirected(edges - {(a, b)})
        if b not in (component := reachable(remaining_edges, a)):
            size_by_bridge[a, b] = min(
                len(component), len(reachable(remaining_edges, b))
            )
    return size_by_bridge


def pagerank(edges: list[tuple], vertices: Iterable, iterations: int = 20) -> dict:
    vertices, out_degree = list(vertices), Counter(src for src, _ in edges)
    ranks = dict.fromkeys(vertices, 1 / len(vertices))
    for _ in range(iterations):
        dangling_mass = sum(ranks[v] for v in vertices if not out_degree[v])
        contributions = dict.fromkeys(vertices, dangling_mass / len(vertices))
        for src, dst in edges:
            contributions[dst] += ranks[src] / out_degree[src]
        ranks = {v: 0.15 / len(vertices) + 0.85 * contributions[v] for v in vertices}
    return ranks


def betweenness(edges: list[tuple], vertices: Iterable) -> dict:
    """Compute betweenness centrality from its definition by counting all-pairs shortest paths."""
    costs = {vertex: shortest_path_costs(edges, vertex) for vertex in vertices}
    path_counts = {}
    for source, source_costs in costs.items():
        path_counts[source] = Counter({source: 1})
        reachable_edges = [edge for edge in edges if edge[0] in source_costs]
        for src, dst, edge_cost in sorted(
            reachable_edges, key=lambda edge: source_costs[edge[0]]
        ):
            if source_costs[src] + edge_cost == source_costs[dst]:
                path_counts[source][dst] += path_counts[source][src]
    reachable_pairs = [(s, t) for s in costs for t in costs[s] if s != t]
    centrality = dict.fromkeys(costs, 0.0)
    for s, t in reachable_pairs:
        for v in costs[s].keys() - {s, t}:
            if t in costs[v] and costs[s][v] + costs[v][t] == costs[s][t]:
                centrality[v] += (
                    path_counts[s][v]
                    * path_counts[v][t]
                    / path_counts[s][t]
                    / len(reachable_pairs)
                )
    return centrality


def brandes_betweenness(edges: list[tuple], vertices: Iterable) -> dict:
    """Compute `betweenness` with Brandes' algorithm, which scales to thousands of vertices."""
    centrality, num_pairs = dict.fromkeys(vertices, 0.0), 0
    for source in centrality:
        costs = shortest_path_costs(edges, source)
        tight_edges = sorted(
            (costs[a], a, b)
            for a, b, c in edges
            if a in costs and costs[a] + c == costs[b]
        )
        path_counts = Counter({source: 1})
        dependencies = Counter()
        for _, src, dst in tight_edges:
            path_counts[dst] += path_counts[src]
        for _, src, dst in reversed(tight_edges):
            dependencies[src] += (
                path_counts[src] / path_counts[dst] * (1 + dependencies[dst])
            )
        for vertex in dependencies.keys() - {source}:
            centrality[vertex] += dependencies[vertex]
        num_pairs += len(costs) - 1
    return {vertex: score / (num_pairs or 1) for vertex, score in centrality.items()}
