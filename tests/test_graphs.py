"""Tests for the graph algorithms, using tiny blocks so most work crosses block boundaries."""

import random
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import functions as F

from tailback.graphs.centrality import estimate_betweenness, pagerank
from tailback.graphs.components import connected_components
from tailback.graphs.search import (
    BlockGraph,
    build_min_cost_edges,
    init_per_origin_searches,
)
from tailback.graphs.strong import strong_components
from tailback.sources.tables import create_small_dataframe
from tests import brute_force


def make_edges_df(spark, edges):
    return create_small_dataframe(spark, edges, "src long, dst long, cost long")


def make_grid_edges(num_rows: int, num_cols: int) -> list[tuple]:
    """Build a grid graph with many tied costs and some one-way and parallel edges."""
    rng = random.Random(5)
    num_vertices = num_rows * num_cols
    pairs = [(v, v + 1) for v in range(num_vertices) if (v + 1) % num_cols]
    pairs += [(v, v + num_cols) for v in range(num_vertices - num_cols)]
    return [
        (src, dst, rng.randint(1, 2))
        for src, dst in brute_force.to_undirected(pairs)
        for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 2]))
    ]


def compute_shortest_path_costs(graph: BlockGraph, num_origins: int) -> dict:
    searches = init_per_origin_searches(
        graph.edges.sparkSession.range(num_origins).toDF("origin")
    )
    return {
        (row.origin, row.vertex): row.cost
        for row in graph.costs_from(searches).collect()
    }


def test_connected_components_of_shuffled_path_star_and_self_loop(spark):
    path = random.Random(1).sample(range(200), 200)
    pairs = [
        *zip(path, path[1:]),
        *((900, leaf) for leaf in range(300, 400)),
        (7000, 7000),
    ]
    components_df = connected_components(make_edges_df(spark, pairs), block_edges=30)
    expected = {
        vertex: min(members)
        for vertex, members in brute_force.components(pairs).items()
    }
    assert sorted(components_df.collect()) == sorted(expected.items())


def test_strong_components_of_cycles_spanning_multiple_blocks(spark):
    cycle_edges = [(v, (v + 2) % 24) for v in range(24)]
    pairs = [*cycle_edges, (0, 1), (1, 24), (24, 25), (26, 0), (25, 25)]
    components_df = strong_components(
        make_edges_df(spark, pairs), size=28, block_edges=8
    )
    assert brute_force.groups(components_df.collect()) == brute_force.strong_components(
        pairs, range(28)
    )


def test_shortest_paths_across_blocks_respect_cost_limit(spark):
    edges = make_grid_edges(6, 3)
    edges_df = build_min_cost_edges(make_edges_df(spark, edges), F.col("cost"))
    graph = BlockGraph.of(edges_df, 18, origins=600, limit=6, block_vertices=5)
    assert compute_shortest_path_costs(graph, 18) == {
        (origin, vertex): cost
        for origin in range(18)
        for vertex, cost in brute_force.shortest_path_costs(edges, origin).items()
        if cost <= 6
    }


@pytest.mark.parametrize("stretch", [1, 3])
def test_search_step_count_is_bounded_with_repeated_block_crossings(spark, stretch):
    positions_by_side = sorted(range(601), key=lambda n: (n // stretch % 2, n))
    path = [positions_by_side.index(n) for n in range(601)]
    edges_df = make_edges_df(spark, brute_force.to_undirected(zip(path, path[1:])))
    graph = BlockGraph.of(build_min_cost_edges(edges_df, F.lit(1)), 601)
    with patch.object(
        BlockGraph, "cross", autospec=True, side_effect=BlockGraph.cross
    ) as cross_spy:
        costs = compute_shortest_path_costs(graph, 1)
    assert costs == {(0, vertex): hops for hops, vertex in enumerate(path)}
    assert graph.blocks == 4 and cross_spy.call_count <= graph.blocks


def test_search_stops_early_once_targets_are_settled(spark):
    edges_df = make_edges_df(
        spark, brute_force.to_undirected((v, v + 1) for v in range(399))
    )
    graph = BlockGraph.of(
        build_min_cost_edges(edges_df, F.lit(1)), 400, block_vertices=20
    )
    targets_df = create_small_dataframe(
        spark, [(0, 0), (0, 7), (0, 30)], "origin long, vertex long"
    )
    with patch.object(
        BlockGraph, "cross", autospec=True, side_effect=BlockGraph.cross
    ) as cross_spy:
        costs_df = graph.costs_to(init_per_origin_searches(targets_df), targets_df)
    assert sorted(costs_df.collect()) == [(0, 0, 0), (0, 7, 7), (0, 30, 30)]
    assert graph.blocks == 20 and cross_spy.call_count <= 3


def test_blocks_scale_with_vertex_count_and_lanes_with_origin_count(spark):
    edges_df = build_min_cost_edges(make_edges_df(spark, [(0, 1, 1)]), F.col("cost"))
    small = BlockGraph.of(edges_df, 100, origins=100)
    large = BlockGraph.of(edges_df, 4_000_000, 12_800)
    assert (small.blocks, small.lanes, large.blocks, large.lanes) == (4, 1, 10, 100)


def test_time_dependent_shortest_paths_across_blocks(spark):
    rng = random.Random(2)
    pairs = sorted({edge[:2] for edge in make_grid_edges(4, 2)})
    edges = [
        (*pair, [rng.uniform(20_000, 40_000) for _ in range(4)], 0.0) for pair in pairs
    ]
    edges_df = create_small_dataframe(
        spark, edges, "src long, dst long, costs array<double>, parallel double"
    )

    def make_cost_function(costs):
        return lambda time: np.interp(
            time, range(0, 86_400, 21_600), costs, period=86_400
        )

    time_dependent_edges = [
        (src, dst, make_cost_function(costs)) for src, dst, costs, _ in edges
    ]
    expected = {
        (o, v): c
        for o in range(8)
        for v, c in brute_force.shortest_path_costs(time_dependent_edges, o).items()
    }
    graph = BlockGraph.of(edges_df, 8, origins=8, block_vertices=3)
    assert compute_shortest_path_costs(graph, 8) == pytest.approx(expected)


def test_pagerank_with_hub_and_dangling_vertices(spark, monkeypatch):
    monkeypatch.setattr("tailback.graphs.centrality._HUB_DEGREE", 5)
    pairs = [*((0, leaf) for leaf in range(9)), (0, 1), (1, 2), (2, 0)]
    scores_df = pagerank(make_edges_df(spark, pairs), size=10, iterations=3).select(
        "vertex", "score"
    )
    assert dict(scores_df.collect()) == pytest.approx(
        brute_force.pagerank(pairs, range(10), 3)
    )


def compute_betweenness(spark, edges, num_vertices, samples, **options) -> dict:
    edges_df = build_min_cost_edges(
        make_edges_df(spark, edges), F.col("cost"), count_routes=True
    )
    graph = BlockGraph.of(edges_df, num_vertices, samples, **options)
    return dict(estimate_betweenness(graph, samples).collect())


def test_betweenness_across_blocks_is_exact_when_all_origins_are_sampled(spark):
    edges = make_grid_edges(5, 3)
    expected = brute_force.betweenness(edges, range(15))
    scores = compute_betweenness(spark, edges, 15, samples=15, block_vertices=5)
    assert scores == pytest.approx(
        {vertex: score for vertex, score in expected.items() if score}
    )


def test_betweenness_pass_count_is_bounded_with_repeated_block_crossings(spark):
    path = [n // 2 + n % 2 * 16 for n in range(32)]
    edges = [(*pair, 1) for pair in brute_force.to_undirected(zip(path, path[1:]))]
    edges += edges[::5]
    per_block = BlockGraph.per_block
    with patch.object(
        BlockGraph, "per_block", autospec=True, side_effect=per_block
    ) as per_block_spy:
        scores = compute_betweenness(spark, edges, 32, samples=32)
    expected = brute_force.betweenness(edges, range(32))
    assert scores == pytest.approx(
        {vertex: score for vertex, score in expected.items() if score}
    )
    assert per_block_spy.call_count <= 6


def test_sampled_betweenness_approximates_exact_scores(spark):
    small_component_edges = [(v, v + 1, 1) for v in range(144, 300) if (v + 1) % 4]
    edges = make_grid_edges(12, 12) + small_component_edges
    scores = compute_betweenness(spark, edges, 300, samples=80)
    for vertex, expected in brute_force.betweenness(edges, range(300)).items():
        assert scores.get(vertex, 0) == pytest.approx(
            expected, abs=0.05 if expected else 0
        )
