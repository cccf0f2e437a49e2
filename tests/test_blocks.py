"""Property-based tests for the per-block array routines on small graphs."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tailback.graphs.block_components import lowest_connected, strongly_connected
from tailback.graphs.block_search import (
    ALL_ORIGINS,
    Block,
    spread_demand,
    spread_labels,
)
from tests import brute_force

NUM_VERTICES = 9
VERTICES = range(NUM_VERTICES)

vertex = st.integers(0, NUM_VERTICES - 1)
graphs = st.lists(st.tuples(vertex, vertex, st.integers(1, 3)), min_size=1, max_size=25)
no_deadline = settings(deadline=None, database=None)


def _ends(edges):
    return np.array([edge[0] for edge in edges]), np.array([edge[1] for edge in edges])


def _make_block(edges) -> Block:
    rows = [
        {"src": src, "dst": dst, "costs": [float(cost)], "parallel": 1.0}
        for src, dst, cost in edges
    ]
    return Block(pa.Table.from_pylist(rows), 0, NUM_VERTICES)


def _make_initial_labels() -> pa.Table:
    label = {"cost": 0.0, "routes": 1.0, "weight": 1.0, "demand": 0.0}
    return pa.Table.from_pylist([{"origin": v, "vertex": v} | label for v in VERTICES])


@no_deadline
@given(graphs)
def test_connected_components_match_brute_force(edges):
    expected = brute_force.components(
        [edge[:2] for edge in edges] + [(v, v) for v in VERTICES]
    )
    roots = lowest_connected(*_ends(edges), NUM_VERTICES)
    assert roots.tolist() == [min(expected[v]) for v in VERTICES]


@no_deadline
@given(graphs)
def test_strongly_connected_components_match_brute_force(edges):
    roots = strongly_connected(*_ends(edges), NUM_VERTICES)
    expected = brute_force.strong_components([edge[:2] for edge in edges], VERTICES)
    assert roots.tolist() == [min(expected[v]) for v in VERTICES]


@no_deadline
@given(graphs, st.integers(0, 12))
def test_labels_match_shortest_path_costs_within_limit(edges, limit):
    labels = pa.concat_tables(
        spread_labels(_make_block(edges), _make_initial_labels(), "all", limit)
    )
    assert {
        (row["origin"], row["vertex"]): row["cost"] for row in labels.to_pylist()
    } == {
        (origin, target): cost
        for origin in VERTICES
        for target, cost in brute_force.shortest_path_costs(edges, origin).items()
        if cost <= limit
    }


@no_deadline
@given(graphs)
def test_demand_counts_trips_through_each_vertex(edges):
    rows = pa.concat_tables(
        spread_demand(_make_block(edges), _make_initial_labels())
    ).to_pylist()
    demand_by_vertex = {
        row["vertex"]: row["demand"] for row in rows if row["origin"] == ALL_ORIGINS
    }
    total_trips = (
        sum(row["demand"] for row in rows if row["origin"] == row["vertex"])
        - NUM_VERTICES
    )
    betweenness = brute_force.betweenness(edges, VERTICES)
    assert demand_by_vertex == pytest.approx(
        {v: score * total_trips for v, score in betweenness.items() if score}
    )
