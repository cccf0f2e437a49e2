"""Compare the network queries with brute-force results on roads loaded by the reference SQL."""

import math
from collections import Counter, defaultdict
from functools import cache
from statistics import fmean, pvariance
from types import SimpleNamespace
from unittest.mock import patch

import numpy as np
import pytest

from tailback.graphs.search import BlockGraph
from tailback.network import areas, queries
from tailback.network.junctions import RoadNetwork
from tailback.roads.queries import latest_roads
from tailback.statements import load_statement
from tests import brute_force
from tests.support import assert_same_rows, for_query, collect_sorted_rows, run_sql

HOURS = range(24)


@cache
def roads_of(data_dir: str) -> list[SimpleNamespace]:
    return [
        SimpleNamespace(
            src=(row["src_latitude"], row["src_longitude"]),
            dst=(row["dst_latitude"], row["dst_longitude"]),
            **row,
        )
        for row in run_sql(load_statement("current_roads"), data_dir).to_pylist()
    ]


def road_ends(data_dir: str) -> Counter:
    return Counter(
        endpoint for road in roads_of(data_dir) for endpoint in (road.src, road.dst)
    )


def hubs(data_dir: str) -> list[tuple]:
    degrees = road_ends(data_dir)
    return sorted(degrees, key=lambda junction: (-degrees[junction], junction))[:10]


def load_open_road_edges(data_dir: str) -> list[tuple]:
    return [
        (r.src, r.dst, r.currentTravelTime) for r in roads_of(data_dir) if not r.closed
    ]


def load_free_flow_edges(data_dir: str) -> list[tuple]:
    return [(r.src, r.dst, r.freeFlowTravelTime) for r in roads_of(data_dir)]


def load_segments(data_dir: str) -> set[tuple]:
    rows = (
        run_sql(load_statement("road_segments"), data_dir)
        .select(["src", "dst"])
        .to_pylist()
    )
    return {
        tuple(sorted(tuple(endpoint.values()) for endpoint in row.values()))
        for row in rows
    }


def great_circle_distance_metres(a: tuple, b: tuple) -> float:
    def to_unit_vector(coordinates):
        lat, lon = map(math.radians, coordinates)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return (
        2 * 6_371_000 * math.asin(math.dist(to_unit_vector(a), to_unit_vector(b)) / 2)
    )


@for_query("road_components")
def test_road_components(data_dir, result):
    components = brute_force.components(load_segments(data_dir))
    expected = [
        (*vertex, *min(members), len(members)) for vertex, members in components.items()
    ]
    assert_same_rows(result, expected)


@for_query("road_chains")
def test_road_chains(data_dir, result):
    segments = load_segments(data_dir)
    segments_by_vertex = defaultdict(list)
    for segment in segments:
        for vertex in segment:
            segments_by_vertex[vertex].append(segment)
    adjacent_pairs = [
        tuple(pair) for pair in segments_by_vertex.values() if len(pair) == 2
    ]
    expected = []
    for chain in set(
        brute_force.components(adjacent_pairs + [(s, s) for s in segments]).values()
    ):
        endpoints = sorted(
            v for segment in chain for v in segment if len(segments_by_vertex[v]) != 2
        )
        (src, dst), (start, end) = min(chain), endpoints or [(None, None)] * 2
        expected.append(
            (
                *src,
                *dst,
                *start,
                *end,
                len(chain),
                sum(great_circle_distance_metres(*s) for s in chain),
            )
        )
    assert_same_rows(result, expected)


@for_query("road_pagerank")
def test_road_pagerank(data_dir, result):
    edges = [(road.src, road.dst) for road in roads_of(data_dir)]
    out_degrees = Counter(src for src, _ in edges)
    scores = brute_force.pagerank(edges, road_ends(data_dir))
    expected = [
        (*junction, score, out_degrees[junction]) for junction, score in scores.items()
    ]
    assert_same_rows(result, expected)


def assert_close_to_exact_betweenness(data_dir: str, result) -> None:
    degrees = road_ends(data_dir)
    exact_scores = brute_force.brandes_betweenness(
        load_free_flow_edges(data_dir), degrees
    )
    assert collect_sorted_rows(result) == [
        (*junction, degrees[junction], pytest.approx(score, abs=0.05 if score else 0))
        for junction, score in sorted(exact_scores.items())
    ]


@for_query("junction_betweenness_approx")
def test_approx_betweenness_is_within_tolerance(data_dir, result):
    assert_close_to_exact_betweenness(data_dir, result)


def test_sampled_betweenness_on_large_multi_block_graph(spark, large_dir):
    original_entries = BlockGraph.entries
    with patch.object(
        BlockGraph, "entries", autospec=True, side_effect=original_entries
    ) as entries_spy:
        result_df = queries.junction_betweenness_approx(spark, large_dir)
    assert_close_to_exact_betweenness(large_dir, result_df)
    graph, sources_df = entries_spy.call_args.args
    assert graph.blocks == 4 and graph.lanes > 8
    assert sources_df.count() < len({road.src for road in roads_of(large_dir)})


@for_query("strong_components")
def test_strong_components(data_dir, result):
    edges = [edge[:2] for edge in load_open_road_edges(data_dir)]
    components = brute_force.strong_components(edges, road_ends(data_dir))
    component_edges = [
        (components[src], components[dst])
        for src, dst in edges
        if components[src] != components[dst]
    ]
    src_components, dst_components = zip(*component_edges)
    expected = [
        (
            *junction,
            *min(component),
            len(component),
            component in dst_components,
            component in src_components,
        )
        for junction, component in components.items()
    ]
    assert_same_rows(result, expected)


@for_query("critical_links")
def test_critical_links(data_dir, result):
    link_counts = Counter(
        tuple(sorted((r.src, r.dst))) for r in roads_of(data_dir) if r.src != r.dst
    )
    bridges = brute_force.bridges(set(link_counts))
    expected = [
        (*a, *b, link_counts[a, b], num_disconnected)
        for (a, b), num_disconnected in bridges.items()
    ]
    assert_same_rows(result, expected)


@for_query("fastest_routes_from_hub")
def test_fastest_routes_from_hub(data_dir, result):
    travel_times = brute_force.shortest_path_costs(
        load_open_road_edges(data_dir), hubs(data_dir)[0]
    )
    incoming_roads = defaultdict(list)
    for road in roads_of(data_dir):
        if not road.closed and road.src in travel_times:
            incoming_roads[
                road.dst, travel_times[road.src] + road.currentTravelTime
            ].append(road.point)
    expected = [
        (*j, cost, min(incoming_roads[j, cost], default=None))
        for j, cost in travel_times.items()
    ]
    assert_same_rows(result, expected)


@for_query("hub_travel_times")
def test_hub_travel_times(data_dir, result):
    expected = []
    for src in hubs(data_dir):
        free_flow_times = brute_force.shortest_path_costs(
            load_free_flow_edges(data_dir), src
        )
        current_times = brute_force.shortest_path_costs(
            load_open_road_edges(data_dir), src
        )
        for dst in set(hubs(data_dir)) - {src}:
            delay = (
                current_times[dst] - free_flow_times[dst]
                if dst in current_times
                else None
            )
            expected.append(
                (*src, *dst, free_flow_times.get(dst), current_times.get(dst), delay)
            )
    assert_same_rows(result, expected)


@for_query("closure_detours")
def test_closure_detours(data_dir, result):
    edges = [
        (src, dst, seconds * 10**6 + 1)
        for src, dst, seconds in load_open_road_edges(data_dir)
    ]
    expected = []
    for road in (road for road in roads_of(data_dir) if road.closed):
        cost = brute_force.shortest_path_costs(edges, road.src).get(road.dst, 10**12)
        seconds, num_roads = divmod(cost, 10**6)
        detour = (seconds, num_roads, seconds - road.freeFlowTravelTime)
        expected.append((road.point, *(detour if seconds <= 900 else [None] * 3)))
    assert_same_rows(result, expected)


@for_query("jam_clusters")
def test_jam_clusters(data_dir, result):
    jammed_roads = [
        road
        for road in roads_of(data_dir)
        if road.closed or road.congestion_ratio < 0.6
    ]
    components = brute_force.components((road.src, road.dst) for road in jammed_roads)
    expected = []
    for road in jammed_roads:
        cluster = [other for other in jammed_roads if other.src in components[road.src]]
        delay = sum(r.currentTravelTime - r.freeFlowTravelTime for r in cluster)
        length = sum(r.length_m for r in cluster)
        expected.append(
            (road.point, min(r.point for r in cluster), len(cluster), length, delay)
        )
    assert_same_rows(result, expected)


def _load_hourly_travel_time_edges(data_dir: str) -> list[tuple]:
    delays = defaultdict(list)
    for row in run_sql(load_statement("settled_windows"), data_dir).to_pylist():
        if row["road_closure_flag"] != 1:
            delays[row["point"], row["hour_of_day"]].append(row["avg_delay_10min"])
    mean_delays = {key: fmean(values) for key, values in delays.items()}
    network_delay_ratios = []
    for hour in HOURS:
        observed_roads = [
            road for road in roads_of(data_dir) if (road.point, hour) in mean_delays
        ]
        total_free_flow = sum(road.freeFlowTravelTime for road in observed_roads)
        network_delay_ratios.append(
            sum(mean_delays[road.point, hour] for road in observed_roads)
            / (total_free_flow or 1)
        )

    def make_travel_time_fn(road):
        base_time = road.freeFlowTravelTime
        hourly_times = [
            max(
                1,
                base_time
                + mean_delays.get((road.point, h), base_time * network_delay_ratios[h]),
            )
            for h in HOURS
        ]
        hourly_times = [
            min(hourly_times[(h + wait) % 24] + 3600 * wait for wait in HOURS)
            for h in HOURS
        ]
        return lambda time: np.interp(
            time, np.arange(1800, 86_400, 3600), hourly_times, period=86_400
        )

    return [
        (road.src, road.dst, make_travel_time_fn(road)) for road in roads_of(data_dir)
    ]


@for_query("predicted_route_times")
def test_predicted_route_times(data_dir, result):
    edges = _load_hourly_travel_time_edges(data_dir)
    expected = []
    for src in hubs(data_dir):
        arrivals_by_hour = [
            brute_force.shortest_path_costs(edges, src, at=hour * 3600)
            for hour in HOURS
        ]
        for dst in set(hubs(data_dir)) - {src}:
            durations = [
                float(arrivals[dst] - h * 3600) if dst in arrivals else None
                for h, arrivals in enumerate(arrivals_by_hour)
            ]
            for hour, duration in enumerate(durations):
                expected.append(
                    (*src, *dst, hour, duration, duration and duration - min(durations))
                )
    rows = collect_sorted_rows(result)
    assert rows == [pytest.approx(row, abs=1e-6) for row in sorted(expected)]


@for_query("traffic_zones")
def test_zones_are_connected_homogeneous_and_meet_min_size(data_dir, result):
    rows = [SimpleNamespace(**row) for row in result.to_pylist()]
    junctions = {(row.latitude, row.longitude): row for row in rows}
    zone_ids = {
        j: (row.zone_latitude, row.zone_longitude) for j, row in junctions.items()
    }
    zones = brute_force.groups(zone_ids.items())
    edges = [(road.src, road.dst) for road in roads_of(data_dir)]
    intra_zone_edges = [(src, dst) for src, dst in edges if zones[src] == zones[dst]]
    components = brute_force.components(edges)

    assert (
        len(rows) == len(junctions) and junctions.keys() == road_ends(data_dir).keys()
    )
    assert (
        brute_force.components(intra_zone_edges + [(j, j) for j in junctions]) == zones
    )
    assert all(len(zones[j]) >= 12 or zones[j] == components[j] for j in junctions)
    assert all(row.zone_junctions == len(zones[j]) for j, row in junctions.items())
    assert len(set(zones.values())) > len(set(components.values()))
    assert len(intra_zone_edges) > 0.75 * len(edges)
    intra_zone_variance = pvariance(
        row.congestion_ratio - row.zone_congestion_ratio for row in rows
    )
    assert intra_zone_variance < pvariance(row.congestion_ratio for row in rows)


def test_congestion_aware_zoning_reduces_intra_zone_variance(spark, large_dir):
    network = RoadNetwork.of(latest_roads(spark, large_dir))

    def compute_intra_zone_variance(contrast: float) -> float:
        rows = areas.assign_zones(network, contrast=contrast).collect()
        return pvariance(
            row.congestion_ratio - row.zone_congestion_ratio for row in rows
        )

    assert compute_intra_zone_variance(0.2) < 0.97 * compute_intra_zone_variance(
        math.inf
    )
