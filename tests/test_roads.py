"""Tests for road query behaviour not covered by the reference SQL comparisons."""

import json
import math
import random
from itertools import combinations

import pytest

from tailback.roads import graph, matching, queries
from tailback.roads.geometry import parse_geometry
from tailback.sources.tables import create_small_dataframe
from tailback.statements import load_statement
from tests.samples import (
    write_data_dir,
    make_message,
    make_kafka_record,
    make_kafka_records_df,
)
from tests.support import (
    assert_same_rows,
    assert_same_table,
    collect_sorted_rows,
    run_sql,
)

DEGREES_PER_METRE = 180 / math.pi / 6_371_000


def test_traffic_map_returns_current_roads_as_geojson(spark, data_dir):
    roads = {
        row["point"]: row
        for row in run_sql(load_statement("current_roads"), data_dir).to_pylist()
    }
    rows = collect_sorted_rows(queries.traffic_map(spark, data_dir))
    assert [point for point, _, _ in rows] == sorted(roads)
    for point, condition, geojson in rows:
        road, feature = roads[point], json.loads(geojson)
        coordinates = feature["geometry"]["coordinates"]
        properties = feature["properties"]
        assert (feature["type"], feature["id"]) == ("Feature", point)
        assert coordinates[0] == [road["src_longitude"], road["src_latitude"]]
        assert len(coordinates) == road["num_coordinates"]
        assert properties["congestion_ratio"] == road["congestion_ratio"]
        assert properties["traffic_condition"] == condition
        assert (condition == "CLOSED") == road["closed"]


def test_splitting_hot_keys_preserves_edges(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr("tailback.operators.joins.BUSY_WEIGHT", 20)
    edges = queries.road_edges(spark, awkward_dir).toArrow()
    assert_same_table(edges, run_sql(load_statement("road_edges"), awkward_dir))


@pytest.mark.parametrize("weight, keys", [(1000, 1000), (0, 1000), (0, 1)])
def test_graph_from_malformed_messages_is_unaffected_by_hot_key_splitting(
    spark, tmp_path, monkeypatch, weight, keys
):
    monkeypatch.setattr("tailback.operators.joins.BUSY_WEIGHT", weight)
    monkeypatch.setattr("tailback.operators.joins.BUSY_KEYS", keys)
    a, b, c = (1.0, 0.0), (2.0, 0.0), (3.0, 0.0)
    # Synthetic malformed messages.
    messages = [
        make_message("back and forth", [a, b, a, b, b]),
        make_message("back and forth", [b, a], currentSpeed=15.0, freeFlowSpeed=20.0),
        make_message("back and forth", [a, b, c], currentSpeed=None),
        make_message("", [a, None, (None, 4.0), (-0.0, 0.0)], currentTravelTime=None),
        make_message("", [a, (0.0, 0.0)], currentTravelTime=60),
        make_message(None, [a, c]),
        make_message("short", [c]),
        make_message("short", []),
        None,
    ]
    records = [make_kafka_record(n, n, text) for n, text in enumerate(messages)]
    input_dir = write_data_dir(tmp_path, geometry=records * 2)
    for query in (queries.road_edges, queries.road_degrees):
        expected = run_sql(load_statement(query.__name__), input_dir)
        assert_same_table(query(spark, input_dir).toArrow(), expected)


@pytest.mark.parametrize(
    "records",
    [[], [make_kafka_record(0, 0, make_message(None, [(1.0, 0.0), (2.0, 0.0)]))]],
)
def test_road_degrees_is_empty_without_valid_paths(spark, tmp_path, records):
    assert queries.road_degrees(
        spark, write_data_dir(tmp_path, geometry=records)
    ).isEmpty()


def test_degrees_with_self_loops_parallel_and_reverse_edges_and_null_or_nan_vertices(
    spark,
):
    a = (1.0, 0.0)
    b = (1.0, 2.0)
    null_vertex = (None, 3.0)
    nan_vertex = (math.nan, 4.0)
    edges = [
        (a, b),
        (a, b),
        (b, (1.0, -0.0)),
        (a, a),
        (null_vertex, a),
        (a, null_vertex),
        (b, null_vertex),
    ]
    edges += [(null_vertex, null_vertex), (nan_vertex, b), (nan_vertex, nan_vertex)]
    schema = ", ".join(
        f"{name} double" for name in (*graph.SOURCE_COLS, *graph.TARGET_COLS)
    )
    degrees_df = graph.compute_degrees(
        create_small_dataframe(spark, [src + dst for src, dst in edges], schema)
    )
    expected = [
        (0.0, 3, 4, 7, 2),
        (2.0, 3, 2, 5, 3),
        (3.0, 3, 2, 5, 2),
        (4.0, 1, 2, 3, 1),
    ]
    assert collect_sorted_rows(degrees_df.drop("latitude")) == expected


def test_only_positional_edges_link_different_geometries_of_a_point(spark):
    old_message = make_message(path=[(1.0, 0.0), (2.0, 0.0)])
    new_message = make_message(path=[(3.0, 0.0), (4.0, 0.0)], currentSpeed=10.0)
    observations_df = graph.observations(
        parse_geometry(make_kafka_records_df(spark, old_message, new_message))
    )
    endpoint_cols = "src_latitude", "dst_latitude"
    assert collect_sorted_rows(
        graph.build_edges_within_messages(observations_df), *endpoint_cols
    ) == [(1, 2), (3, 4)]
    assert collect_sorted_rows(
        graph.build_edges_by_position(observations_df), *endpoint_cols
    ) == [(1, 2), (1, 4), (3, 2), (3, 4)]


def test_snap_respects_max_distance_and_handles_antimeridian(spark):
    vertices = [
        (10 + 249.9 * DEGREES_PER_METRE, 0.0),
        (20 + 250.1 * DEGREES_PER_METRE, 0.0),
        (0.0, -180 + 5 * DEGREES_PER_METRE),
    ]
    points_df = create_small_dataframe(
        spark, [("10,0",), ("20,0",), ("0,180",), ("nowhere",)], "point string"
    )
    snapped_df = matching.snap(
        points_df,
        parse_geometry(make_kafka_records_df(spark, make_message(path=vertices))),
    )
    assert dict(
        collect_sorted_rows(snapped_df, "point", "distance_m")
    ) == pytest.approx({"10,0": 249.9, "20,0": None, "0,180": 5.0})


@pytest.mark.parametrize("threshold", [0.3, 0.5, 0.8])
def test_candidate_filtering_keeps_all_overlapping_pairs(spark, threshold):
    rng = random.Random(4)
    segment_ranges = {
        f"{n:02}": range(*sorted(rng.sample(range(15), 2))) for n in range(40)
    }
    messages = [
        make_message(
            point, [(float(lat), 0.0) for lat in [*segment_range, segment_range.stop]]
        )
        for point, segment_range in segment_ranges.items()
    ]
    expected = []
    for (a, range_a), (b, range_b) in combinations(segment_ranges.items(), 2):
        intersection_size = len({*range_a} & {*range_b})
        union_size = len({*range_a, *range_b})
        if intersection_size / union_size >= threshold:
            expected.append(
                (
                    a,
                    b,
                    len(range_a),
                    len(range_b),
                    intersection_size,
                    intersection_size / union_size,
                )
            )

    overlaps_df = matching.overlaps(
        parse_geometry(make_kafka_records_df(spark, *messages)), threshold
    )
    assert_same_rows(overlaps_df.toArrow(), expected)
