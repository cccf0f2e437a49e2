"""Test the prediction and graph pipelines and the road estimates against pure-Python references."""

import math
from collections import Counter, defaultdict
from statistics import fmean
from unittest.mock import patch

import pyarrow.parquet as pq

from tailback.plans.batch_jobs import graph_chain
from tailback.roads import estimates
from tailback.roads.queries import unobserved_road_estimates
from tailback.schemas import DELAY_INPUTS, RESPONSE
from tailback.settings import Settings
from tailback.sources.dataset import responses_path
from tailback.statements import load_statement
from tests.samples import (
    at,
    body,
    write_data_dir,
    write_stream_file,
    make_message,
    make_kafka_record,
    make_response,
)
from tests.support import assert_same_rows, for_query, collect_sorted_rows, run_sql
from tests.test_network import roads_of
from tests.test_publishing import expected_messages


def expected_messages_with_timestamps(data_dir: str, geometry: bool) -> list[tuple]:
    messages = expected_messages(data_dir, geometry)
    polls = collect_sorted_rows(
        pq.read_table(responses_path(data_dir)), "polled_at", "response_id"
    )
    return [
        (polled_at, messages[response_id])
        for polled_at, response_id in polls
        if response_id in messages
    ]


def compute_ratio_and_delay(message: dict) -> tuple[float, int]:
    free_flow_speed = message["freeFlowSpeed"]
    ratio = message["currentSpeed"] / free_flow_speed if free_flow_speed > 0 else 0
    return ratio, message["currentTravelTime"] - message["freeFlowTravelTime"]


@for_query("responses_to_predictions")
def test_prediction_pipeline_aggregates_and_scores_responses(data_dir, result):
    windows = defaultdict(list)
    for polled_at, msg in expected_messages_with_timestamps(data_dir, geometry=False):
        if (
            msg["freeFlowSpeed"] > 0
            and msg["freeFlowTravelTime"] > 0
            and 0 <= msg["confidence"] <= 1
        ):
            reading = (
                msg["currentSpeed"],
                *compute_ratio_and_delay(msg),
                msg["roadClosure"],
            )
            windows[msg["point"].strip(" "), int(polled_at.timestamp() // 600)].append(
                reading
            )
    expected = []
    for (point, window_index), readings in windows.items():
        speeds, ratios, delays, closure_flags = zip(*readings)
        bounds = (window_index * 600_000_000, (window_index + 1) * 600_000_000)
        means = map(fmean, (speeds, delays, ratios))
        counts = (len(speeds), int(any(closure_flags)))
        expected.append((point, *bounds, *means, max(speeds), min(speeds), *counts))
    assert_same_rows(result.drop_columns("predicted_delay_seconds"), expected)

    delays, predictions = zip(
        *collect_sorted_rows(result, "avg_delay_10min", "predicted_delay_seconds")
    )
    assert math.dist(delays, predictions) < math.dist(
        delays, [fmean(delays)] * len(delays)
    )
    distinct_rows = set(
        collect_sorted_rows(result, *DELAY_INPUTS, "predicted_delay_seconds")
    )
    assert len(distinct_rows) == len({row[:-1] for row in distinct_rows})


@for_query("responses_to_road_graph")
def test_graph_pipeline_builds_edges_from_responses(data_dir, result):
    deduplicated = defaultdict(dict)
    for _, msg in expected_messages_with_timestamps(data_dir, geometry=True):
        coords = [coord or {} for coord in msg["coordinates"]]
        path = [
            (coord.get("latitude", 0), coord.get("longitude", 0)) for coord in coords
        ]
        if len(path) >= 2:
            deduplicated[msg["point"]].setdefault(
                tuple(msg.values())[1:5], (path, compute_ratio_and_delay(msg))
            )
    edges = {
        (point, src, dst, metrics)
        for point, readings in deduplicated.items()
        for other_path in {tuple(path) for path, _ in readings.values()}
        for path, metrics in readings.values()
        for src, dst in zip(path, other_path[1:])
    }
    degree = Counter(vertex for _, src, dst, _ in edges for vertex in (src, dst))
    expected = [
        (point, *src, *dst, *metrics, degree[src], degree[dst])
        for point, src, dst, metrics in edges
    ]
    assert_same_rows(result, expected)


def test_graph_pipeline_handles_out_of_order_batches(spark, tmp_path):
    earlier_path = [(1.0, 1.0), (2.0, 2.0)]
    later_path = [(1.0, 1.0), (3.0, 3.0)]
    for response in (
        make_response(1, body(later_path), minutes=5),
        make_response(2, body(earlier_path), minutes=1),
    ):
        write_stream_file(tmp_path / "responses", [response], RESPONSE)
        edges_df = graph_chain(spark, Settings(str(tmp_path)))
    assert collect_sorted_rows(edges_df) == [("a", 1.0, 1.0, 2.0, 2.0, 0.75, 20, 1, 1)]
    assert Settings(str(tmp_path)).geometry().read(spark).count() == 2


@for_query("unobserved_road_estimates")
def test_estimates_propagate_from_observed_roads(data_dir, result):
    endpoints = {road.point: {road.src, road.dst} for road in roads_of(data_dir)}
    neighbours = {
        a: [b for b in endpoints if a != b and endpoints[a] & endpoints[b]]
        for a in endpoints
    }
    ratios_by_hour = defaultdict(lambda: defaultdict(list))
    for row in run_sql(load_statement("clean_readings"), data_dir).to_pylist():
        if (
            row["point"] in endpoints
            and row["currentSpeed"] > 0
            and not row["roadClosure"]
        ):
            hour = row["msg_time"].replace(minute=0, second=0, microsecond=0)
            ratios_by_hour[hour][row["point"]].append(row["congestion_ratio"])
    expected = []
    for hour, ratios in ratios_by_hour.items():
        values = observed = {point: fmean(samples) for point, samples in ratios.items()}
        hops = dict.fromkeys(observed, 0)
        for hop in range(1, 11):
            neighbour_values = {
                a: [values[b] for b in neighbours[a] if b in values] for a in endpoints
            }
            values = {
                point: fmean(samples)
                for point, samples in neighbour_values.items()
                if samples
            } | observed
            hops = dict.fromkeys(values, hop) | hops
        expected += [
            (a, hour, len(ratios.get(a, ())), values.get(a), hops.get(a))
            for a in endpoints
        ]
    assert any(hops for *_, hops in expected)
    assert_same_rows(result, expected)


def test_estimates_materialize_one_row_per_link_across_many_hours(spark, tmp_path):
    roads = [
        make_message(f"road {n}", [(1.0, 1.0 + n), (1.0, 2.0 + n)]) for n in range(12)
    ]
    hours = range(1, 60, 2)
    readings = {
        hour: make_message("road 0", currentSpeed=hour, freeFlowSpeed=100)
        for hour in hours
    }
    flow = [
        make_kafka_record(hour, 60 * hour + 5, reading)
        for hour, reading in readings.items()
    ]
    data_dir = write_data_dir(
        tmp_path, flow, [make_kafka_record(n, 0, road) for n, road in enumerate(roads)]
    )
    with patch.object(
        estimates, "materialize", side_effect=estimates.materialize
    ) as materialize_spy:
        result = unobserved_road_estimates(spark, data_dir).toArrow()
    expected = [
        (
            f"road {n}",
            at(60 * hour),
            int(n == 0),
            *((hour / 100, n) if n <= 10 else (None, None)),
        )
        for n in range(12)
        for hour in hours
    ]
    assert_same_rows(result, expected)
    assert materialize_spy.call_args.args[0].count() == 2 * len(roads)
