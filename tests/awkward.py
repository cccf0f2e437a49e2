"""Generate a small edge-case dataset with ties, duplicates, gaps and invalid records.

All data, including the corrupted messages, is synthetic.
"""

import math
import random
from pathlib import Path

from tailback.schemas import FEATURES
from tests.samples import (
    ABSENT,
    METRICS,
    body,
    write_data_dir,
    make_message,
    make_kafka_record,
    make_response,
    window,
)

HOT_POINT = "10.0010,20.0010"
POINTS = [
    *[HOT_POINT] * 6,
    f" {HOT_POINT}  ",
    f"{HOT_POINT}\t",
    "10.0040,20.00201",
    "-0.001,-0.0100",
    "15.2100,-150.7931",
    "0.29,179.9999",
    "89.9999,0",
    "91.0,0.0",
    "10.0,1e1",
    "Östra ramp",
    "",
    None,
]
KEYS = ["k", "k", "K ", "", None]
MALFORMED_MESSAGES = [
    None,
    "",
    "warming up",
    "{}",
    "[1]",
    f"[{make_message()}]",
    make_message()[:40],
    "null",
]
METRIC_FAULTS = [
    *({name: value} for name in METRICS for value in (None, ABSENT)),
    {"currentSpeed": math.nan},
    {"freeFlowSpeed": math.nan},
    {"currentSpeed": "12.5"},
    {"currentSpeed": -1},
    {"freeFlowSpeed": 0},
    {"currentTravelTime": 12.0},
    {"freeFlowTravelTime": 0},
    {"currentSpeed": -1, "freeFlowTravelTime": 0},
    {"confidence": 1.2},
    {"roadClosure": "true"},
    {"frc": " frc1 "},
    {"frc": ""},
    {"frc": 3},
    {"CurrentSpeed": 5.0, "note": "x" * 500},
]


def _generate_metrics(rng: random.Random) -> dict:
    metrics = {
        "currentSpeed": rng.choice(
            [0, 4.0, 8.0, 12.0, 12.5, 19.8, 24.0, 30.0, 32.2, 36.0, 44.0]
        ),
        "currentTravelTime": rng.choice([50, 60, 60, 120, 240, 300, 450]),
        "freeFlowTravelTime": rng.choice([60, 60, 120]),
        "roadClosure": rng.random() < 0.2,
    }
    return metrics | (rng.choice(METRIC_FAULTS) if rng.random() < 0.25 else {})


def _generate_records(
    rng: random.Random, messages: list, duration_minutes: int
) -> list[dict]:
    """Generate Kafka records with offset gaps and duplicates.

    Timestamps are rounded to 30 seconds so that ties and exact boundary values are common.
    """
    last_offsets, records = [2**33 - 40] * 3, []
    for n, message in enumerate(messages):
        partition = rng.randrange(3)
        last_offsets[partition] += rng.choice([1, 1, 1, 1, 2, 9, 40_000])
        lateness = rng.choice([0, 0, 0, 0, 0.5, 10, 25])
        key = rng.choice(KEYS)
        event_time = round(2 * duration_minutes * n / len(messages)) / 2 - lateness - 60
        record = make_kafka_record(
            last_offsets[partition], event_time, message, partition, key
        )
        records += [record] * rng.choice([1, 1, 1, 1, 2, 3])
    return records


def _generate_flow_records(rng: random.Random) -> list[dict]:
    messages = [
        make_message(rng.choice(POINTS), **_generate_metrics(rng)) for _ in range(900)
    ] + MALFORMED_MESSAGES
    messages += [
        make_message(f"road {n % 20}", **_generate_metrics(rng)) for n in range(200)
    ]
    rng.shuffle(messages)
    return _generate_records(rng, messages, 300)


def _generate_paths(rng: random.Random) -> dict[str, list]:
    """Generate a street grid with one-way, parallel and overlapping roads, plus unusual geometries."""

    def grid_point(row: float, column: float) -> tuple:
        return round(10 + row * 0.002, 6), round(20 + column * 0.002, 6)

    paths = []
    for row, column in ((r, c) for r in range(5) for c in range(5)):
        for d_row, d_col in ((0, 1), (1, 0)):
            path = [
                grid_point(row + d_row * frac, column + d_col * frac)
                for frac in (0, 0.25, 0.5, 1)
            ]
            reversed_path = path[::-1]
            paths += rng.choice(
                [
                    [],
                    [path],
                    [reversed_path],
                    [path, reversed_path],
                    [path, path, path[1:]],
                ]
            )
    paths += [
        [(30.0, 30.0), (30.001, 30.0), (30.001, 30.001), (30.0, 30.0)],
        [grid_point(0, 0), grid_point(-1, 0), grid_point(-1, -1), grid_point(0, 0)],
        [(31.0, 31.0), (31.0, 31.0)],
        [(0.29, -179.9995), (0.29, -179.99)],
        [(89.9999, 180.0), (89.99, 180.0)],
        [(0.0, -0.0101), (0.0, 0.0)],
    ]
    return {HOT_POINT: paths[0]} | {
        f"road {n}": path for n, path in enumerate(paths[1:])
    }


def _generate_geometry_records(rng: random.Random) -> list[dict]:
    messages = list(MALFORMED_MESSAGES)
    for point, path in _generate_paths(rng).items():
        first, *rest = path
        edge_cases = [
            path[::-1],
            [first],
            [],
            [first, None, *rest],
            [*path, (None, 20.0)],
            [first, *path],
        ]
        for _ in range(40 if point == HOT_POINT else 3):
            name = rng.choice([point] * 8 + [f" {point} ", None])
            geometry = rng.choice(edge_cases) if rng.random() < 0.2 else path
            messages.append(make_message(name, geometry, **_generate_metrics(rng)))
    messages += [
        make_message(HOT_POINT),
        make_message(HOT_POINT, coordinates=None),
        make_message(HOT_POINT, coordinates="none"),
    ]
    rng.shuffle(messages)
    return _generate_records(rng, messages, 200)


def _generate_responses(rng: random.Random) -> list[dict]:
    payloads = [body(**_generate_metrics(rng)) for _ in range(300)] + [
        *MALFORMED_MESSAGES,
        "<html>",
        body()[:60],
    ] * 2
    statuses = [200] * 8 + [203, 500, None]
    points = [HOT_POINT, " b ", "b"]
    return [
        make_response(
            n, payload, rng.choice(statuses), rng.choice(points), rng.randrange(200)
        )
        for n, payload in enumerate(payloads)
    ]


def _generate_history(rng: random.Random) -> list[dict]:
    """Generate feature windows for the two hours around midnight on nine days.

    Includes missing windows, reruns, misaligned start times and nulls.
    """
    rows = []
    for point in [HOT_POINT, "UNKNOWN", *(f"road {n}" for n in range(13))]:
        for minutes in (
            day * 1440 + m for day in range(-9, 0) for m in range(-60, 60, 10)
        ):
            for _ in range(rng.choice([0, 1, 1, 1, 1, 2])):
                row = window(
                    point,
                    minutes + rng.choice([0] * 40 + [3]),
                    rng.choice([0.0, 12.0, 20.0, 30.0, 31.0, 32.0, 32.5, 33.0, 39.2]),
                    traffic_events_10min=rng.choice([0, 1, 5, 5]),
                    road_closure_flag=int(rng.random() < 0.1),
                )
                if rng.random() < 0.04:
                    row[rng.choice([*FEATURES.names[1:8], "road_closure_flag"])] = None
                elif rng.random() < 0.02:
                    row[rng.choice(FEATURES.names[3:8])] = math.nan
                rows += [row] * rng.choice([1] * 9 + [2])
    return rows


def write(output_dir: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    return write_data_dir(
        output_dir,
        _generate_flow_records(rng),
        _generate_geometry_records(rng),
        _generate_responses(rng),
        _generate_history(rng),
    )
