"""Tests that approximate queries stay within their error bounds of the exact results."""

from collections import Counter

import pytest

from tailback.ingest.queries import busiest_points_approx
from tailback.statements import load_statement
from tests.samples import write_data_dir, make_message, make_kafka_record
from tests.support import collect_sorted_rows, run_sql


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory) -> str:
    """Write a dataset with more distinct points, keys and speeds than a sketch can store."""
    points = [f"busy {n % 7}" if n % 10 == 0 else f"point {n}" for n in range(30_000)]
    flow_records = [
        make_kafka_record(
            n,
            n % 120,
            make_message(point, currentSpeed=n * 7919 % 4001 / 100),
            key=point,
        )
        for n, point in enumerate(points)
    ]
    return write_data_dir(tmp_path_factory.mktemp("crowded"), flow=flow_records)


@pytest.fixture(params=["awkward_dir", "crowded_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def load_readings(data_dir: str) -> list[dict]:
    rows = run_sql(load_statement("clean_readings"), data_dir).to_pylist()
    for row in rows:
        row["hour"] = row["msg_time"].replace(minute=0, second=0, microsecond=0)
        row["day"] = row["hour"].replace(hour=0)
    return rows


def test_finds_heavy_hitters_and_excludes_rare_keys(spark, folder):
    keys = run_sql(load_statement("parsed_flow_messages"), folder)[
        "message_key"
    ].drop_null()
    exact_counts = Counter(keys.to_pylist())
    total = len(keys)

    rows = collect_sorted_rows(busiest_points_approx(spark, folder))

    heavy_hitters = {
        key for key, count in exact_counts.items() if count >= 0.01 * total
    }
    assert heavy_hitters and heavy_hitters <= {key for key, _, _ in rows}
    for key, estimate, total_rows in rows:
        assert total_rows == total and exact_counts[key] >= 0.005 * total
        assert estimate == pytest.approx(exact_counts[key], abs=0.005 * total)
