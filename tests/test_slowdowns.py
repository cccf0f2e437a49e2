"""Tests for slowdown detection against a reference implementation, using synthetic readings."""

import random
from datetime import timedelta

import pytest

from tailback.readings.events import detect_slowdowns
from tailback.sources.tables import create_small_dataframe
from tests.samples import at
from tests.support import assert_same_rows

READING_SCHEMA = "msg_partition int, msg_offset long, point string, msg_time timestamp, currentSpeed double"


def expected_slowdowns(
    rows: list[tuple], lookback: timedelta, drop: float
) -> list[tuple]:
    moving_rows = {row for row in rows if None not in row[2:] and row[4] > 0}
    slowdowns = []
    for row in moving_rows:
        *_, point, time, speed = row
        recent_speeds = [
            s
            for *_, p, t, s in moving_rows
            if p == point and time - lookback <= t < time
        ]
        if recent_speeds and speed < max(recent_speeds) * drop:
            slowdowns.append((*row, max(recent_speeds), len(recent_speeds)))
    return slowdowns


@pytest.mark.parametrize("weight, keys", [(10_000, 1000), (0, 1000), (0, 4)])
@pytest.mark.parametrize("minutes, drop", [(10, 0.5), (7, 1.5)])
def test_handles_ties_duplicates_and_nulls_across_skew_settings(
    spark, monkeypatch, weight, keys, minutes, drop
):
    monkeypatch.setattr("tailback.operators.joins.BUSY_WEIGHT", weight)
    monkeypatch.setattr("tailback.operators.joins.BUSY_KEYS", keys)
    rng = random.Random(1)
    lookback = timedelta(minutes=minutes)
    times = [
        at(n) + timedelta(microseconds=micros)
        for n in range(-15, 135)
        for micros in (-1, 0, 1)
    ]
    column_values = (
        [0, 1, None],
        [*range(20), None],
        ["a", "a", "", None],
        times + [None] * 20,
        [None, -1.0, 0.0, 5.0, 10.0, 20.0, 20.0, 21.0, 40.0],
    )
    rows = [tuple(map(rng.choice, column_values)) for _ in range(900)]
    rows += rows[::3]
    expected = expected_slowdowns(rows, lookback, drop)
    assert len(expected) > 100
    assert_same_rows(
        detect_slowdowns(
            create_small_dataframe(spark, rows, READING_SCHEMA), lookback, drop
        ).toArrow(),
        expected,
    )


def test_lookback_covers_exactly_ten_minutes_across_midnight(spark):
    microsecond = timedelta(microseconds=1)
    times = at(0) - microsecond, at(10) - microsecond, at(10)
    rows = [
        (0, n, "a", time, speed)
        for n, (time, speed) in enumerate(zip(times, (50, 5, 5)))
    ]
    assert_same_rows(
        detect_slowdowns(create_small_dataframe(spark, rows, READING_SCHEMA)).toArrow(),
        [(*rows[1], 50, 1)],
    )


@pytest.mark.parametrize("rows", [[], [(0, 0, "a", at(0), 0.0)], [(None,) * 5]])
def test_returns_no_slowdowns_without_positive_speeds(spark, rows):
    assert detect_slowdowns(
        create_small_dataframe(spark, rows, READING_SCHEMA)
    ).isEmpty()
