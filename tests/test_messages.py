"""Tests for parsing, null filling, validation and classification. Malformed inputs are synthetic."""

import math

import pytest
from pyspark.sql import functions as F

from tailback.functions import conditions, geo
from tailback.ingest.cleaning import to_clean_messages, to_readings, to_rejects
from tailback.ingest.messages import parse_messages
from tailback.roads.geometry import parse_geometry
from tailback.schemas import FLOW_MESSAGE
from tailback.sources.tables import create_small_dataframe
from tests.samples import (
    ABSENT,
    METRICS,
    make_dataframe,
    make_message,
    make_kafka_record,
    make_kafka_records_df,
)
from tests.support import collect_sorted_rows

VALID_MESSAGE = {"point": "a"} | METRICS


def parse_message_fields(spark, *payloads) -> list[dict]:
    parsed_df = parse_messages(make_kafka_records_df(spark, *payloads)).orderBy(
        "msg_offset"
    )
    return parsed_df.select(*FLOW_MESSAGE.names).toArrow().to_pylist()


def test_type_mismatch_nulls_only_the_invalid_field(spark):
    invalid_fields = [
        ("currentSpeed", "12.5"),
        ("currentSpeed", "Infinity"),
        ("freeFlowSpeed", "NaN"),
        ("confidence", "-INF"),
        ("currentSpeed", {"value": 1}),
        ("currentTravelTime", 12.0),
        ("currentTravelTime", 12.5),
        ("currentTravelTime", 2**31),
        ("roadClosure", "true"),
        ("roadClosure", 1),
        ("confidence", None),
        ("frc", ABSENT),
    ]
    parsed = parse_message_fields(
        spark, *(make_message(**{name: value}) for name, value in invalid_fields)
    )
    assert parsed == [VALID_MESSAGE | {name: None} for name, _ in invalid_fields]


def test_malformed_or_non_object_json_parses_to_all_nulls(spark):
    truncated_after_brace = make_message(path=[(1.0, 2.0)])[:-2]
    payloads = [
        None,
        "",
        "text",
        "12",
        f"[{make_message()}]",
        make_message()[:-1],
        truncated_after_brace,
    ]
    payloads.append(make_message().replace('"', "'"))
    payloads += [
        make_message() + suffix
        for suffix in (" junk }", make_message(), f",{make_message()}", "]", "],[{}")
    ]
    assert parse_message_fields(spark, *payloads) == [
        dict.fromkeys(VALID_MESSAGE)
    ] * len(payloads)


def test_non_object_array_entry_does_not_affect_other_entries(spark):
    entries = [
        {"latitude": 1.5, "longitude": "NaN"},
        7,
        '{"latitude": 1}',
        {"longitude": 2},
    ]
    records_df = make_kafka_records_df(
        spark, make_message(coordinates=entries), make_message(coordinates=entries[:1])
    )
    first = {"latitude": 1.5, "longitude": None}
    last = {"latitude": None, "longitude": 2.0}
    assert collect_sorted_rows(
        parse_geometry(records_df), "msg_offset", "currentSpeed", "coordinates"
    ) == [
        (0, 30.0, [first, None, None, last]),
        (1, 30.0, [first]),
    ]


def test_ignores_whitespace_and_unknown_fields(spark):
    with_whitespace = f" {make_message()}\n".replace(",", ",\n\t")
    with_extra_fields = make_message(
        CurrentSpeed=1.0, note="x" * 40_000, freeFlowSpeed=40
    )
    assert parse_message_fields(spark, with_whitespace, with_extra_fields) == [
        VALID_MESSAGE,
        VALID_MESSAGE,
    ]


def test_preserves_nan_and_casts_numbers_in_string_fields(spark):
    (fields,) = parse_message_fields(
        spark, make_message(7, currentSpeed=math.nan, frc=3)
    )
    assert (fields["point"], fields["frc"]) == ("7", "3")
    assert math.isnan(fields["currentSpeed"])


def test_invalid_utf8_does_not_raise(spark):
    corrupt_record = make_kafka_record(0, 0, None) | {
        "msg_key": b"\xff",
        "msg_value": b'{"point":"\xc3',
    }
    parsed_df = parse_messages(make_dataframe(spark, [corrupt_record]))
    assert collect_sorted_rows(parsed_df, "message_key", "point") == [
        ("\N{REPLACEMENT CHARACTER}", None)
    ]


def test_fills_missing_values_and_trims_only_spaces(spark):
    records_df = make_kafka_records_df(
        spark,
        make_message(None, frc=None, currentSpeed=math.nan, currentTravelTime=ABSENT),
        make_message(" b\t ", frc=" frc1 "),
        make_message("  ", frc=""),
    )
    assert collect_sorted_rows(
        to_readings(records_df), "point", "frc", "currentSpeed", "delay_seconds"
    ) == [
        ("", "", 30.0, 20),
        ("UNKNOWN", "UNKNOWN", 0.0, -60),
        ("b\t", "FRC1", 30.0, 20),
    ]


def test_ingest_and_feature_validation_rules_differ(spark):
    records_df = make_kafka_records_df(
        spark,
        make_message(confidence=1),
        make_message(currentSpeed=-1),
        make_message(freeFlowTravelTime=0),
        make_message(confidence=1.01, freeFlowSpeed=0),
        "{}",
    )
    assert collect_sorted_rows(to_readings(records_df), "msg_offset") == [(0,), (1,)]
    assert collect_sorted_rows(to_clean_messages(records_df), "msg_offset") == [
        (0,),
        (2,),
    ]
    assert collect_sorted_rows(
        to_rejects(records_df), "reason", "dropped_by_ingest", "dropped_by_features"
    ) == [
        ("free_flow_speed", True, True),
        ("free_flow_time", False, True),
        ("negative_speed", True, False),
        ("no_fields", True, True),
    ]


def test_delay_is_null_on_integer_overflow(spark):
    records_df = make_kafka_records_df(spark, make_message(currentTravelTime=-(2**31)))
    assert collect_sorted_rows(to_readings(records_df), "delay_seconds") == [(None,)]


@pytest.mark.parametrize(
    ("scale", "ratios_by_label"),
    [
        (
            conditions.INGEST_SCALE,
            {
                "MODERATE": [0.2, 0.49],
                "HEAVY": [0.5, 0.8],
                "STAND STILL": [0.81, 1.0],
                "FREE_FLOW": [0.0, 0.495, 0.805, 1.01, None],
            },
        ),
        (
            conditions.FEATURE_SCALE,
            {
                "STAND STILL": [-1.0, 0.29],
                "HEAVY": [0.3],
                "MODERATE": [0.6],
                "FREE_FLOW": [0.9],
            },
        ),
        (
            conditions.PREDICTION_SCALE,
            {
                "STAND_STILL": [0.49],
                "HEAVY": [0.5],
                "MODERATE": [0.75],
                "FREE_FLOW": [0.98, None],
            },
        ),
    ],
)
def test_condition_scale_thresholds(spark, scale, ratios_by_label):
    cases = [
        (ratio, closed, "CLOSED" if closed else label)
        for label, ratios in ratios_by_label.items()
        for ratio in ratios
        for closed in (True, False, None)
    ]
    df = create_small_dataframe(
        spark, cases, "ratio double, closed boolean, label string"
    )
    condition = conditions.classify_condition(scale, F.col("ratio"), F.col("closed"))
    assert df.filter(~condition.eqNullSafe(F.col("label"))).collect() == []


def test_grid_cells_use_exact_decimal_floor(spark):
    expected_cells = {
        "15.2100": 1521,
        "-150.7931": -15080,
        "0.29": 29,
        "-0.001": -1,
        "-3": -300,
        "-0.0": 0,
    }
    df = create_small_dataframe(
        spark, [(text,) for text in expected_cells], "text string"
    )
    assert (
        dict(df.select("text", geo.floor_hundredths(F.col("text"))).collect())
        == expected_cells
    )
