"""Builders for small test tables. All data is synthetic."""

import json
import uuid
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tailback.schemas import FEATURES, RECORD, RESPONSE

BASE_TIMESTAMP = datetime(2025, 4, 14, tzinfo=UTC)
ABSENT = object()

METRICS = {
    "currentSpeed": 30.0,
    "freeFlowSpeed": 40.0,
    "currentTravelTime": 80,
    "freeFlowTravelTime": 60,
    "confidence": 0.9,
    "roadClosure": False,
    "frc": "FRC2",
}


def at(minutes: float) -> datetime:
    return BASE_TIMESTAMP + timedelta(minutes=minutes)


def _drop_absent_fields(fields: dict) -> dict:
    return {name: value for name, value in fields.items() if value is not ABSENT}


def coordinates(path: Iterable) -> list:
    return [coord and {"latitude": coord[0], "longitude": coord[1]} for coord in path]


def make_message(point="a", path: Sequence | None = None, **fields) -> str:
    geometry = {} if path is None else {"coordinates": coordinates(path)}
    return json.dumps(
        _drop_absent_fields({"point": point} | METRICS | geometry | fields)
    )


def body(path: Sequence = ((1.0, 2.0), (1.5, 2.5)), **fields) -> str:
    segment = METRICS | {"coordinates": {"coordinate": coordinates(path)}} | fields
    return json.dumps({"flowSegmentData": _drop_absent_fields(segment)})


def make_kafka_record(
    offset: int, minutes: float, value: str | None, partition=0, key="k"
) -> dict:
    return {
        "msg_offset": offset,
        "msg_partition": partition,
        "topic": "sample",
        "msg_key": None if key is None else key.encode(),
        "msg_value": None if value is None else value.encode(),
        "msg_time": at(minutes),
    }


def make_response(
    response_id: int, response_body: str | None, status=200, point="a", minutes=0.0
) -> dict:
    return dict(
        zip(RESPONSE.names, (response_id, point, at(minutes), status, response_body))
    )


def window(point="a", minutes=0.0, speed=30.0, **fields) -> dict:
    return {
        "point": point,
        "window_start": at(minutes),
        "window_end": at(minutes + 10),
        "avg_speed_10min": speed,
        "avg_delay_10min": 60 * (40 / max(speed, 1) - 1),
        "avg_congestion_10min": speed / 40,
        "max_speed_10min": speed + 2,
        "min_speed_10min": speed - 2,
        "traffic_events_10min": 5,
        "road_closure_flag": 0,
    } | fields


def table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_dataframe(
    spark: SparkSession, rows: Iterable[dict], schema: StructType = RECORD
) -> DataFrame:
    return spark.createDataFrame(table(rows, schema))


def make_kafka_records_df(spark: SparkSession, *values: str | None) -> DataFrame:
    """Build a DataFrame with one Kafka record per value, at one-minute intervals."""
    return make_dataframe(
        spark, (make_kafka_record(n, n, value) for n, value in enumerate(values))
    )


def write_stream_file(
    source_dir: Path, rows: Iterable[dict], schema: StructType = RECORD
) -> None:
    """Write the rows to a new Parquet file in a streaming source directory."""
    source_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(table(rows, schema), source_dir / f"{uuid.uuid4().hex}.parquet")


def write_data_dir(
    data_dir: Path, flow=(), geometry=(), responses=(), history=()
) -> str:
    pq.write_table(table(flow, RECORD), data_dir / "traffic_events.parquet")
    pq.write_table(table(geometry, RECORD), data_dir / "traffic_graph_events.parquet")
    pq.write_table(table(responses, RESPONSE), data_dir / "flow_responses.parquet")
    pq.write_table(table(history, FEATURES), data_dir / "feature_history.parquet")
    return str(data_dir)
