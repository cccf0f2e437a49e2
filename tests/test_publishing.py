"""Tests for publishing API responses as topic messages. Malformed bodies are synthetic."""

import json
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from tailback.ingest import queries
from tailback.ingest.cleaning import METRIC_DEFAULTS
from tailback.ingest.responses import publish, to_messages
from tailback.schemas import RESPONSE
from tailback.sources.dataset import responses_path
from tailback.sources.topics import FolderTopic
from tailback.streaming.ingest import start_cleaning
from tailback.streaming.sinks import Sink
from tests.samples import (
    at,
    body,
    write_stream_file,
    make_dataframe,
    make_kafka_record,
    make_response,
)
from tests.support import collect_sorted_rows


def _get_nested_value(document, *path):
    for name in path:
        document = document.get(name) if isinstance(document, dict) else None
    return document


def _message(point: str, document, geometry: bool) -> dict:
    fields = {"point": point}
    for name, default in METRIC_DEFAULTS.items():
        value = _get_nested_value(document, "flowSegmentData", name)
        allowed_types = (int, float) if type(default) is float else (type(default),)
        fields[name] = value if type(value) in allowed_types else default
    if geometry:
        entries = _get_nested_value(
            document, "flowSegmentData", "coordinates", "coordinate"
        )
        fields["coordinates"] = [
            entry
            and {axis: value for axis, value in entry.items() if value is not None}
            for entry in (entries if isinstance(entries, list) else [])
        ]
    return fields


def _reject_json_constant(constant: str):
    raise ValueError(constant)


def expected_messages(data_dir: str, geometry: bool) -> dict[int, dict]:
    """Return the expected messages by response ID, using Python's JSON parser as the reference."""
    messages = {}
    for response in pq.read_table(responses_path(data_dir)).to_pylist():
        try:
            document = json.loads(
                response["body"] or "", parse_constant=_reject_json_constant
            )
        except ValueError:
            continue
        if response["status_code"] == 200:
            messages[response["response_id"]] = _message(
                response["point"], document, geometry
            )
    return messages


@pytest.mark.parametrize(
    ("query", "geometry"),
    [(queries.publish_flow_messages, False), (queries.publish_graph_messages, True)],
)
def test_published_messages(spark, data_dir, query, geometry):
    expected = expected_messages(data_dir, geometry)
    rows = query(spark, data_dir).toArrow().to_pylist()
    assert sorted(row["response_id"] for row in rows) == sorted(expected)
    for row in rows:
        message = expected[row["response_id"]]
        assert list(json.loads(row["msg_value"]).items()) == list(message.items())
        assert '": ' not in row["msg_value"] and ', "' not in row["msg_value"]
        assert row["msg_key"] == row["point"] == message["point"]
        assert all(row[name] == message[name] for name in METRIC_DEFAULTS)
        assert row.get("num_coordinates", 0) == len(message.get("coordinates", []))


def test_publish_quarantines_malformed_responses_and_is_idempotent(spark, tmp_path):
    valid_bodies = [body(), "[1]", "null", " 3 "]
    malformed_bodies = [
        None,
        "",
        "{bad",
        body()[:-1],
        body() + "}",
        body() + " {}",
        "{'a': 1}",
    ]
    malformed_bodies += [
        '1,"x":2',
        body() + ',"x":1',
        "1,2",
        "1],[2",
        body() + "]",
        "NaN",
        " ",
    ]
    responses = [
        make_response(n, text) for n, text in enumerate(valid_bodies + malformed_bodies)
    ]
    failed_responses = [
        make_response(98, "{bad", status=500),
        make_response(99, body(), status=None),
    ]
    topic = FolderTopic(f"{tmp_path}/topic")
    quarantine_path = f"{tmp_path}/quarantine"

    with patch.object(FolderTopic, "publish", side_effect=InterruptedError):
        with pytest.raises(InterruptedError):
            publish(
                make_dataframe(spark, responses + failed_responses, RESPONSE),
                topic,
                quarantine_path,
            )
    for order in (1, -1):
        publish(
            make_dataframe(spark, (responses + failed_responses)[::order], RESPONSE),
            topic,
            quarantine_path,
        )

    assert collect_sorted_rows(topic.read(spark), "msg_offset") == [
        (0,),
        (1,),
        (2,),
        (3,),
    ]
    quarantined = collect_sorted_rows(
        spark.read.parquet(quarantine_path), "response_id", "body"
    )
    assert quarantined == list(enumerate(malformed_bodies, start=len(valid_bodies)))


def test_invalid_coordinate_entries_are_published_as_nulls(spark):
    text = body(
        coordinates={"coordinate": [{"latitude": 1}, 7, [], {"longitude": 2.5}]}
    )
    (message,) = to_messages(
        make_dataframe(spark, [make_response(1, text)], RESPONSE), geometry=True
    ).collect()
    expected = [{"latitude": 1}, None, None, {"longitude": 2.5}]
    assert json.loads(message.msg_value)["coordinates"] == expected


def test_stream_from_latest_offsets_reads_out_of_order_response_ids(spark, tmp_path):
    topic = FolderTopic(f"{tmp_path}/topic")
    sink = Sink.once_under(str(tmp_path))
    for response_ids in ([10], [9, 11]):
        responses = [make_response(n, body(), minutes=n) for n in response_ids]
        publish(
            make_dataframe(spark, responses, RESPONSE), topic, f"{tmp_path}/quarantine"
        )
        start_cleaning(spark, topic, sink).awaitTermination()
    output_rows = collect_sorted_rows(
        spark.read.parquet(sink.path), "msg_offset", "msg_time"
    )
    assert output_rows == [(1, at(9)), (2, at(11))]


def test_offsets_resume_without_rereading_topic(spark, tmp_path):
    topic = FolderTopic(f"{tmp_path}/topic", partitions=1)
    write_stream_file(tmp_path / "topic", [make_kafka_record(2**33, 0, None)])

    def publish_responses(point: str, status: int = 200) -> None:
        responses = [
            make_response(n, body(), status, point, minutes=30 * n) for n in (1, 2, 3)
        ]
        publish(
            make_dataframe(spark, responses, RESPONSE), topic, f"{tmp_path}/quarantine"
        )

    publish_responses("a")
    with patch("tailback.sources.topics.read_table", side_effect=AssertionError):
        publish_responses("nothing answered", status=500)
        publish_responses("b")
    expected_keys = [b"k", b"a", b"a", b"a", b"b", b"b", b"b"]
    assert collect_sorted_rows(topic.read(spark), "msg_offset", "msg_key") == list(
        enumerate(expected_keys, 2**33)
    )
