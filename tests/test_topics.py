"""Tests for folder topics and Spark Kafka connector options. Broker names are placeholders."""

from unittest.mock import Mock, patch

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tailback.ingest.responses import to_messages
from tailback.schemas import RESPONSE
from tailback.sources.topics import FolderTopic, KafkaTopic, resolve_topic
from tests.samples import (
    at,
    body,
    write_stream_file,
    make_dataframe,
    make_message,
    make_kafka_record,
    make_kafka_records_df,
    make_response,
)
from tests.support import assert_same_table, collect_sorted_rows

TOPIC = KafkaTopic("one:9092,two:9092", "flow", {"minPartitions": "64"})
CONNECTION_OPTIONS = {
    "format": "kafka",
    "kafka.bootstrap.servers": TOPIC.servers,
    "minPartitions": "64",
}


def test_resolve_topic_parses_and_validates_uris():
    assert (
        resolve_topic("kafka://one:9092,two:9092/flow", {"minPartitions": "64"})
        == TOPIC
    )
    assert resolve_topic("hdfs:///archive/flow") == FolderTopic("hdfs:///archive/flow")
    with pytest.raises(ValueError, match="host:port/topic"):
        resolve_topic("kafka://one:9092")


def test_small_file_of_duplicates_is_partitioned_evenly_across_cores(spark, tmp_path):
    num_cores = spark.sparkContext.defaultParallelism
    write_stream_file(
        tmp_path, [make_kafka_record(0, 0, make_message())] * 1000 * num_cores
    )
    partition_counts_df = (
        FolderTopic(str(tmp_path)).read(spark).groupBy(F.spark_partition_id()).count()
    )
    assert collect_sorted_rows(partition_counts_df, "count") == [(1000,)] * num_cores


@pytest.mark.parametrize(
    ("read", "reader", "start"),
    [
        (TOPIC.read, "read", "earliest"),
        (TOPIC.stream, "readStream", "earliest"),
        (lambda spark: TOPIC.stream_new(spark, "checkpoint"), "readStream", "latest"),
    ],
)
def test_kafka_records_are_mapped_to_common_schema(spark, read, reader, start):
    records_df = make_kafka_records_df(spark, make_message())
    mock_spark = Mock()
    mock_load = getattr(mock_spark, reader).load
    mock_load.return_value = records_df.toDF(
        "offset", "partition", "topic", "key", "value", "timestamp"
    )

    assert_same_table(read(mock_spark).toArrow(), records_df.toArrow())
    mock_load.assert_called_once_with(
        subscribe="flow", startingOffsets=start, **CONNECTION_OPTIONS
    )


def test_kafka_messages_use_point_as_key_and_poll_time_as_timestamp(spark):
    messages_df = to_messages(
        make_dataframe(
            spark, [make_response(1, body(), point="p", minutes=3)], RESPONSE
        )
    )
    with patch.object(DataFrameWriter, "save", autospec=True) as mock_save:
        TOPIC.publish(messages_df, "first")

    (writer,), options = mock_save.call_args
    assert options == CONNECTION_OPTIONS | {"topic": "flow"}
    assert writer._df.columns == ["key", "value", "timestamp"]
    assert collect_sorted_rows(writer._df, "key", "timestamp") == [("p", at(3))]
