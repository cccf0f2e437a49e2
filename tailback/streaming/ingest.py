"""Streaming jobs that parse, clean and deduplicate the flow topic."""

from datetime import timedelta

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tailback.functions.documents import decode_utf8
from tailback.functions.times import TEN_MINUTES, interval
from tailback.ingest.cleaning import to_clean_messages
from tailback.ingest.messages import parse_messages
from tailback.operators.copies import deduplicate_by_key
from tailback.sources.topics import Topic
from tailback.streaming.sinks import Sink


def start_parsing(spark: SparkSession, topic: Topic, sink: Sink) -> StreamingQuery:
    """Append all records from the earliest offset, parsed into typed columns with lineage."""
    return sink.append(parse_messages(topic.stream(spark)))


def start_cleaning(
    spark: SparkSession, topic: Topic, sink: Sink, from_earliest: bool = False
) -> StreamingQuery:
    """Append valid messages, deduplicated and classified, with a `processed_at` timestamp.

    The first run skips the topic's backlog unless `from_earliest` is set. Later runs resume from
    the checkpoint.
    """
    records = (
        topic.stream(spark)
        if from_earliest
        else topic.stream_new(spark, sink.checkpoint)
    )
    return sink.append(
        to_clean_messages(records).withColumn("processed_at", F.current_timestamp())
    )


def start_deduplicating(
    spark: SparkSession, topic: Topic, sink: Sink, memory: timedelta = TEN_MINUTES
) -> StreamingQuery:
    """Append messages deduplicated by key, value and timestamp, ignoring partition and offset.

    `memory` is the watermark delay: state behind the watermark is evicted, and late messages are
    dropped. The state stores a digest of each value because values can be tens of kilobytes.
    """
    digest = F.unhex(F.sha2("msg_value", 256)).alias("digest")
    records = topic.stream(spark).select("msg_key", "msg_value", "msg_time", digest)
    watermarked = records.withWatermark("msg_time", interval(memory))
    messages = deduplicate_by_key(
        watermarked, ["msg_key", "digest", "msg_time"]
    ).select(
        decode_utf8("msg_key").alias("message_key"),
        "msg_time",
        decode_utf8("msg_value").alias("message_text"),
    )
    return sink.append(messages)
