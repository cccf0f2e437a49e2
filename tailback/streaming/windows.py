"""Streaming jobs that append each window or session once, after the watermark passes its end."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tailback.features.windows import sliding_features, compute_ten_minute_features
from tailback.functions.conditions import reading_is_jammed
from tailback.functions.times import TEN_MINUTES, interval
from tailback.ingest.cleaning import to_readings
from tailback.sources.topics import Topic
from tailback.streaming.sinks import Sink

# Allowed lateness: how long a window accepts readings after its end, in event time.
WATERMARK_DELAY = TEN_MINUTES
FEATURE_TRIGGER = "30 seconds"


def _with_watermark(readings: DataFrame, wait: timedelta) -> DataFrame:
    """Apply the watermark after validation, so a rejected message cannot close a window."""
    return readings.withWatermark("msg_time", interval(wait))


def compute_finalized_features(
    records: DataFrame, wait: timedelta = WATERMARK_DELAY
) -> DataFrame:
    """Compute watermarked 10-minute features from a stream of flow records."""
    return compute_ten_minute_features(_with_watermark(to_readings(records), wait))


def start_features(
    spark: SparkSession, topic: Topic, sink: Sink, wait: timedelta = WATERMARK_DELAY
) -> StreamingQuery:
    """Append finalized 10-minute windows to the feature table, dropping late readings for them."""
    return sink.append(
        compute_finalized_features(topic.stream(spark), wait), FEATURE_TRIGGER
    )


def start_sliding_features(
    spark: SparkSession, topic: Topic, sink: Sink, wait: timedelta = WATERMARK_DELAY
) -> StreamingQuery:
    """Append finalized 30-minute windows that slide every 10 minutes."""
    return sink.append(
        sliding_features(_with_watermark(to_readings(topic.stream(spark)), wait))
    )


def start_jam_sessions(
    spark: SparkSession,
    topic: Topic,
    sink: Sink,
    gap: timedelta = TEN_MINUTES,
    wait: timedelta = WATERMARK_DELAY,
) -> StreamingQuery:
    """Append finalized jam sessions, grouping each point's jammed readings at most `gap` apart."""
    jammed = _with_watermark(
        to_readings(topic.stream(spark)).filter(reading_is_jammed()), wait
    )
    sessions = jammed.groupBy("point", F.session_window("msg_time", interval(gap))).agg(
        F.min("msg_time").alias("first_at"),
        F.max("msg_time").alias("last_at"),
        F.count("*").alias("readings"),
        F.min("congestion_ratio").alias("min_ratio"),
        F.max("delay_seconds").alias("max_delay"),
    )
    return sink.append(sessions.drop("session_window"))
