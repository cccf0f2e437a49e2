"""Streaming jobs. Each takes a Spark session and the settings, and returns its running queries."""

from datetime import timedelta

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tailback.features.table import read_validated_table
from tailback.ingest.polling import read_points
from tailback.settings import Settings
from tailback.streaming import alerts, ingest, scoring, tables, windows
from tailback.streaming.publishing import start_polling, start_publishing

Streams = list[StreamingQuery]


def poll(spark: SparkSession, settings: Settings) -> Streams:
    """Poll the road-flow service for every configured point, and log the responses."""
    points = read_points(spark, settings.points)
    sink = settings.sink("poll", settings.responses)
    return [start_polling(spark, points, settings.service(), sink)]


def publish_flow(spark: SparkSession, settings: Settings) -> Streams:
    """Publish logged responses to the flow topic, and quarantine malformed ones."""
    reject_sink = settings.quarantine_sink("flow_responses")
    return [start_publishing(spark, settings.responses, settings.flow(), reject_sink)]


def publish_geometry(spark: SparkSession, settings: Settings) -> Streams:
    """Publish logged responses with their coordinates to the geometry topic."""
    topic = settings.geometry()
    reject_sink = settings.quarantine_sink("geometry_responses")
    return [
        start_publishing(spark, settings.responses, topic, reject_sink, geometry=True)
    ]


def parse(spark: SparkSession, settings: Settings) -> Streams:
    """Parse every flow record into typed columns."""
    return [ingest.start_parsing(spark, settings.flow(), settings.sink("parse"))]


def clean(spark: SparkSession, settings: Settings) -> Streams:
    """Validate, deduplicate and classify flow messages."""
    sink = settings.sink("clean")
    return [
        ingest.start_cleaning(
            spark, settings.flow(), sink, settings.clean_from_earliest
        )
    ]


def deduplicate(spark: SparkSession, settings: Settings) -> Streams:
    """Deduplicate redelivered and resent flow messages, keeping ten minutes of state."""
    return [
        ingest.start_deduplicating(spark, settings.flow(), settings.sink("deduplicate"))
    ]


def features(spark: SparkSession, settings: Settings) -> Streams:
    """Append finalized 10-minute windows to the feature table."""
    sink = settings.sink("features", settings.features)
    return [windows.start_features(spark, settings.flow(), sink)]


def upsert_features(spark: SparkSession, settings: Settings) -> Streams:
    """Upsert into a feature table that includes open windows and late readings."""
    return [
        tables.start_feature_upserts(
            spark, settings.flow(), settings.sink("upsert_features")
        )
    ]


def sliding_features(spark: SparkSession, settings: Settings) -> Streams:
    """Append metrics over 30-minute windows that slide every ten minutes."""
    sink = settings.sink("sliding_features")
    return [windows.start_sliding_features(spark, settings.flow(), sink)]


def jam_sessions(spark: SparkSession, settings: Settings) -> Streams:
    """Emit each traffic jam session once it ends."""
    return [
        windows.start_jam_sessions(
            spark, settings.flow(), settings.sink("jam_sessions")
        )
    ]


def status(spark: SparkSession, settings: Settings) -> Streams:
    """Maintain a table of every point's latest speed, delay and condition."""
    return [tables.start_status_table(spark, settings.flow(), settings.sink("status"))]


def segments(spark: SparkSession, settings: Settings) -> Streams:
    """Maintain a table of road segments with their running congestion metrics."""
    return [
        tables.start_segment_table(
            spark, settings.geometry(), settings.sink("segments")
        )
    ]


def compare_topics(spark: SparkSession, settings: Settings) -> Streams:
    """Maintain a table comparing the flow and geometry topics."""
    sink = settings.sink("compare_topics")
    return [
        tables.start_topic_comparison(spark, settings.flow(), settings.geometry(), sink)
    ]


def condition_alerts(spark: SparkSession, settings: Settings) -> Streams:
    """Alert when a road's traffic condition changes."""
    sink = settings.sink("condition_alerts")
    wait = timedelta(minutes=settings.alert_wait_minutes)
    late_readings_path = f"{settings.quarantine}/late_readings"
    return [
        alerts.start_condition_changes(
            spark, settings.flow(), sink, wait, late_readings_path
        )
    ]


def baseline_alerts(spark: SparkSession, settings: Settings) -> Streams:
    """Alert on readings that are far slower than the feature table's historical baseline."""
    history = read_validated_table(spark, settings.features)
    sink = settings.sink("baseline_alerts")
    return [alerts.start_baseline_alerts(spark, settings.flow(), history, sink)]


def predict(spark: SparkSession, settings: Settings) -> Streams:
    """Score new rows of the feature table, and quarantine those missing a model input."""
    return [
        scoring.start_scoring(
            spark, settings.features, settings.model, settings.sink("predict")
        ),
        scoring.start_unscorable(
            spark, settings.features, settings.quarantine_sink("unscorable")
        ),
    ]


def predict_live(spark: SparkSession, settings: Settings) -> Streams:
    """Score finalized windows directly from the flow topic."""
    sink = settings.sink("predict_live")
    return [scoring.start_live_scoring(spark, settings.flow(), settings.model, sink)]
