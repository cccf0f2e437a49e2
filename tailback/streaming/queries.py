"""Run each streaming job to completion over a data directory and return its output."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tailback.models import delay
from tailback.schemas import POINT_STATUS, TOPIC_COMPARISON
from tailback.session import new_work_folder
from tailback.sources.dataset import flow_topic, geometry_topic, history, history_path
from tailback.sources.tables import read_table
from tailback.streaming import alerts, ingest, scoring, tables, windows
from tailback.streaming.sinks import Sink


def _run_until_caught_up(
    spark: SparkSession, start_query: Callable[..., StreamingQuery], *inputs, **options
) -> str:
    """Run a streaming query over all available input and return its new output directory."""
    sink = Sink.once_under(new_work_folder(spark, "stream"))
    start_query(spark, *inputs, sink, **options).awaitTermination()
    return sink.path


def _train_and_save_model(spark: SparkSession, data_dir: str) -> str:
    model_folder = new_work_folder(spark, "delay-model")
    delay.train(spark, history_path(data_dir), model_folder)
    return model_folder


def ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all flow records as typed columns with lineage, without filtering or imputation."""
    return spark.read.parquet(
        _run_until_caught_up(spark, ingest.start_parsing, flow_topic(data_dir))
    )


def ingest_clean_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid, deduplicated flow messages with congestion ratio, delay and condition."""
    output_path = _run_until_caught_up(
        spark, ingest.start_cleaning, flow_topic(data_dir), from_earliest=True
    )
    return spark.read.parquet(output_path).drop("processed_at")


def dedup_stream_bounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered and resent flow messages using a 10-minute watermark."""
    return spark.read.parquet(
        _run_until_caught_up(spark, ingest.start_deduplicating, flow_topic(data_dir))
    )


def window_features_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature table written by the streaming job, which excludes open windows."""
    return spark.read.parquet(
        _run_until_caught_up(spark, windows.start_features, flow_topic(data_dir))
    )


def sliding_features_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-point features for finalized 30-minute windows that slide every 10 minutes."""
    return spark.read.parquet(
        _run_until_caught_up(
            spark, windows.start_sliding_features, flow_topic(data_dir)
        )
    )


def jam_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return finalized jam sessions with their time range, minimum ratio and maximum delay."""
    return spark.read.parquet(
        _run_until_caught_up(spark, windows.start_jam_sessions, flow_topic(data_dir))
    )


def latest_status_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest speed, delay and traffic condition for each point."""
    output_path = _run_until_caught_up(
        spark, tables.start_status_table, flow_topic(data_dir)
    )
    return tables.status_table(output_path).read(spark).select(*POINT_STATUS.names)


def topic_match_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the flow and geometry topics per point and window to find gaps and mismatches."""
    flow = flow_topic(data_dir)
    geometry = geometry_topic(data_dir)
    output_path = _run_until_caught_up(
        spark, tables.start_topic_comparison, flow, geometry
    )
    return read_table(spark, output_path, TOPIC_COMPARISON)


def segment_stats_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running congestion statistics for each directed road segment."""
    output_path = _run_until_caught_up(
        spark, tables.start_segment_table, geometry_topic(data_dir)
    )
    return tables.segment_table(output_path).read(spark)


def condition_changes_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for every change in a road's traffic condition."""
    output_path = _run_until_caught_up(
        spark, alerts.start_condition_changes, flow_topic(data_dir)
    )
    return spark.read.parquet(output_path).drop("batch")


def baseline_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for every positive speed reading below half the road's hourly baseline."""
    flow = flow_topic(data_dir)
    history_df = history(spark, data_dir)
    return spark.read.parquet(
        _run_until_caught_up(spark, alerts.start_baseline_alerts, flow, history_df)
    )


def predict_delay_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the traffic condition and the actual and predicted delay for each stored window.

    Unscorable windows are written to a separate output.
    """
    feature_folder = history_path(data_dir)
    model_folder = _train_and_save_model(spark, data_dir)
    _run_until_caught_up(spark, scoring.start_unscorable, feature_folder)
    return spark.read.parquet(
        _run_until_caught_up(spark, scoring.start_scoring, feature_folder, model_folder)
    )


def live_delay_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the flow topic's finalized windows with a model trained on the stored history."""
    model_folder = _train_and_save_model(spark, data_dir)
    return spark.read.parquet(
        _run_until_caught_up(
            spark, scoring.start_live_scoring, flow_topic(data_dir), model_folder
        )
    )
