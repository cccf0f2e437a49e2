"""Time-window aggregations of readings per point, shared by batch and streaming jobs."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailback.functions.metrics import weighted_mean
from tailback.functions.times import TEN_MINUTES, interval

MEAN_SOURCE_COLUMNS = {
    "avg_speed_10min": "currentSpeed",
    "avg_delay_10min": "delay_seconds",
    "avg_congestion_10min": "congestion_ratio",
}


def _aggregate_by_window(
    readings: DataFrame, window: Column, metrics: dict[str, Column]
) -> DataFrame:
    bounds = [
        F.col("window")[bound].alias(f"window_{bound}") for bound in ("start", "end")
    ]
    aggregates = [metric.alias(name) for name, metric in metrics.items()]
    return (
        readings.groupBy("point", window)
        .agg(*aggregates)
        .select("point", *bounds, *metrics)
    )


def compute_ten_minute_features(readings: DataFrame) -> DataFrame:
    """Return one `schemas.FEATURES` row per point and non-empty 10-minute window."""
    metrics = {name: F.avg(source) for name, source in MEAN_SOURCE_COLUMNS.items()} | {
        "max_speed_10min": F.max("currentSpeed"),
        "min_speed_10min": F.min("currentSpeed"),
        "traffic_events_10min": F.count("*"),
        "road_closure_flag": F.bool_or("roadClosure").cast("int"),
    }
    return _aggregate_by_window(
        readings, F.window("msg_time", interval(TEN_MINUTES)), metrics
    )


def feature_merge_aggregates() -> dict[str, Column]:
    """Return expressions that merge a window's partial aggregates over disjoint readings."""
    return {
        "window_end": F.max("window_end"),
        **{
            name: weighted_mean(name, "traffic_events_10min")
            for name in MEAN_SOURCE_COLUMNS
        },
        "max_speed_10min": F.max("max_speed_10min"),
        "min_speed_10min": F.min("min_speed_10min"),
        "traffic_events_10min": F.sum("traffic_events_10min"),
        "road_closure_flag": F.max("road_closure_flag"),
    }


def sliding_features(
    readings: DataFrame,
    duration: timedelta = 3 * TEN_MINUTES,
    slide: timedelta = TEN_MINUTES,
) -> DataFrame:
    """Compute metrics per point over sliding windows of `duration` that start every `slide`."""
    metrics = {
        "mean_speed": F.avg("currentSpeed"),
        "mean_ratio": F.avg("congestion_ratio"),
        "mean_delay": F.avg("delay_seconds"),
        "min_speed": F.min("currentSpeed"),
        "readings": F.count("*"),
    }
    return _aggregate_by_window(
        readings, F.window("msg_time", interval(duration), interval(slide)), metrics
    )
