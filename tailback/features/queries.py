"""Feature computation, table maintenance and historical reports over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tailback.features import drift, history, table, windows
from tailback.ingest.queries import clean_readings
from tailback.schemas import DELAY_INPUTS, DELAY_LABEL
from tailback.session import new_work_folder
from tailback.sources import dataset
from tailback.sources.partitioned import PartitionedTable


def read_stored_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feature history, deduplicated to one complete row per point and window."""
    return table.settled_windows(dataset.history(spark, data_dir))


def window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 10-minute features per point over the entire flow topic."""
    return windows.compute_ten_minute_features(clean_readings(spark, data_dir))


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """The complete feature rows that the delay model learns from."""
    return table.training_rows(dataset.history(spark, data_dir))


def inspect_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the stored table's schema, print a preview, and profile every column."""
    return table.inspect(spark, dataset.history_path(data_dir))


def feature_table_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the feature history to a new table and upsert the flow topic's windows into it."""
    output_dir = new_work_folder(spark, "backfilled-features")
    PartitionedTable.by_date(output_dir).write(dataset.history(spark, data_dir))
    return table.backfill(output_dir, window_features(spark, data_dir))


def feature_table_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the feature history by date and return row counts before and after."""
    output_dir = new_work_folder(spark, "compacted-features")
    return table.compact(spark, dataset.history_path(data_dir), output_dir)


def feature_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the history per point by hour, day and week, weighted by message count."""
    return history.rollup_windows(read_stored_windows(spark, data_dir))


def time_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each road's speed, congestion and delay by hour for weekdays and weekends."""
    return history.build_daily_profile(read_stored_windows(spark, data_dir))


def congestion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each road's continuous congestion episodes, with their duration and severity."""
    return history.find_congestion_episodes(read_stored_windows(spark, data_dir))


def jam_clearance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate jam survival probability at 10-minute intervals, by hour of onset."""
    return history.estimate_jam_survival(read_stored_windows(spark, data_dir))


def condition_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute traffic condition transition probabilities between consecutive 10-minute windows."""
    return history.transitions(read_stored_windows(spark, data_dir))


def worst_points_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's ten most delayed roads, with their rank on the previous day."""
    return history.rank_roads_by_daily_delay(read_stored_windows(spark, data_dir))


def speed_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect windows with abnormally low speed for their road, hour and day type."""
    return history.detect_anomalies(read_stored_windows(spark, data_dir))


def feature_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill gaps of less than an hour in the history by linear interpolation."""
    return history.fill_gaps(read_stored_windows(spark, data_dir))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift between live features and the delay model's training data."""
    training_df = training_set(spark, data_dir)
    live_df = window_features(spark, data_dir)
    return drift.compute_distribution_drift(
        training_df, live_df, [DELAY_LABEL, *DELAY_INPUTS]
    )
