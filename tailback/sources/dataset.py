"""Accessors for the four source tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tailback.schemas import FEATURES
from tailback.sources.tables import read_table
from tailback.sources.topics import FolderTopic


def flow_topic(data_dir: str) -> FolderTopic:
    """Return the topic of speed and travel-time messages for all polled points."""
    return FolderTopic(f"{data_dir}/traffic_events.parquet")


def geometry_topic(data_dir: str) -> FolderTopic:
    """Return the topic whose messages also include the coordinates of the point's road."""
    return FolderTopic(f"{data_dir}/traffic_graph_events.parquet")


def responses_path(data_dir: str) -> str:
    """Return the path of the road-flow service's response log."""
    return f"{data_dir}/flow_responses.parquet"


def history_path(data_dir: str) -> str:
    """Return the path of the 10-minute feature history table."""
    return f"{data_dir}/feature_history.parquet"


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw feature history, including duplicates and missing values."""
    return read_table(spark, history_path(data_dir), FEATURES)
