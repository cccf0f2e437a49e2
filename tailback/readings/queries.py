"""Reports on the flow topic readings in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tailback.ingest.queries import clean_readings
from tailback.readings import events
from tailback.session import new_work_folder
from tailback.sources.tables import read_table


def closure_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closure and reopening times for each road."""
    return events.closures(clean_readings(spark, data_dir))


def sudden_slowdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return likely incidents: readings below half the max speed of the preceding ten minutes."""
    return events.detect_slowdowns(clean_readings(spark, data_dir))


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gaps of over ten minutes in each point's readings, including ongoing ones."""
    return events.detect_outages(clean_readings(spark, data_dir))


def poll_redundancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of unchanged readings per point, to help tune its polling interval."""
    return events.measure_redundancy(clean_readings(spark, data_dir))
