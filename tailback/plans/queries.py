"""End-to-end pipelines over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tailback.plans.batch_jobs import chain, graph_chain
from tailback.session import new_work_folder
from tailback.settings import Settings
from tailback.sources import dataset


def _create_run_settings(spark: SparkSession, data_dir: str) -> Settings:
    return Settings(
        new_work_folder(spark, "chain"), responses=dataset.responses_path(data_dir)
    )


def responses_to_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from raw responses to scored 10-minute windows."""
    return chain(spark, _create_run_settings(spark, data_dir))


def responses_to_road_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the road graph from raw responses, and return its report."""
    return graph_chain(spark, _create_run_settings(spark, data_dir))
