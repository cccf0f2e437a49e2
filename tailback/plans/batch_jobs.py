"""Batch jobs. Each takes a Spark session and the settings, and may return a report DataFrame."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tailback.features import table
from tailback.features.windows import compute_ten_minute_features
from tailback.ingest.cleaning import to_readings, to_rejects
from tailback.ingest.polling import poll, read_points
from tailback.ingest.responses import with_metrics
from tailback.models import delay, evaluation
from tailback.models.delay import DelayModel
from tailback.plans.stream_jobs import publish_flow, publish_geometry
from tailback.roads import report
from tailback.schemas import FEATURES, RECORD_ID, WINDOW_KEY
from tailback.settings import Settings
from tailback.sources.partitioned import PartitionedTable, replace_by_key
from tailback.sources.tables import append_if_absent, read_table
from tailback.streaming.sinks import AVAILABLE_NOW, await_all


def _read_window_features(spark: SparkSession, settings: Settings) -> DataFrame:
    return compute_ten_minute_features(to_readings(settings.flow().read(spark)))


def probe(spark: SparkSession, settings: Settings) -> DataFrame:
    """Verify the road-flow service's URL and API key by polling one configured point."""
    return with_metrics(
        poll(read_points(spark, settings.points).limit(1), settings.service())
    )


def quarantine(spark: SparkSession, settings: Settings) -> None:
    """Quarantine flow records that fail validation, along with their rejection reasons."""
    rejects = to_rejects(settings.flow().read(spark))
    append_if_absent(rejects, f"{settings.quarantine}/messages", RECORD_ID)


def inspect(spark: SparkSession, settings: Settings) -> DataFrame:
    """Validate the feature table's schema, preview its rows and profile its columns."""
    return table.inspect(spark, settings.features)


def compact(spark: SparkSession, settings: Settings) -> DataFrame:
    """Compact the feature table and its backfilled windows into the archive."""
    return table.compact(
        spark, settings.features, settings.archive, settings.backfilled
    )


def backfill(spark: SparkSession, settings: Settings) -> DataFrame:
    """Recompute windows from the flow topic's retained records and store them for archiving."""
    merged = table.backfill(settings.backfilled, _read_window_features(spark, settings))
    return merged.groupBy("merge_action").count()


def train(spark: SparkSession, settings: Settings) -> None:
    """Fit the delay model on the feature table and save it."""
    delay.train(spark, settings.features, settings.model, settings.boosting)


def tune(spark: SparkSession, settings: Settings) -> DataFrame:
    """Tune the delay model's size, validating on the last three days, and save the best model."""
    training_df = table.training_rows(
        table.read_validated_table(spark, settings.features)
    )
    return evaluation.tune(training_df, settings.model)


def graph(spark: SparkSession, settings: Settings) -> None:
    """Print the size, hubs and bottlenecks of the geometry topic's graph."""
    report.analyse(spark, settings.geometry())


def graph_chain(spark: SparkSession, settings: Settings) -> DataFrame:
    """Publish geometry messages, store their graph and report on it in one batch run.

    With a file-backed geometry topic, rerunning after an interruption neither loses nor duplicates
    data: publishing resumes from its checkpoint and the stored graph is overwritten.
    """
    await_all(publish_geometry(spark, replace(settings, trigger=AVAILABLE_NOW)))
    return report.store_and_analyse(spark, settings.geometry(), settings.graph)


def chain(spark: SparkSession, settings: Settings) -> DataFrame:
    """Publish flow messages, compute features, train and score in one batch run.

    Each stage reads the previous stage's stored output. With a file-backed flow topic, rerunning
    after an interruption at any stage creates no duplicates: publishing resumes from its
    checkpoint, windows are upserted and the model is overwritten.
    """
    await_all(publish_flow(spark, replace(settings, trigger=AVAILABLE_NOW)))
    windows = _read_window_features(spark, settings)
    PartitionedTable.by_date(settings.features).merge(
        windows, replace_by_key(WINDOW_KEY)
    )
    features = read_table(spark, settings.features, FEATURES)
    DelayModel.fit(table.training_rows(features), settings.boosting).save(
        spark, settings.model
    )
    return DelayModel.load(spark, settings.model).score(
        features.filter(delay.is_scorable())
    )
