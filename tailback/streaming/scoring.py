"""Streaming inference with the saved delay model. It is loaded once; restart to use a newer one."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tailback.models.delay import (
    VERSION_COL,
    DelayModel,
    is_scorable,
    build_prediction_report,
)
from tailback.schemas import FEATURES
from tailback.sources.tables import stream_table
from tailback.sources.topics import Topic
from tailback.streaming.sinks import Sink
from tailback.streaming.windows import FEATURE_TRIGGER, compute_finalized_features


def start_scoring(
    spark: SparkSession,
    feature_folder: str,
    model_folder: str,
    sink: Sink,
    report: bool = True,
) -> StreamingQuery:
    """Score rows as they arrive in `feature_folder`.

    If `report` is true, append them in the prediction report format. Otherwise, append the full
    rows with the unrounded prediction and the model version.
    """
    model = DelayModel.load(spark, model_folder)
    features = stream_table(spark, feature_folder, FEATURES).filter(is_scorable())
    scored = model.score(features.withColumn(VERSION_COL, F.lit(model.version)))
    return sink.append(build_prediction_report(scored) if report else scored)


def start_unscorable(
    spark: SparkSession, feature_folder: str, sink: Sink
) -> StreamingQuery:
    """Append the feature rows that `start_scoring` skips because a model input is missing."""
    return sink.append(
        stream_table(spark, feature_folder, FEATURES).filter(~is_scorable())
    )


def start_live_scoring(
    spark: SparkSession, topic: Topic, model_folder: str, sink: Sink
) -> StreamingQuery:
    """Aggregate flow records into 10-minute windows and score them, with no intermediate table."""
    model = DelayModel.load(spark, model_folder)
    return sink.append(
        model.score(compute_finalized_features(topic.stream(spark))), FEATURE_TRIGGER
    )
