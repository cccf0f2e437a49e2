"""Publishing, cleaning and feed audit queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailback.functions.documents import decode_utf8
from tailback.ingest import audits, cleaning, responses
from tailback.ingest.messages import parse_messages, with_message_fields
from tailback.operators.groups import union_with_label
from tailback.schemas import FLOW_MESSAGE, GEOMETRY_MESSAGE, PUBLISHED_RECORD, RECORD_ID
from tailback.session import new_work_folder
from tailback.sources import dataset
from tailback.sources.tables import append_if_absent, read_table
from tailback.sources.topics import FolderTopic


def _publish_and_read_back(
    spark: SparkSession, data_dir: str, geometry: bool
) -> DataFrame:
    work_dir = new_work_folder(spark, "publish")
    topic = FolderTopic(f"{work_dir}/topic")
    polls = responses.read_responses(spark, dataset.responses_path(data_dir))
    responses.publish(polls, topic, f"{work_dir}/quarantine", geometry)
    schema = GEOMETRY_MESSAGE if geometry else FLOW_MESSAGE
    return with_message_fields(topic.read(spark, PUBLISHED_RECORD), schema).select(
        F.col("serial").alias("response_id"),
        decode_utf8("msg_key").alias("msg_key"),
        *FLOW_MESSAGE.names,
        *([F.size("coordinates").alias("num_coordinates")] if geometry else []),
        decode_utf8("msg_value").alias("msg_value"),
    )


def publish_flow_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the logged responses as flow messages and read them back from the topic."""
    return _publish_and_read_back(spark, data_dir, geometry=False)


def publish_graph_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the logged responses with their coordinates and read them back from the topic."""
    return _publish_and_read_back(spark, data_dir, geometry=True)


def poll_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed, malformed, incomplete and complete polls per point and hour."""
    polls = responses.read_responses(spark, dataset.responses_path(data_dir))
    return responses.count_hourly_outcomes(polls)


def parsed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch equivalent of the parsing stream, for processing an archived topic."""
    return parse_messages(dataset.flow_topic(data_dir).read(spark))


def clean_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning stream as a batch, which handles any backlog without streaming state."""
    return cleaning.to_clean_messages(dataset.flow_topic(data_dir).read(spark))


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every valid flow message with its congestion ratio, delay and traffic condition."""
    return cleaning.to_readings(dataset.flow_topic(data_dir).read(spark))


def rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine flow records that fail validation and return them with their rejection reason."""
    quarantine_path = new_work_folder(spark, "quarantine")
    rejects = cleaning.to_rejects(dataset.flow_topic(data_dir).read(spark))
    append_if_absent(rejects, quarantine_path, RECORD_ID)
    return read_table(spark, quarantine_path, rejects.schema).select(
        *RECORD_ID,
        "msg_time",
        decode_utf8("msg_value").alias("message_text"),
        "reason",
        "dropped_by_ingest",
        "dropped_by_features",
    )


def message_field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the field names that producers use on both topics, to detect schema drift."""
    flow = audits.audit_field_usage(
        dataset.flow_topic(data_dir).read(spark), FLOW_MESSAGE
    )
    graph = audits.audit_field_usage(
        dataset.geometry_topic(data_dir).read(spark), GEOMETRY_MESSAGE
    )
    return union_with_label("feed", {"flow": flow, "graph": graph})


def offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and redelivered records in each partition of both topics."""
    flow = dataset.flow_topic(data_dir).read(spark)
    graph = dataset.geometry_topic(data_dir).read(spark)
    return audits.audit_offset_continuity(
        union_with_label("feed", {"flow": flow, "graph": graph})
    )


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly lateness of flow records, for checking the feature stream's watermark delay."""
    return audits.audit_hourly_lateness(dataset.flow_topic(data_dir).read(spark))


def busiest_points_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys with roughly 1% or more of the flow topic's records, using a fixed-size sketch."""
    return audits.find_hot_keys(dataset.flow_topic(data_dir).read(spark))
