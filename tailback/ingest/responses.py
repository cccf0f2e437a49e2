"""Conversion of logged road-flow service responses into topic messages."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tailback.functions.documents import (
    STANDARD_JSON_OPTIONS,
    cast_variant_entries,
    expand_struct_once,
    is_json,
    with_json_object,
)
from tailback.functions.times import HOUR, period_start
from tailback.ingest.cleaning import METRIC_DEFAULTS
from tailback.operators.lineage import materialize_with_metrics
from tailback.schemas import (
    COORDINATES,
    FLOW_BODY,
    FLOW_MESSAGE,
    GEOMETRY_BODY,
    GEOMETRY_MESSAGE,
    METRICS,
    RESPONSE,
    UNTYPED_GEOMETRY_BODY,
)
from tailback.sources.batches import BatchLog
from tailback.sources.tables import read_table, repartition_small_table
from tailback.sources.topics import Topic

HTTP_OK = 200


def read_responses(spark: SparkSession, path: str) -> DataFrame:
    """Read the poll response log."""
    return repartition_small_table(read_table(spark, path, RESPONSE))


def _is_http_ok() -> Column:
    return F.col("status_code") == HTTP_OK


def with_metrics(responses: DataFrame, geometry: bool = False) -> DataFrame:
    """Add a `readable` flag for valid JSON, and the body's metrics (null if missing or mistyped).

    A well-formed body is parsed once. It is only parsed again if it is not a JSON object or its
    coordinates array fails to parse as a whole.
    """
    schema = GEOMETRY_BODY if geometry else FLOW_BODY
    body = F.col("body")
    segment = F.col("document")["flowSegmentData"]
    fields = {name: segment[name] for name in METRICS.names}
    is_string = F.schema_of_variant(segment["frc"]) == "STRING"
    fields["frc"] = F.when(is_string, segment["frc"].cast("string"))
    fields["readable"] = F.col("document").isNotNull() | is_json(body)
    if geometry:
        raw = F.from_json(body, UNTYPED_GEOMETRY_BODY, STANDARD_JSON_OPTIONS)[
            "flowSegmentData"
        ]
        fallback = cast_variant_entries(
            raw["coordinates"]["coordinate"], COORDINATES.elementType
        )
        fields["coordinates"] = F.coalesce(
            segment["coordinates"]["coordinate"], fallback, F.array()
        )
    parsed = with_json_object(
        responses, "document", body, schema, STANDARD_JSON_OPTIONS
    )
    fields_struct = F.struct(*(value.alias(name) for name, value in fields.items()))
    return parsed.select(*responses.columns, expand_struct_once(fields_struct))


def _with_message(responses: DataFrame, geometry: bool) -> DataFrame:
    """Return HTTP 200 responses, each with either its `msg_value` or its malformed `body`."""
    parsed = with_metrics(responses.filter(_is_http_ok()), geometry).fillna(
        METRIC_DEFAULTS
    )
    message = F.to_json(
        F.struct(*(GEOMETRY_MESSAGE if geometry else FLOW_MESSAGE).names)
    )
    readable = F.col("readable")
    payloads = {
        "msg_value": F.when(readable, message),
        "body": F.when(~readable, F.col("body")),
    }
    return parsed.withColumns(payloads).select(*RESPONSE.names, "msg_value")


def _select_messages(responses: DataFrame) -> DataFrame:
    return responses.filter(F.isnotnull("msg_value")).select(
        F.col("response_id").alias("serial"),
        F.col("point").alias("msg_key"),
        "msg_value",
        F.col("polled_at").alias("msg_time"),
    )


def to_messages(responses: DataFrame, geometry: bool = False) -> DataFrame:
    """Build one flat JSON message per parseable response, keyed by point, for `Topic.publish`.

    Missing metrics get their defaults. With `geometry`, the message also includes the coordinates.
    """
    return _select_messages(_with_message(responses, geometry))


def publish(
    responses: DataFrame, topic: Topic, quarantine: str, geometry: bool = False
) -> None:
    """Publish parseable responses to `topic` and write malformed ones to `quarantine`.

    Both outputs share one pass over the bodies. The batch id is a digest of its content, so the
    write is idempotent: republishing the same responses or resuming a run creates no duplicates.
    """
    parsed, metrics = materialize_with_metrics(
        _with_message(responses, geometry),
        digest=F.hex(F.xxhash64(F.sum(F.xxhash64("*").cast("decimal(20)")))),
    )
    rejects = parsed.filter(F.isnull("msg_value")).select(*RESPONSE.names)
    BatchLog(responses.sparkSession, quarantine).add_once(metrics["digest"], rejects)
    topic.publish(_select_messages(parsed), metrics["digest"])


def count_hourly_outcomes(responses: DataFrame) -> DataFrame:
    """Count polls per point and hour, classifying each by its first matching outcome."""
    any_missing = F.array_contains(
        F.array(*(F.isnull(name) for name in METRICS.names)), True
    )
    outcomes = {
        "no_answer": F.col("status_code").isNull(),
        "http_errors": ~_is_http_ok(),
        "unreadable": ~F.col("readable"),
        "defaulted": any_missing,
        "complete": F.lit(True),
    }
    outcome = F.coalesce(
        *(F.when(condition, name) for name, condition in outcomes.items())
    )
    counts = [F.count_if(F.col("outcome") == name).alias(name) for name in outcomes]
    return (
        with_metrics(responses)
        .withColumn("outcome", outcome)
        .groupBy("point", period_start("polled_at", HOUR).alias("hour_start"))
        .agg(F.count("*").alias("polls"), *counts)
    )
