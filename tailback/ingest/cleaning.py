"""Null handling and validation for parsed flow messages, in both batch and streaming queries."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailback.functions.conditions import (
    FEATURE_SCALE,
    INGEST_SCALE,
    Scale,
    reading_condition,
)
from tailback.functions.metrics import congestion_ratio, delay_seconds
from tailback.ingest.messages import parse_messages, with_message_fields
from tailback.operators.copies import deduplicate_by_key
from tailback.schemas import FLOW_MESSAGE, RECORD, RECORD_ID

UNKNOWN = "UNKNOWN"

# Default values for missing metrics.
METRIC_DEFAULTS = {
    "currentSpeed": 0.0,
    "freeFlowSpeed": 0.0,
    "currentTravelTime": 0,
    "freeFlowTravelTime": 0,
    "confidence": 0.0,
    "roadClosure": False,
    "frc": UNKNOWN,
}

# The cleaned stream and the feature table use slightly different validation rules.
INGEST_RULES = ("free_flow_speed", "confidence", "negative_speed")
FEATURE_RULES = ("free_flow_speed", "confidence", "free_flow_time")

# Deduplication key: messages that match on these columns are deliveries of the same reading.
DELIVERY_KEY = ("message_key", "msg_offset", "point")


def _validation_rules() -> dict[str, Column]:
    """Return the conditions a message must meet after `fill_missing`, keyed by rejection reason."""
    return {
        "free_flow_speed": F.col("freeFlowSpeed") > 0,
        "confidence": F.col("confidence").between(0, 1),
        "negative_speed": F.col("currentSpeed") >= 0,
        "free_flow_time": F.col("freeFlowTravelTime") > 0,
    }


def passes_rules(rule_names: Sequence[str]) -> Column:
    """Return whether a message satisfies all the named rules. Apply after `fill_missing`."""
    rules = _validation_rules()
    return reduce(operator.and_, (rules[name] for name in rule_names))


def fill_missing(messages: DataFrame) -> DataFrame:
    """Replace nulls and NaNs with defaults, and normalize the point and road class strings."""
    filled = messages.fillna(METRIC_DEFAULTS | {"point": UNKNOWN})
    return filled.withColumns({"point": F.trim("point"), "frc": F.upper(F.trim("frc"))})


def with_traffic_state(messages: DataFrame, scale: Scale) -> DataFrame:
    """Add `congestion_ratio`, `delay_seconds` and `traffic_condition`."""
    metrics = {"congestion_ratio": congestion_ratio(), "delay_seconds": delay_seconds()}
    return messages.withColumns(metrics).withColumn(
        "traffic_condition", reading_condition(scale)
    )


def to_readings(records: DataFrame) -> DataFrame:
    """Parse topic records into readings that pass the feature rules. Duplicates are kept."""
    valid = fill_missing(with_message_fields(records)).filter(
        passes_rules(FEATURE_RULES)
    )
    readings = valid.select(*RECORD_ID, "msg_time", *FLOW_MESSAGE.names)
    return with_traffic_state(readings, FEATURE_SCALE)


def deduplicate_records(df: DataFrame, *columns: str | Column) -> DataFrame:
    """Select the record id, timestamp and given columns, dropping duplicate deliveries."""
    return df.select(*RECORD_ID, "msg_time", *columns).distinct()


def to_clean_messages(records: DataFrame) -> DataFrame:
    """Filter messages by the ingest rules, deduplicate by delivery key and add the traffic state.

    In streaming queries, deduplication state never expires, so even very late duplicates are found.
    """
    valid = fill_missing(parse_messages(records)).filter(passes_rules(INGEST_RULES))
    return with_traffic_state(deduplicate_by_key(valid, DELIVERY_KEY), INGEST_SCALE)


def to_rejects(records: DataFrame) -> DataFrame:
    """Return the distinct records rejected by either rule set, with the first rule each fails."""
    no_fields = reduce(
        operator.and_, (F.col(name).isNull() for name in FLOW_MESSAGE.names)
    )
    messages = fill_missing(
        with_message_fields(records).withColumn("no_fields", no_fields)
    )
    reasons = [
        F.when(~is_valid, name) for name, is_valid in _validation_rules().items()
    ]
    validated = messages.select(
        *RECORD.names,
        F.coalesce(F.when(F.col("no_fields"), "no_fields"), *reasons).alias("reason"),
        (~passes_rules(INGEST_RULES)).alias("dropped_by_ingest"),
        (~passes_rules(FEATURE_RULES)).alias("dropped_by_features"),
    )
    return validated.filter(F.col("reason").isNotNull()).distinct()
