"""Topic health checks: schema drift, missing records, late arrivals and hot keys."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from tailback.functions.documents import (
    MESSAGE_JSON_OPTIONS,
    is_json,
    decode_utf8,
    with_json_fields,
)
from tailback.functions.times import (
    HOUR,
    TEN_MINUTES,
    period_start,
    seconds_between,
    shift_time,
)
from tailback.operators.ordered import Ordered, previous, running_max
from tailback.schemas import RECORD_ID, build_schema


def _extract_field_names(text: Column, is_known_object: Column) -> Column:
    """Return the top-level keys of the JSON object in `text`, or null if it is not an object.

    `json_object_keys` is much cheaper than parsing a map, but it is lenient about syntax and fails
    on a bare NaN, so it is only used on values that are known to be objects.
    """
    valid_json = F.when(is_json(text, MESSAGE_JSON_OPTIONS), text)
    as_map = F.from_json(valid_json, "map<string, string>", MESSAGE_JSON_OPTIONS)
    return F.coalesce(
        F.json_object_keys(F.when(is_known_object, text)), F.map_keys(as_map)
    )


def audit_field_usage(records: DataFrame, schema: StructType) -> DataFrame:
    """Count uses of each top-level field, and how often a declared field is null or mistyped.

    Nearly all messages share a few layouts, so rows are aggregated by layout before exploding.
    """
    text = F.col("msg_value").cast("string")
    # An array counts as usable regardless of its element types.
    arrays = {
        f.name: ArrayType(StringType())
        for f in schema
        if isinstance(f.dataType, ArrayType)
    }
    messages = with_json_fields(records, text, build_schema(schema, **arrays))
    layouts = messages.groupBy(
        _extract_field_names(text, F.col("point").isNotNull()).alias("names"),
        F.array(*(F.isnull(name) for name in schema.names)).alias("missing"),
    ).agg(
        F.count("*").alias("count"),
        F.min("msg_time").alias("earliest"),
        F.max("msg_time").alias("latest"),
    )
    name = F.col("field_name")
    is_missing = F.map_from_arrays(F.lit(schema.names), "missing")[name]
    return (
        layouts.withColumn("field_name", F.explode(F.array_distinct("names")))
        .groupBy(name, name.isin(schema.names).alias("declared"))
        .agg(
            F.sum("count").alias("messages"),
            F.sum(F.col("count") * is_missing.cast("int")).alias("unusable"),
            F.min("earliest").alias("first_seen"),
            F.max("latest").alias("last_seen"),
        )
    )


def audit_offset_continuity(records: DataFrame) -> DataFrame:
    """Count redeliveries and offset gaps per `feed` and partition."""
    offsets = records.groupBy("feed", *RECORD_ID).agg(F.count("*").alias("copies"))
    ordered = Ordered.by_serial(offsets, ["feed", "msg_partition"], "msg_offset")
    gap_size = F.coalesce(F.col("msg_offset") - F.col("before") - 1, F.lit(0))
    return (
        ordered.scan(before=previous(F.col("msg_offset")))
        .rows.groupBy("feed", "msg_partition")
        .agg(
            F.sum("copies").alias("deliveries"),
            F.count("*").alias("records"),
            F.count_if(F.col("copies") > 1).alias("redelivered_records"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            F.count_if(gap_size > 0).alias("gaps"),
            F.sum(gap_size).alias("missing_offsets"),
            F.max(gap_size).alias("longest_gap"),
        )
    )


def audit_hourly_lateness(
    records: DataFrame, delay: timedelta = TEN_MINUTES
) -> DataFrame:
    """Summarize lateness per hour, relative to the max event time seen so far in each partition.

    `window_closed` counts the records that a feature stream with this watermark `delay` would drop.
    """
    arrivals = records.select(*RECORD_ID, "msg_time").distinct()
    ordered = Ordered.by_serial(arrivals, ["msg_partition"], "msg_offset")
    lateness = seconds_between("msg_time", "clock")
    window_closes_at = shift_time(
        period_start("msg_time", TEN_MINUTES), TEN_MINUTES + delay
    )
    return (
        ordered.scan(clock=running_max(F.col("msg_time")))
        .rows.groupBy(period_start("msg_time", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("records"),
            F.count_if(lateness > 0).alias("out_of_order"),
            F.count_if(lateness > TEN_MINUTES.total_seconds()).alias("over_10_minutes"),
            F.count_if(window_closes_at <= F.col("clock")).alias("window_closed"),
            F.max(lateness).alias("max_lateness_seconds"),
        )
    )


def find_hot_keys(records: DataFrame, share: float = 0.01) -> DataFrame:
    """Return all keys with at least `share` of the keyed records, and none below `share / 2`.

    Each task builds a fixed-size frequent-items sketch. With `40 / share` counters the estimation
    error is under a tenth of `share`, so the threshold can sit midway between the two bounds.
    """
    keys = records.select(decode_utf8("msg_key").alias("key")).dropna()
    k = int(2 / share) + 1
    num_counters = int(40 / share)
    top_k = F.call_function("approx_top_k", F.col("key"), F.lit(k), F.lit(num_counters))
    return (
        keys.agg(top_k.alias("top"), F.count("*").alias("total_rows"))
        .select(F.inline("top").alias("message_key", "estimated_rows"), "total_rows")
        .filter(F.col("estimated_rows") >= 0.75 * share * F.col("total_rows"))
    )
