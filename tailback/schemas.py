"""Explicit schemas for the inputs and stored tables. Schema inference is never used."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)


def build_schema(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Extend `base_schemas` with `fields`, all nullable. A repeated name overrides the type."""
    types = {
        field.name: field.dataType for schema in base_schemas for field in schema
    } | fields
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


# A topic record, identified by partition and offset. `msg_time` is the event time.
RECORD = build_schema(
    msg_offset=LongType(),
    msg_partition=IntegerType(),
    topic=StringType(),
    msg_key=BinaryType(),
    msg_value=BinaryType(),
    msg_time=TimestampType(),
)
# A folder topic also stores each message's publisher-assigned serial number.
PUBLISHED_RECORD = build_schema(RECORD, serial=LongType())
RECORD_ID = ("msg_partition", "msg_offset")
EVENT_ORDER = ("msg_time", *RECORD_ID)

# Metrics from the road-flow service. Speeds are in mph, travel times in seconds.
METRICS = build_schema(
    currentSpeed=DoubleType(),
    freeFlowSpeed=DoubleType(),
    currentTravelTime=IntegerType(),
    freeFlowTravelTime=IntegerType(),
    confidence=DoubleType(),
    roadClosure=BooleanType(),
    frc=StringType(),
)
COORDINATES = ArrayType(build_schema(latitude=DoubleType(), longitude=DoubleType()))

FLOW_MESSAGE = build_schema(build_schema(point=StringType()), METRICS)
GEOMETRY_MESSAGE = build_schema(FLOW_MESSAGE, coordinates=COORDINATES)

# The result of one poll of the road-flow service, and its row in the response log.
POLL_RESULT = build_schema(
    polled_at=TimestampType(), status_code=IntegerType(), body=StringType()
)
RESPONSE = build_schema(
    build_schema(response_id=LongType(), point=StringType()), POLL_RESULT
)

# The road class is read as a variant, because a string field would coerce numbers to strings.
_SEGMENT = build_schema(METRICS, frc=VariantType())
FLOW_BODY = build_schema(flowSegmentData=_SEGMENT)
GEOMETRY_BODY = build_schema(
    flowSegmentData=build_schema(
        _SEGMENT, coordinates=build_schema(coordinate=COORDINATES)
    )
)
UNTYPED_GEOMETRY_BODY = build_schema(
    flowSegmentData=build_schema(
        coordinates=build_schema(coordinate=ArrayType(VariantType()))
    )
)

# One row per point and 10-minute window.
FEATURES = build_schema(
    point=StringType(),
    window_start=TimestampType(),
    window_end=TimestampType(),
    avg_speed_10min=DoubleType(),
    avg_delay_10min=DoubleType(),
    avg_congestion_10min=DoubleType(),
    max_speed_10min=DoubleType(),
    min_speed_10min=DoubleType(),
    traffic_events_10min=LongType(),
    road_closure_flag=IntegerType(),
)
WINDOW_KEY = ("point", "window_start")

# The delay model's label column, and its input columns in feature vector order.
DELAY_LABEL = "avg_delay_10min"
DELAY_INPUTS = (
    "avg_speed_10min",
    "avg_congestion_10min",
    "max_speed_10min",
    "min_speed_10min",
    "traffic_events_10min",
)

# Tables maintained by streaming queries, excluding columns used only for idempotent replay.
UPSERTED_FEATURES = build_schema(
    FEATURES, first_run=IntegerType(), last_run=IntegerType()
)
POINT_STATUS = build_schema(
    point=StringType(),
    msg_time=TimestampType(),
    currentSpeed=DoubleType(),
    congestion_ratio=DoubleType(),
    delay_seconds=IntegerType(),
    traffic_condition=StringType(),
)
TOPIC_COMPARISON = build_schema(
    point=StringType(),
    window_start=TimestampType(),
    flow_messages=LongType(),
    graph_messages=LongType(),
    flow_speed=DoubleType(),
    graph_speed=DoubleType(),
    seen_in=StringType(),
)
SEGMENT_STATISTICS = build_schema(
    src_latitude=DoubleType(),
    src_longitude=DoubleType(),
    dst_latitude=DoubleType(),
    dst_longitude=DoubleType(),
    observations=LongType(),
    mean_ratio=DoubleType(),
    min_ratio=DoubleType(),
    max_delay=IntegerType(),
    first_seen=TimestampType(),
    last_seen=TimestampType(),
)
