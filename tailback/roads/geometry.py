"""Current and historical road shapes and segments from the geometry topic."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailback.functions import geo
from tailback.functions.conditions import FEATURE_SCALE
from tailback.functions.metrics import congestion_ratio, has_valid_metrics
from tailback.ingest.cleaning import with_traffic_state
from tailback.ingest.messages import with_message_fields
from tailback.operators.groups import last_per_key
from tailback.operators.ordered import Ordered, following, position, previous, total
from tailback.schemas import EVENT_ORDER, GEOMETRY_MESSAGE, RECORD_ID


def parse_geometry(records: DataFrame) -> DataFrame:
    """Parse each geometry topic record into one row, without trimming, filling or filtering."""
    messages = with_message_fields(records, GEOMETRY_MESSAGE)
    return messages.select(*RECORD_ID, "msg_time", *GEOMETRY_MESSAGE.names)


def shapes(messages: DataFrame) -> DataFrame:
    """Keep messages with a point and at least two coordinates, all complete, and trim `point`."""
    has_valid_path = (F.size("coordinates") >= 2) & F.forall(
        "coordinates", geo.is_complete
    )
    return messages.filter(F.col("point").isNotNull() & has_valid_path).withColumn(
        "point", F.trim("point")
    )


def segments(messages: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Explode each message's path into segments whose `src` and `dst` are complete and differ."""
    src, dst = F.col("src"), F.col("dst")
    endpoints = {end: geo.place(*geo.location_columns(end)) for end in ("src", "dst")}
    return (
        messages.select(*extra_cols, F.inline(geo.path_segments(F.col("coordinates"))))
        .filter(geo.is_complete(src) & geo.is_complete(dst) & (src != dst))
        .withColumns(endpoints)
    )


def get_latest_shapes(messages: DataFrame) -> DataFrame:
    """Return the latest shape with valid metrics for each point."""
    valid_shapes = (
        shapes(messages).filter(has_valid_metrics()).drop("confidence", "frc")
    )
    return last_per_key(valid_shapes, ["point"], EVENT_ORDER)


def get_latest_roads(messages: DataFrame) -> DataFrame:
    """Return the endpoints, length and traffic metrics of each point's latest road shape."""
    path = F.col("coordinates")
    first = F.element_at(path, 1)
    last = F.element_at(path, -1)
    return get_latest_shapes(messages).select(
        "point",
        "msg_time",
        geo.place(first["latitude"], first["longitude"]).alias("src"),
        geo.place(last["latitude"], last["longitude"]).alias("dst"),
        F.size(path).alias("num_coordinates"),
        geo.length_m(path).alias("length_m"),
        "currentTravelTime",
        "freeFlowTravelTime",
        congestion_ratio().alias("congestion_ratio"),
        F.col("roadClosure").eqNullSafe(True).alias("closed"),
    )


def to_geojson_features(messages: DataFrame) -> DataFrame:
    """Serialize each point's latest shape as a GeoJSON `feature` with traffic properties."""
    line = F.transform(
        "coordinates", lambda coord: F.array(coord["longitude"], coord["latitude"])
    )
    traffic = F.struct(
        "msg_time", "congestion_ratio", "delay_seconds", "traffic_condition"
    )
    feature = F.struct(
        F.lit("Feature").alias("type"),
        F.col("point").alias("id"),
        F.struct(F.lit("LineString").alias("type"), line.alias("coordinates")).alias(
            "geometry"
        ),
        traffic.alias("properties"),
    )
    return with_traffic_state(get_latest_shapes(messages), FEATURE_SCALE).select(
        "point",
        "traffic_condition",
        F.to_json(feature, {"timeZone": "UTC"}).alias("feature"),
    )


def build_geometry_history(messages: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each point's geometry, with a validity range per version."""
    path = F.col("coordinates")
    # Compare shapes by size, length and hash to avoid shuffling the coordinate arrays.
    fingerprint = F.struct(
        F.size(path).alias("num_coordinates"),
        geo.length_m(path).alias("length_m"),
        F.xxhash64(path).alias("hash"),
    )
    fingerprints = (
        shapes(messages)
        .select("point", *EVENT_ORDER, fingerprint.alias("outline"))
        .distinct()
    )
    versions = (
        Ordered.by(fingerprints, ["point"], EVENT_ORDER)
        .scan(
            before=previous(F.col("outline")), shape=position(), shapes=total(F.lit(1))
        )
        .narrowed(~F.col("outline").eqNullSafe(F.col("before")))
        .scan(version=position(), next=following(F.struct("msg_time", "shape")))
    )
    return versions.rows.select(
        "point",
        F.col("version").cast("int").alias("version_number"),
        F.col("msg_time").alias("valid_from"),
        F.col("next.msg_time").alias("valid_to"),
        (F.coalesce("next.shape", F.col("shapes") + 1) - F.col("shape")).alias(
            "messages"
        ),
        "outline.num_coordinates",
        "outline.length_m",
    )


def flatten_endpoints(
    df: DataFrame, endpoints: tuple[str, ...] = ("src", "dst")
) -> DataFrame:
    """Flatten each endpoint struct into latitude and longitude columns prefixed with its name."""
    columns = (
        geo.location_columns(c, f"{c}_") if c in endpoints else [c] for c in df.columns
    )
    return df.select(*(column for group in columns for column in group))
