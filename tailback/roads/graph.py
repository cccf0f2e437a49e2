"""The observation graph: one vertex per coordinate, one edge per segment and traffic observation.

It is a directed multigraph: a segment observed at two different speeds yields two edges. Messages
are not cleaned, and null coordinates and metrics default to 0.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tailback.functions import geo
from tailback.functions.metrics import congestion_ratio, delay_seconds
from tailback.operators.groups import first_per_key
from tailback.operators.joins import skew_join, salted_join, with_hot_key_flag
from tailback.operators.lineage import materialize_with_metrics
from tailback.operators.ordered import with_global_index
from tailback.schemas import EVENT_ORDER, RECORD_ID
from tailback.sources.tables import repartition_for_chain

# Deduplication key: messages that match on these columns are the same observation.
OBSERVATION_COLS = (
    "point",
    "currentSpeed",
    "freeFlowSpeed",
    "currentTravelTime",
    "freeFlowTravelTime",
)

VERTEX_COLS = ("latitude", "longitude")
SOURCE_COLS = ("src_latitude", "src_longitude")
TARGET_COLS = ("dst_latitude", "dst_longitude")
EDGE_METRIC_COLS = ("congestion_ratio", "delay_seconds")
EDGE_COLS = ("point", *SOURCE_COLS, *TARGET_COLS, *EDGE_METRIC_COLS)


def observations(messages: DataFrame) -> DataFrame:
    """Return the earliest message with at least two coordinates for each observation."""
    return first_per_key(
        messages.filter(F.size("coordinates") >= 2), OBSERVATION_COLS, EVENT_ORDER
    )


def replace_coordinates_with_count(observations_df: DataFrame) -> DataFrame:
    """Replace each observation's `coordinates` array with its size, `num_coordinates`."""
    return observations_df.withColumn("num_coordinates", F.size("coordinates")).drop(
        "coordinates"
    )


def coordinates(observations_df: DataFrame) -> DataFrame:
    """Explode coordinates into one row each, with a zero-based `idx`. Nulls are preserved."""
    exploded = observations_df.select(
        "*", F.posexplode("coordinates").alias("idx", "entry")
    )
    return exploded.select(
        *RECORD_ID, "idx", *OBSERVATION_COLS, *geo.location_columns("entry")
    )


def _vertex_columns(coord: Column, names: tuple[str, str]) -> list[Column]:
    return [
        F.zeroifnull(coord[axis] + 0.0).alias(name)
        for axis, name in zip(VERTEX_COLS, names)
    ]


def _ends(step: Column) -> Column:
    return F.struct(
        *_vertex_columns(step["src"], SOURCE_COLS),
        *_vertex_columns(step["dst"], TARGET_COLS)
    )


def vertices(observations_df: DataFrame) -> DataFrame:
    """Return one vertex per distinct coordinate."""
    exploded = observations_df.select(F.explode("coordinates").alias("entry"))
    return exploded.select(*_vertex_columns(F.col("entry"), VERTEX_COLS)).distinct()


def with_vertex_ids(distinct_vertices: DataFrame) -> DataFrame:
    """Add `vertex_id`, the rank by latitude and longitude. Unlike a hash, it cannot collide."""
    indexed, _ = with_global_index(distinct_vertices, VERTEX_COLS, "vertex_id")
    return indexed


def _build_weighted_paths(observations_df: DataFrame) -> DataFrame:
    has_free_flow_speed = F.col("freeFlowSpeed") > 0
    return observations_df.dropna(subset=["point"]).select(
        "point",
        "coordinates",
        F.when(has_free_flow_speed, congestion_ratio())
        .otherwise(0.0)
        .alias("congestion_ratio"),
        delay_seconds().alias("delay_seconds"),
    )


def _fill_null_metrics(edges: DataFrame) -> DataFrame:
    """Replace null metrics with 0. Avoids `fillna`, which would also replace NaN ratios."""
    return edges.withColumns({name: F.zeroifnull(name) for name in EDGE_METRIC_COLS})


def _extract_message_edges(
    observations_df: DataFrame, selector: Callable[[Column], Column]
) -> DataFrame:
    segments = F.transform(geo.path_segments(F.col("coordinates")), _ends)
    edges = _build_weighted_paths(observations_df).withColumn(
        "ends", selector(segments)
    )
    return _fill_null_metrics(edges.select("point", "ends.*", *EDGE_METRIC_COLS))


def build_edges_within_messages(observations_df: DataFrame) -> DataFrame:
    """Build distinct edges between consecutive coordinates of each message, without a join."""
    return _extract_message_edges(observations_df, F.explode).distinct()


def get_min_edge_per_message(observations_df: DataFrame) -> DataFrame:
    """Return each message's minimum edge by endpoints. Its other edges have the same metrics."""
    return _extract_message_edges(observations_df, F.array_min)


def _build_small_point_edges(paths: DataFrame, coordinate_count: int) -> DataFrame:
    """Build edges by partitioning paths by point and pairing each with its point's geometries.

    Only whole paths are shuffled, never individual coordinates or edges, and parallel edges end up
    in the same partition.
    """
    geometries = F.collect_set("coordinates").over(Window.partitionBy("point"))
    partitioned = repartition_for_chain(paths, coordinate_count, "point")
    pairs = partitioned.withColumn("other", geometries).withColumn(
        "other", F.explode("other")
    )
    exploded = pairs.select("*", F.posexplode("coordinates").alias("idx", "at"))
    next_idx = F.col("idx") + 1
    endpoints = *_vertex_columns(F.col("at"), SOURCE_COLS), *_vertex_columns(
        F.get("other", next_idx), TARGET_COLS
    )
    return (
        exploded.filter(next_idx < F.size("other"))
        .select("point", *endpoints, *EDGE_METRIC_COLS)
        .distinct()
    )


def _build_large_point_edges(paths: DataFrame) -> DataFrame:
    """Build edges by joining on coordinate position, spreading each point over many tasks.

    Target coordinates are deduplicated before the join. The source rows of hot points are salted
    by their metrics.
    """
    paths = with_hot_key_flag(paths, "point", F.size("coordinates"))
    exploded = paths.select("*", F.posexplode("coordinates").alias("idx", "at"))
    join_keys = ["point", "busy", "idx"]
    sources = exploded.select(
        *join_keys, *_vertex_columns(F.col("at"), SOURCE_COLS), *EDGE_METRIC_COLS
    )
    shifted = exploded.filter(F.col("idx") > 0).withColumn("idx", F.col("idx") - 1)
    targets = shifted.select(
        *join_keys, *_vertex_columns(F.col("at"), TARGET_COLS)
    ).distinct()
    edges = skew_join(
        sources, targets, join_keys, F.col("busy"), F.struct(*EDGE_METRIC_COLS)
    )
    return edges.select(*EDGE_COLS).distinct()


def build_edges_by_position(observations_df: DataFrame) -> DataFrame:
    """Build distinct edges from position i of a message to i + 1 of any message for its point.

    A point's edge count scales with its distinct geometries rather than quadratically with its
    messages. Only points too large for one task are split. Null metrics are filled with 0 after
    deduplication, so an edge with a null metric stays separate from one that measured 0.
    """
    path_size = F.size("coordinates")
    geometry_count = F.count_distinct(F.xxhash64("coordinates"))
    paths, metrics = materialize_with_metrics(
        _build_weighted_paths(observations_df), coordinates=F.sum(path_size)
    )
    paths = with_hot_key_flag(paths, "point", path_size, factor=geometry_count)
    is_large = F.col("busy")
    small_point_edges = _build_small_point_edges(
        paths.filter(~is_large), metrics["coordinates"] or 0
    )
    large_point_edges = _build_large_point_edges(paths.filter(is_large).drop("busy"))
    return _fill_null_metrics(small_point_edges.unionByName(large_point_edges))


def with_endpoint_degrees(edges: DataFrame, vertex_degrees: DataFrame) -> DataFrame:
    """Add the `degree` of each edge's endpoints as `src_degree` and `dst_degree`."""
    for join_keys, degree_col in (
        (SOURCE_COLS, "src_degree"),
        (TARGET_COLS, "dst_degree"),
    ):
        degrees = vertex_degrees.select(*VERTEX_COLS, "degree").toDF(
            *join_keys, degree_col
        )
        edges = salted_join(
            edges, degrees, join_keys, F.struct("point", *EDGE_METRIC_COLS), "inner"
        )
    return edges.select(*EDGE_COLS, "src_degree", "dst_degree")


def explode_endpoints(edges: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per edge endpoint: its vertex, the `other` one, and `leaves` if outgoing."""

    def endpoint_struct(prefix: str, other_prefix: str) -> Column:
        is_outgoing = F.lit(prefix == "src_").alias("leaves")
        return F.struct(
            geo.location_struct(prefix).alias("own"),
            geo.location_struct(other_prefix).alias("other"),
            is_outgoing,
        )

    endpoints = edges.select(
        F.inline(
            F.array(endpoint_struct("src_", "dst_"), endpoint_struct("dst_", "src_"))
        ),
        *extra_cols
    )
    return endpoints.select(
        "own.*", *geo.location_columns("other", "other_"), "leaves", *extra_cols
    )


def _count_edges_per_pair(edges: DataFrame) -> DataFrame:
    """Count `forward` and `back` edges per adjacent vertex pair, with the lower one as source."""
    src = geo.location_struct("src_")
    dst = geo.location_struct("dst_")
    pairs = edges.withColumns(
        {"lower": F.least(src, dst), "higher": F.greatest(src, dst)}
    )
    endpoints = *geo.location_columns("lower", "src_"), *geo.location_columns(
        "higher", "dst_"
    )
    return pairs.groupBy(*endpoints).agg(
        F.count_if(src <= dst).alias("forward"), F.count_if(src > dst).alias("back")
    )


def compute_degrees(edges: DataFrame) -> DataFrame:
    """Compute in-, out- and total degree and distinct neighbour count per non-isolated vertex.

    Edges are pre-aggregated by vertex pair, so each pair is shuffled once rather than per endpoint.
    """
    is_outgoing = F.col("leaves")
    forward = F.col("forward")
    back = F.col("back")
    per_neighbour = explode_endpoints(_count_edges_per_pair(edges), "forward", "back")
    return per_neighbour.groupBy(*VERTEX_COLS).agg(
        F.sum(F.when(is_outgoing, back).otherwise(forward)).alias("in_degree"),
        F.sum(F.when(is_outgoing, forward).otherwise(back)).alias("out_degree"),
        F.sum(forward + back).alias("degree"),
        F.count_if(geo.location_struct() != geo.location_struct("other_")).alias(
            "neighbours"
        ),
    )
