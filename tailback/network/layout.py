"""Coordinate-level map topology, ignoring direction and traffic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailback.functions import geo
from tailback.graphs.components import connected_components, canonical_edge
from tailback.operators.groups import with_group_totals
from tailback.operators.lineage import materialize


def find_connected_networks(segments: DataFrame) -> DataFrame:
    """Return each vertex with the minimum vertex and size of its connected component."""
    components = materialize(connected_components(segments))
    components_with_size = with_group_totals(
        components, ["component"], ["vertex"], size=(F.sum, F.lit(1))
    )
    return components_with_size.select(
        "vertex.*",
        *geo.location_columns("component", "component_"),
        F.col("size").alias("component_vertices"),
    )


def find_segment_chains(segments: DataFrame) -> DataFrame:
    """Find segment chains between intersections or dead ends, each keyed by its minimum segment.

    A chain is a connected component of segments, where two segments are adjacent if they share a
    vertex of degree 2. Its `low` and `high` endpoints are null if it is an isolated cycle.
    """
    undirected_edges = materialize(segments.select(*canonical_edge()).distinct())
    segment_key = F.struct(
        *geo.location_columns("src", "src_"), *geo.location_columns("dst", "dst_")
    )
    endpoints = undirected_edges.select(
        segment_key.alias("segment"),
        (geo.distance_m(F.col("src"), F.col("dst")) / 2).alias("half_m"),
        F.explode(F.array("src", "dst")).alias("place"),
    )
    interior_vertices = materialize(
        endpoints.groupBy("place")
        .agg(
            F.min("segment").alias("src"),
            F.max("segment").alias("dst"),
            F.count("*").alias("degree"),
        )
        .filter(F.col("degree") == 2)
    )
    chain_endpoint = F.when(F.isnull("degree"), F.col("place"))
    return (
        endpoints.join(interior_vertices.select("place", "degree"), "place", "left")
        .join(
            connected_components(interior_vertices).toDF("segment", "chain"),
            "segment",
            "left",
        )
        .groupBy(F.coalesce("chain", "segment").alias("chain"))
        .agg(
            F.min(chain_endpoint).alias("low"),
            F.max(chain_endpoint).alias("high"),
            (F.count("*") / 2).cast("long").alias("segments"),
            F.sum("half_m").alias("length_m"),
        )
        .select(
            "chain.*",
            *geo.location_columns("low", "low_"),
            *geo.location_columns("high", "high_"),
            "segments",
            "length_m",
        )
    )
