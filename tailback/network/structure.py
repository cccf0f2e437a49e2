"""Structural analysis of the network: centrality, bridges and strongly connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailback.functions import geo
from tailback.graphs.bridges import find_bridges
from tailback.graphs.centrality import (
    estimate_betweenness,
    pagerank,
    required_sample_size,
)
from tailback.graphs.search import BlockGraph, build_min_cost_edges
from tailback.graphs.strong import strong_components
from tailback.network.junctions import RoadNetwork
from tailback.operators.groups import with_group_totals
from tailback.operators.lineage import materialize
from tailback.roads.geometry import flatten_endpoints


def compute_junction_pagerank(network: RoadNetwork) -> DataFrame:
    """Compute PageRank over all roads, including closed roads, parallel roads and self-loops."""
    ranks = network.with_place(pagerank(network.roads, network.size), "vertex", "place")
    return ranks.select("place.*", "score", F.col("out_degree").alias("out_roads"))


def estimate_junction_betweenness(
    network: RoadNetwork, tolerance: float = 0.05
) -> DataFrame:
    """Estimate the fraction of fastest free-flow routes via each junction, within `tolerance`."""
    edges = build_min_cost_edges(
        network.roads, F.col("freeFlowTravelTime"), count_routes=True
    )
    num_samples = required_sample_size(tolerance, network.size)
    betweenness = estimate_betweenness(
        BlockGraph.of(edges, network.size, min(num_samples, network.size)), num_samples
    )
    return network.junctions.join(betweenness, "vertex", "left").select(
        "place.*", "road_ends", F.zeroifnull("share").alias("route_share")
    )


def find_strongly_connected_areas(network: RoadNetwork) -> DataFrame:
    """Return each junction's strongly connected component on open roads, with entry/exit flags."""
    components = strong_components(network.open_roads, network.size)
    cross_component_edges = (
        network.open_roads.join(components.toDF("src", "left"), "src")
        .join(components.toDF("dst", "entered"), "dst")
        .filter(F.col("left") != F.col("entered"))
    )
    boundary_vertices = (
        cross_component_edges.unpivot([], ["src", "dst"], "end", "vertex")
        .groupBy("vertex")
        .agg(
            F.bool_or(F.col("end") == "dst").alias("entry"),
            F.bool_or(F.col("end") == "src").alias("exit"),
        )
    )
    members = network.with_place(components, "vertex", "place").join(
        boundary_vertices, "vertex", "left"
    )
    return with_group_totals(
        materialize(members.fillna(False)),
        ["component"],
        ["vertex"],
        lowest=(F.min, F.col("place")),
        component_junctions=(F.sum, F.lit(1)),
        has_entry=(F.max, F.col("entry")),
        has_exit=(F.max, F.col("exit")),
    ).select(
        "place.*",
        *geo.location_columns("lowest", "component_"),
        "component_junctions",
        "has_entry",
        "has_exit",
    )


def find_bridge_links(network: RoadNetwork) -> DataFrame:
    """Find links whose removal disconnects the network, with the smaller side's junction count."""
    links = materialize(network.links)
    bridges = find_bridges(links, network.size).join(links, ["src", "dst"])
    bridges_with_locations = network.with_place(
        network.with_place(bridges, "src", "a"), "dst", "b"
    )
    return flatten_endpoints(
        bridges_with_locations.select(
            F.least("a", "b").alias("src"),
            F.greatest("a", "b").alias("dst"),
            "roads",
            F.col("smaller_side").alias("junctions_cut_off"),
        )
    )
