"""Network analysis and routing queries over the roads in a data directory's geometry topic."""

from pyspark.sql import DataFrame, SparkSession

from tailback.features.queries import read_stored_windows
from tailback.network import areas, layout, routes, structure
from tailback.network.junctions import RoadNetwork
from tailback.roads.geometry import segments
from tailback.roads.queries import geometry_messages, latest_roads


def _load_network(spark: SparkSession, data_dir: str) -> RoadNetwork:
    return RoadNetwork.of(latest_roads(spark, data_dir))


def road_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coordinate's connected component, to identify disconnected parts of the map."""
    return layout.find_connected_networks(segments(geometry_messages(spark, data_dir)))


def road_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify the map to one link per chain of segments between intersections."""
    return layout.find_segment_chains(segments(geometry_messages(spark, data_dir)))


def road_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each junction's importance using 20 iterations of PageRank."""
    return structure.compute_junction_pagerank(_load_network(spark, data_dir))


def junction_betweenness_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fraction of fastest routes that pass through each junction."""
    return structure.estimate_junction_betweenness(_load_network(spark, data_dir))


def strong_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find strongly connected components and flag whether each has an entry and an exit."""
    return structure.find_strongly_connected_areas(_load_network(spark, data_dir))


def critical_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find links whose closure would disconnect junctions, and count the junctions affected."""
    return structure.find_bridge_links(_load_network(spark, data_dir))


def fastest_routes_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shortest-path tree from the highest-degree junction, by current travel time."""
    return routes.find_routes_from_main_hub(_load_network(spark, data_dir))


def hub_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time lost to traffic and closures between the ten highest-degree junctions."""
    return routes.compute_hub_travel_times(_load_network(spark, data_dir))


def closure_detours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the fastest detour around each closed road, up to a limit of 15 minutes."""
    return routes.find_detours(_load_network(spark, data_dir))


def predicted_route_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict travel times between hubs for each departure hour from historical delays."""
    return routes.compute_travel_times_by_departure_hour(
        _load_network(spark, data_dir), read_stored_windows(spark, data_dir)
    )


def jam_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster connected jammed roads, and compute each cluster's size, length and delay."""
    return areas.find_jam_clusters(latest_roads(spark, data_dir))


def traffic_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group junctions into connected zones of similar congestion."""
    return areas.assign_zones(_load_network(spark, data_dir))
