"""Road geometry and observation graph queries over a data directory's geometry topic."""

from pyspark.sql import DataFrame, SparkSession

from tailback.features.queries import read_stored_windows, window_features
from tailback.ingest.queries import clean_readings
from tailback.roads import estimates, geometry, graph, matching, report, traffic
from tailback.sources import dataset


def geometry_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse all records in the geometry topic."""
    return geometry.parse_geometry(dataset.geometry_topic(data_dir).read(spark))


def latest_roads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each road, with its endpoints as locations."""
    return geometry.get_latest_roads(geometry_messages(spark, data_dir))


def _load_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.observations(geometry_messages(spark, data_dir))


def road_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages that have a geometry, deduplicated by point, speeds and travel times."""
    return graph.replace_coordinates_with_count(_load_observations(spark, data_dir))


def road_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five earliest road messages as a preview of the geometry topic."""
    return report.preview_observations(_load_observations(spark, data_dir))


def road_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the road messages into one row per coordinate."""
    return graph.coordinates(_load_observations(spark, data_dir))


def road_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct coordinates of the road messages, each with a unique vertex ID."""
    return graph.with_vertex_ids(graph.vertices(_load_observations(spark, data_dir)))


def road_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build edges between each point's consecutive positions, including across its geometries."""
    return graph.build_edges_by_position(_load_observations(spark, data_dir))


def road_edges_per_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build edges within each message, so that geometry changes do not create spurious edges."""
    return graph.build_edges_within_messages(_load_observations(spark, data_dir))


def road_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the edges and distinct neighbours of each vertex."""
    return graph.compute_degrees(road_edges(spark, data_dir))


def road_graph_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print and return a summary of the full graph's size, hubs and bottlenecks."""
    return report.analyse(spark, dataset.geometry_topic(data_dir))


def bottleneck_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten slowest and ten most delayed roads with moving traffic, plus report lines."""
    return report.find_worst_roads(
        graph.get_min_edge_per_message(_load_observations(spark, data_dir))
    )


def current_roads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each road's latest endpoints, length and traffic metrics."""
    return geometry.flatten_endpoints(latest_roads(spark, data_dir))


def traffic_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each road's latest geometry and traffic metrics as GeoJSON for map rendering."""
    return geometry.to_geojson_features(geometry_messages(spark, data_dir))


def geometry_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every geometry version of each road, with its validity period."""
    return geometry.build_geometry_history(geometry_messages(spark, data_dir))


def readings_with_road_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reading's delay per mile, using the road geometry as of its event time."""
    geometries = geometry.shapes(geometry_messages(spark, data_dir))
    return traffic.with_road_length(clean_readings(spark, data_dir), geometries)


def network_congestion_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute network-wide congestion per 10-minute window, weighted by road length."""
    return traffic.congestion_index(
        window_features(spark, data_dir), latest_roads(spark, data_dir)
    )


def unobserved_road_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each road's hourly congestion, estimated from its neighbours if it has no readings."""
    roads = latest_roads(spark, data_dir)
    return estimates.estimate_hourly_congestion(clean_readings(spark, data_dir), roads)


def congestion_spillback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often jams spread from a road to its upstream roads."""
    return traffic.compute_spillback(
        read_stored_windows(spark, data_dir), latest_roads(spark, data_dir)
    )


def direction_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare congestion between the two directions of each street, by hour of day."""
    return traffic.compute_congestion_by_direction(
        clean_readings(spark, data_dir), latest_roads(spark, data_dir)
    )


def snap_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snap each polled location to the nearest road coordinate within 250 m."""
    return matching.snap(
        clean_readings(spark, data_dir), geometry_messages(spark, data_dir)
    )


def overlapping_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find point pairs whose road segment sets have a Jaccard similarity of at least 0.5."""
    return matching.overlaps(geometry_messages(spark, data_dir))
