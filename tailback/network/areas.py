"""Connected areas of the network: jam clusters and planning zones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailback.functions import geo
from tailback.functions.conditions import READING_JAM_RATIO
from tailback.functions.metrics import (
    round_for_comparison,
    delay_seconds,
    weighted_mean,
)
from tailback.graphs.components import (
    connected_components,
    contract_edges,
    relabel_vertices,
    reverse_edges,
)
from tailback.network.junctions import RoadNetwork
from tailback.operators.groups import last_per_key, with_group_totals
from tailback.operators.lineage import materialize, materialize_with_count


def find_jam_clusters(roads: DataFrame) -> DataFrame:
    """Cluster connected jammed or closed roads, and return each road with its cluster's totals."""
    is_jammed = F.col("closed") | (F.col("congestion_ratio") < READING_JAM_RATIO)
    jammed_roads = materialize(roads.filter(is_jammed))
    members = materialize(
        jammed_roads.join(connected_components(jammed_roads).toDF("src", "jam"), "src")
    )
    aggregations = {
        "cluster_point": (F.min, F.col("point")),
        "cluster_roads": (F.sum, F.lit(1)),
        "cluster_length_m": (F.sum, F.col("length_m")),
        "cluster_delay_seconds": (F.sum, delay_seconds()),
    }
    return with_group_totals(members, ["jam"], ["point"], **aggregations).select(
        "point", *aggregations
    )


def _select_merge_targets(
    members: DataFrame, zone_edges: DataFrame, min_zone_size: int, contrast: float
) -> DataFrame:
    """Select the highest-affinity neighbour (`dst`) for each undersized zone (`src`)."""
    size = F.count("*").alias("junctions")
    congestion = weighted_mean("congestion", "road_ends")
    zone_stats = materialize(members.groupBy("zone").agg(size, congestion))
    undersized_zones = zone_stats.filter(F.col("junctions") < min_zone_size)
    congestion_diff = F.abs(F.col("src_congestion") - F.col("dst_congestion"))
    affinity = (
        F.log(F.col("roads") / F.sqrt("dst_junctions")) - congestion_diff / contrast
    )
    candidates = (
        zone_edges.join(
            undersized_zones.toDF("src", "src_junctions", "src_congestion"), "src"
        )
        .join(zone_stats.toDF("dst", "dst_junctions", "dst_congestion"), "dst")
        .select(
            "src",
            "dst",
            round_for_comparison(affinity).alias("pull"),
            F.xxhash64("dst").alias("lot"),
        )
    )
    return last_per_key(candidates, ["src"], ["pull", "lot"])


def _with_zone_totals(members: DataFrame) -> DataFrame:
    return with_group_totals(
        members,
        ["zone"],
        ["vertex"],
        lowest=(F.min, F.col("place")),
        zone_junctions=(F.sum, F.lit(1)),
        zone_road_ends=(F.sum, F.col("road_ends")),
        ratio_total=(F.sum, F.col("congestion") * F.col("road_ends")),
    ).select(
        "place.*",
        F.col("congestion").alias("congestion_ratio"),
        *geo.location_columns("lowest", "zone_"),
        "zone_junctions",
        "zone_road_ends",
        (F.col("ratio_total") / F.col("zone_road_ends")).alias("zone_congestion_ratio"),
    )


def assign_zones(
    network: RoadNetwork, min_zone_size: int = 12, contrast: float = 0.2
) -> DataFrame:
    """Assign each junction to a zone: a densely connected area with similar congestion.

    Every junction starts as its own zone. Each iteration merges all zones with fewer than
    `min_zone_size` junctions into a neighbour, so their size at least doubles. Affinity for a
    neighbour increases with the number of shared roads, decreases with the neighbour's size, and
    decays by a factor of e per `contrast` of congestion difference. A zone can only remain
    undersized if it is disconnected from the rest of the network.
    """
    members = materialize(
        network.roads.select(
            F.explode(F.array("src", "dst")).alias("vertex"), "congestion_ratio"
        )
        .groupBy("vertex")
        .agg(F.avg("congestion_ratio").alias("congestion"))
        .join(network.junctions, "vertex")
        .withColumn("zone", F.col("vertex"))
    )
    zone_edges = materialize(network.links.union(reverse_edges(network.links)))
    while True:
        merge_targets = _select_merge_targets(
            members, zone_edges, min_zone_size, contrast
        )
        merge_targets, num_merges = materialize_with_count(merge_targets)
        if not num_merges:
            return _with_zone_totals(members)
        zone_mapping = materialize(connected_components(merge_targets))
        members = materialize(relabel_vertices(members, "zone", zone_mapping))
        zone_edges = materialize(
            contract_edges(zone_edges, zone_mapping)
            .groupBy("src", "dst")
            .agg(F.sum("roads").alias("roads"))
        )
