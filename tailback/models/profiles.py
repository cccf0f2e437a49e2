"""Identify road types by k-means clustering of daily congestion profiles."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailback.functions.metrics import weighted_mean
from tailback.functions.times import HOURS_OF_DAY, hour_of_day
from tailback.models.fitting import SEED
from tailback.operators.lineage import materialize

Profile = list[float]

_MAX_ITERATIONS = 50
_DECIMALS = 10
# Squared distances up to this value can be caused by centroid rounding alone.
_SQUARED_DISTANCE_TOLERANCE = 1e-18


def build_congestion_profiles(windows: DataFrame) -> DataFrame:
    """Compute each point's mean congestion by hour of day, filling gaps with its overall mean."""
    hourly_df = windows.groupBy("point", hour_of_day("window_start").alias("hour")).agg(
        F.count("*").alias("count"), F.avg("avg_congestion_10min").alias("mean")
    )
    overall_mean = weighted_mean("mean", "count")
    hourly_means = [
        F.max(F.when(F.col("hour") == hour, F.col("mean"))) for hour in HOURS_OF_DAY
    ]
    return hourly_df.groupBy("point").agg(
        F.sum("count").alias("windows"),
        overall_mean.alias("mean_congestion"),
        F.array(*(F.coalesce(mean, overall_mean) for mean in hourly_means)).alias(
            "profile"
        ),
    )


def _squared_distances(centroids: Sequence[Profile]) -> Column:
    """Return the squared Euclidean distance from the row's profile to each centroid."""

    def squared_distance(centroid: Column) -> Column:
        squared_diffs = F.zip_with("profile", centroid, lambda x, y: (x - y) ** 2)
        return F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)

    return F.transform(
        F.from_json(F.lit(json.dumps(centroids)), "array<array<double>>"),
        squared_distance,
    )


def _nearest_cluster_id(centroids: Sequence[Profile]) -> Column:
    indexed_distances = F.transform(
        _squared_distances(centroids), lambda d, i: F.struct(d, i.alias("number"))
    )
    return F.array_min(indexed_distances)["number"].alias("cluster_id")


def _seed_missing_centroids(
    profiles: DataFrame, centroids: list[Profile], num_clusters: int
) -> list[Profile]:
    """Initialize missing centroids with k-means++ sampling, weighted by squared distance.

    Random values come from a hash of the point name, so sampling does not depend on partitioning.
    """
    while len(centroids) < num_clusters:
        uniform = (
            F.pmod(F.xxhash64("point", F.lit(SEED + len(centroids))), 2**32) + 0.5
        ) / 2**32
        weight = F.array_min(_squared_distances(centroids)) if centroids else F.lit(1.0)
        candidates = profiles.filter(weight > _SQUARED_DISTANCE_TOLERANCE).withColumn(
            "lot", -F.log(uniform) / weight
        )
        if not (sampled_row := candidates.orderBy("lot", "point").first()):
            break
        centroids = [*centroids, sampled_row.profile]
    return centroids


def _compute_centroids(
    profiles: DataFrame, centroids: Sequence[Profile]
) -> dict[int, Profile]:
    """Compute each cluster's mean profile, rounded to mask summation-order differences."""
    mean_profile = F.array(
        *(F.round(F.avg(F.col("profile")[hour]), _DECIMALS) for hour in HOURS_OF_DAY)
    )
    assigned_df = profiles.withColumn("cluster_id", _nearest_cluster_id(centroids))
    return dict(sorted(assigned_df.groupBy("cluster_id").agg(mean_profile).collect()))


def cluster_profiles(profiles: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Return each point's k-means cluster and its profile's distance to the cluster centroid.

    Each Lloyd iteration is a single aggregation that collects only the centroids to the driver.
    """
    profiles, cluster_means = materialize(profiles), {}
    for _ in range(_MAX_ITERATIONS):
        centroids = _seed_missing_centroids(
            profiles, list(cluster_means.values()), num_clusters
        )
        cluster_means = _compute_centroids(profiles, centroids)
        if list(cluster_means.values()) == centroids:
            break
    squared_distances = _squared_distances(
        [cluster_means.get(cluster_id) for cluster_id in range(len(centroids))]
    )
    assigned_df = profiles.withColumn("cluster_id", _nearest_cluster_id(centroids))
    distance = F.sqrt(squared_distances[F.col("cluster_id")]).alias("centre_distance")
    return assigned_df.select(
        "point", "windows", "mean_congestion", "cluster_id", distance
    )
