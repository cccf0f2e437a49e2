"""Exact similarity joins: nearest-vertex matching and Jaccard overlap of road segments."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailback.functions import geo
from tailback.operators.groups import first_per_key, with_group_totals
from tailback.operators.joins import salted_join
from tailback.operators.lineage import materialize
from tailback.operators.ordered import Ordered, position, total
from tailback.roads.geometry import segments

SNAP_RADII_M = (25.0, 250.0)

_CELL_KEY = ("cell_x", "cell_y", "cell_z")
_SEGMENT_KEY = ("src", "dst")


def _find_nearest_vertex(
    locations: DataFrame, vertices: DataFrame, radius_m: float
) -> DataFrame:
    """Find each location's nearest vertex within the radius, comparing in whole millimetres.

    The join uses a 3D grid whose cell width covers the search diameter, so each location only
    needs to probe eight cells.
    """
    location, vertex = F.col("place"), F.col("vertex")
    cell_width = 2 * (radius_m + 0.01)
    indexed_vertices = vertices.withColumns(
        {
            name: F.floor(axis / cell_width)
            for name, axis in zip(_CELL_KEY, geo.to_ecef(vertex))
        }
    )
    probes = locations
    for name, axis in zip(_CELL_KEY, geo.to_ecef(location)):
        lower_cell = F.floor(axis / cell_width - 0.5)
        probes = probes.withColumn(name, F.explode(F.array(lower_cell, lower_cell + 1)))
    candidates = (
        salted_join(probes, indexed_vertices, _CELL_KEY, "point", "inner")
        .select("point", "vertex", geo.distance_m(location, vertex).alias("distance_m"))
        .withColumn("millimetres", F.floor(F.col("distance_m") * 1000 + 0.5))
        .filter(F.col("millimetres") <= radius_m * 1000)
    )
    return first_per_key(candidates, ["point"], ["millimetres", "vertex"])


def snap(
    points: DataFrame, messages: DataFrame, radii_m: Sequence[float] = SNAP_RADII_M
) -> DataFrame:
    """Snap each parseable point to the nearest message coordinate, or null if none is in range.

    `radii_m` must be ascending, and its last value is the maximum distance. Smaller radii do not
    change the result: they match points in dense areas early, where a wide search would produce
    many candidates.
    """
    parsed = (
        points.select("point")
        .distinct()
        .withColumn("place", geo.parse_location(F.col("point")))
    )
    locations = materialize(parsed).dropna()
    coordinates = messages.select(F.inline("coordinates")).dropna().distinct()
    vertices = materialize(coordinates).select(geo.location_struct().alias("vertex"))
    unmatched, matches = locations, []
    for radius_m in radii_m:
        matches.append(materialize(_find_nearest_vertex(unmatched, vertices, radius_m)))
        unmatched = unmatched.join(matches[-1], "point", "left_anti")
    nearest = reduce(DataFrame.union, matches)
    return locations.join(nearest, "point", "left").select(
        "point", "vertex.*", "distance_m"
    )


def _group_identical_segment_sets(point_segments: DataFrame) -> DataFrame:
    """Return each `point` with its segment set's `size` and the `first` point with the same set."""
    digest = F.sum(F.xxhash64(*_SEGMENT_KEY).cast("decimal(20)")).alias("digest")
    signatures = point_segments.groupBy("point").agg(F.count("*").alias("size"), digest)
    grouped = with_group_totals(
        signatures, ["size", "digest"], ["point"], first=(F.min, F.col("point"))
    )
    return materialize(grouped.select("point", "size", "first"))


def _find_shared_segments(point_segments: DataFrame) -> DataFrame:
    """Return the segments each point shares with others, with the `size` of its full set.

    `rank` orders a point's segments by descending frequency, using the same order for all points.
    """
    frequencies = with_group_totals(
        point_segments, _SEGMENT_KEY, ["point"], holders=(F.sum, F.lit(1))
    )
    with_sort_key = frequencies.withColumn("common_first", -F.col("holders"))
    return (
        Ordered.by(with_sort_key, ["point"], ["common_first", *_SEGMENT_KEY])
        .scan(rank=position(), size=total(F.lit(1)))
        .narrowed(F.col("holders") > 1)
        .rows.select(*_SEGMENT_KEY, "point", "size", "rank")
    )


def overlaps(messages: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Find all point pairs whose directed segment sets have Jaccard similarity >= `threshold`.

    This is a set similarity join with prefix filtering (Xiao et al., 2008). If two sets must share
    n segments, the rarest of those has a rank of at least n in both. Only such segments generate
    candidate pairs, which avoids a join explosion on widely shared trunk roads without missing any
    match. Identical sets are deduplicated before the join, and the results are then expanded back
    to all their points.
    """

    def meets_threshold(intersection_size: Column, combined_size: Column) -> Column:
        """Check whether the intersection meets the threshold for two sets of this combined size."""
        return intersection_size * (1 + threshold) >= combined_size * threshold - 1e-9

    valid_messages = messages.dropna(subset=["point"])
    point_segments = materialize(
        segments(valid_messages, F.trim("point").alias("point")).distinct()
    )
    point_groups = _group_identical_segment_sets(point_segments)
    representatives = point_groups.filter(F.col("point") == F.col("first"))
    shared = _find_shared_segments(
        point_segments.join(representatives, "point", "left_semi")
    )
    small = shared.toDF(*_SEGMENT_KEY, "small", "small_size", "small_rank")
    large = shared.toDF(*_SEGMENT_KEY, "large", "large_size", "large_rank")
    small_size = F.col("small_size")
    large_size = F.col("large_size")
    is_ordered = F.col("small") < F.col("large")
    pair_cols = ["small", "large", "small_size", "large_size"]

    small_prefixes = small.filter(meets_threshold(F.col("small_rank"), 2 * small_size))
    large_prefixes = large.filter(
        meets_threshold(F.col("large_rank"), (1 + threshold) * large_size)
    )
    candidates = (
        small_prefixes.join(large_prefixes, list(_SEGMENT_KEY))
        .filter((small_size < large_size) | ((small_size == large_size) & is_ordered))
        .filter(
            meets_threshold(
                F.least("small_rank", "large_rank"), small_size + large_size
            )
        )
        .select(*pair_cols)
        .distinct()
    )
    pair_counts = (
        candidates.join(small.select("small", *_SEGMENT_KEY), "small")
        .join(large.select("large", *_SEGMENT_KEY), ["large", *_SEGMENT_KEY])
        .groupBy(*pair_cols)
        .agg(F.count("*").alias("shared_segments"))
    )
    shared_count = F.col("shared_segments")
    jaccard = shared_count / (small_size + large_size - shared_count)
    self_pairs = representatives.select("point", "point", "size", "size", "size")
    pairs = materialize(pair_counts.union(self_pairs).filter(jaccard >= threshold))
    pairs = pairs.withColumn("are_twins", F.col("small") == F.col("large"))
    for side in ("small", "large"):
        members = point_groups.select("first", "point").toDF("first", side)
        by_representative = pairs.withColumnRenamed(side, "first")
        pairs = salted_join(members, by_representative, ["first"], side, "inner").drop(
            "first"
        )
    return pairs.filter(is_ordered | ~F.col("are_twins")).select(
        F.least("small", "large").alias("point_a"),
        F.greatest("small", "large").alias("point_b"),
        F.when(is_ordered, small_size).otherwise(large_size).alias("segments_a"),
        F.when(is_ordered, large_size).otherwise(small_size).alias("segments_b"),
        shared_count,
        jaccard.alias("overlap"),
    )
