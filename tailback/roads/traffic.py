"""Traffic metrics that combine readings with road geometry."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailback.features.table import with_next_window
from tailback.functions import geo
from tailback.functions.conditions import (
    WINDOW_JAM_RATIO,
    window_is_closed,
    window_is_jammed,
)
from tailback.functions.metrics import round_for_comparison, weighted_mean
from tailback.functions.times import hour_of_day
from tailback.graphs.components import canonical_edge
from tailback.operators.joins import salted_join
from tailback.operators.lineage import materialize
from tailback.operators.ordered import Ordered, last_known
from tailback.roads.geometry import flatten_endpoints
from tailback.schemas import EVENT_ORDER, RECORD_ID, WINDOW_KEY


def with_road_length(readings: DataFrame, geometries: DataFrame) -> DataFrame:
    """Add road length to each reading, using its point's latest geometry as of the event time.

    This as-of join unions both sides into one timeline per point and forward-fills the geometry,
    so each reading is paired with at most one geometry, even in intermediate results.
    """
    geometry_struct = F.struct(
        F.col("msg_time").alias("geometry_time"),
        geo.length_m(F.col("coordinates")).alias("length_m"),
    )
    timeline = geometries.select(
        "point", *EVENT_ORDER, geometry_struct.alias("shape")
    ).unionByName(
        readings.select("point", *EVENT_ORDER, "delay_seconds"),
        allowMissingColumns=True,
    )
    ordered = Ordered.by_time(
        timeline.withColumn("is_reading", F.isnull("shape")),
        ["point"],
        ["msg_time", "is_reading", *RECORD_ID],
    )
    miles = F.col("length_m") / geo.METRES_PER_MILE
    return (
        ordered.scan(known=last_known(F.col("shape")))
        .rows.filter("is_reading")
        .select(*RECORD_ID, "point", "msg_time", "delay_seconds", "known.*")
        .withColumn("delay_per_mile", F.try_divide("delay_seconds", miles))
    )


def congestion_index(features: DataFrame, roads: DataFrame) -> DataFrame:
    """Compute observed, congested and closed metres and length-weighted congestion per window."""
    length = F.col("length_m")
    is_jammed = round_for_comparison("avg_congestion_10min") < WINDOW_JAM_RATIO

    def sum_length_if(condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, length)))

    return (
        features.join(roads.select("point", "length_m"), "point", "left")
        .groupBy("window_start")
        .agg(
            F.count(length).alias("roads"),
            F.count_if(length.isNull()).alias("unmapped_points"),
            sum_length_if(F.lit(True)).alias("observed_m"),
            sum_length_if(is_jammed & ~window_is_closed()).alias("congested_m"),
            sum_length_if(window_is_closed()).alias("closed_m"),
            weighted_mean("avg_congestion_10min", "length_m").alias("congestion_index"),
        )
    )


def compute_spillback(windows: DataFrame, roads: DataFrame) -> DataFrame:
    """Compute how often a jam spreads upstream within ten minutes, for each connected road pair.

    Jams are joined to upstream roads on junction and window, so only relevant windows are paired.
    """
    states = materialize(
        windows.select(*WINDOW_KEY, window_is_jammed().alias("jammed"))
    )
    observed_roads = materialize(
        roads.select("point", "src", "dst").join(
            states.select("point").distinct(), "point"
        )
    )
    upstream = observed_roads.toDF("upstream_point", "start", "junction")
    downstream = observed_roads.toDF("downstream_point", "junction", "end")
    pair_cols = ["upstream_point", "downstream_point"]
    connected_pairs = salted_join(
        upstream, downstream, ["junction"], "upstream_point", "inner"
    )
    # Exclude U-turns, which also drops loops paired with themselves.
    valid_pairs = connected_pairs.filter(F.col("start") != F.col("end"))

    unjammed = with_next_window(states, jams_next=F.col("jammed")).filter(
        ~F.col("jammed")
    )
    unjammed_upstream = unjammed.withColumnRenamed("point", "upstream_point").join(
        upstream, "upstream_point"
    )
    jammed_downstream = (
        states.filter("jammed")
        .withColumnRenamed("point", "downstream_point")
        .join(downstream, "downstream_point")
    )
    counts = (
        salted_join(
            unjammed_upstream,
            jammed_downstream,
            ["junction", "window_start"],
            "upstream_point",
            "inner",
        )
        .groupBy(*pair_cols)
        .agg(
            F.count("*").alias("exposures"), F.count_if("jams_next").alias("spillbacks")
        )
    )
    return (
        valid_pairs.select(*pair_cols)
        .join(counts, pair_cols, "left")
        .fillna(0)
        .withColumn("spillback_rate", F.try_divide("spillbacks", "exposures"))
    )


def compute_congestion_by_direction(readings: DataFrame, roads: DataFrame) -> DataFrame:
    """Compute the mean congestion ratio per direction of each two-way street, by hour of day.

    Forward is from `src` to `dst`. A negative `imbalance` means the forward direction is slower.
    """
    hourly = (
        readings.filter(~F.col("roadClosure"))
        .groupBy("point", hour_of_day("msg_time").alias("hour_of_day"))
        .agg(
            F.count("*").alias("count"), F.sum("congestion_ratio").alias("ratio_total")
        )
    )

    def aggregate_direction(condition: Column) -> tuple[Column, Column]:
        count = F.sum(F.when(condition, F.col("count")))
        return count, F.sum(F.when(condition, F.col("ratio_total"))) / count

    forward_count, forward_ratio = aggregate_direction(F.col("src") < F.col("dst"))
    backward_count, backward_ratio = aggregate_direction(F.col("src") > F.col("dst"))
    return flatten_endpoints(
        hourly.join(roads.select("point", "src", "dst"), "point")
        .groupBy(*canonical_edge(), "hour_of_day")
        .agg(
            forward_count.alias("forward_readings"),
            backward_count.alias("backward_readings"),
            forward_ratio.alias("forward_ratio"),
            backward_ratio.alias("backward_ratio"),
            (forward_ratio - backward_ratio).alias("imbalance"),
        )
        .filter(F.col("imbalance").isNotNull())
    )
