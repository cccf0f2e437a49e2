"""Impute congestion from neighbouring roads for roads that have no readings."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailback.functions.times import HOUR, period_start
from tailback.graphs.components import canonical_edge
from tailback.operators.lineage import materialize, materialize_with_metrics
from tailback.sources.tables import create_small_dataframe

PROPAGATION_STEPS = 10

# Each row packs a span of hours into arrays, one slot per hour, so keys are shuffled once per span.
_HOURS_PER_SPAN = 24
_LINK_SPAN_KEY = ["src", "dst", "span"]


def _build_hourly_array(value: Callable[[int], Column]) -> Column:
    return F.array(*map(value, range(_HOURS_PER_SPAN)))


def _impute_from_neighbours(links: DataFrame, step: int) -> DataFrame:
    """Impute each link's unobserved roads with the mean value of all other roads at its endpoints.

    Sums and counts from both junctions are added, then adjusted for the link's own roads, which
    appear at both. This avoids a pairwise road join, so cost is linear in a junction's link count.
    """
    stats = ("total", "count")
    is_loop = F.col("src") == F.col("dst")

    def road_stat(stat: str, slot: Column) -> Column:
        estimate = F.col("estimate")[slot]
        return (
            F.zeroifnull(estimate)
            if stat == "total"
            else estimate.isNotNull().cast("long")
        )

    def link_stat(stat: str, slot: Column) -> Column:
        unobserved = F.col("roads") - F.zeroifnull(F.col("observed_count")[slot])
        return F.zeroifnull(F.col(f"observed_{stat}")[slot]) + unobserved * road_stat(
            stat, slot
        )

    def hourly_link_stats(stat: str) -> Column:
        return F.transform("estimate", lambda _, slot: link_stat(stat, slot))

    def sum_by_slot(stat: str) -> Column:
        return _build_hourly_array(lambda slot: F.expr(f"sum({stat}[{slot}])")).alias(
            stat
        )

    junction_sums = (
        links.filter(
            F.isnotnull("observed_count") | F.isnotnull(F.array_max("estimate"))
        )
        .withColumns({stat: hourly_link_stats(stat) for stat in stats})
        .withColumn("junction", F.explode(F.array_distinct(F.array("src", "dst"))))
        .groupBy("junction", "span")
        .agg(F.struct(*map(sum_by_slot, stats)).alias("sums"))
    )
    joined = links
    for end in ("src", "dst"):
        joined = joined.join(
            junction_sums.toDF(end, "span", f"at_{end}"), [end, "span"], "left"
        )

    def neighbour_stat(stat: str, slot: Column) -> Column:
        src_sum, dst_sum = (
            F.zeroifnull(F.col(f"at_{end}")[stat][slot]) for end in ("src", "dst")
        )
        return (
            src_sum
            - road_stat(stat, slot)
            + F.when(is_loop, 0).otherwise(dst_sum - link_stat(stat, slot))
        )

    def neighbour_mean(_: Column, slot: Column) -> Column:
        return F.try_divide(
            neighbour_stat("total", slot), neighbour_stat("count", slot)
        )

    def update_hops(hops: Column, estimate: Column) -> Column:
        return F.coalesce(hops, F.when(estimate.isNotNull(), step))

    return (
        joined.withColumn("estimate", F.transform("estimate", neighbour_mean))
        .withColumn("hops", F.zip_with("hops", "estimate", update_hops))
        .select(*links.columns)
    )


def _aggregate_by_link(road_spans: DataFrame) -> DataFrame:
    """Group roads by junction pair and span, since a link's unobserved roads share one estimate."""

    def aggregate_observed(agg_func: Callable[[Column], Column]) -> Column:
        by_slot = _build_hourly_array(
            lambda slot: agg_func(F.col("own")[slot]["measured"])
        )
        return F.when(F.count("own") > 0, by_slot)

    return road_spans.groupBy(*_LINK_SPAN_KEY).agg(
        F.count("*").alias("roads"),
        aggregate_observed(F.sum).alias("observed_total"),
        aggregate_observed(F.count).alias("observed_count"),
        F.array_repeat(F.lit(None).cast("double"), _HOURS_PER_SPAN).alias("estimate"),
        F.array_repeat(F.lit(None).cast("int"), _HOURS_PER_SPAN).alias("hops"),
    )


def estimate_hourly_congestion(
    readings: DataFrame, roads: DataFrame, steps: int = PROPAGATION_STEPS
) -> DataFrame:
    """Estimate every road's congestion ratio for each hour with moving traffic on any road.

    Observed roads keep the mean of their readings. At each step, unobserved roads take the mean
    of the non-null values on roads that share an endpoint. `hops` is the step at which a road first
    received a value: 0 if observed. Both `hops` and the ratio are null if no value reached it.
    """
    roads = materialize(roads.select("point", *canonical_edge()))
    # The collected set of hours is bounded by the time range, regardless of the reading count.
    observed, metrics = materialize_with_metrics(
        readings.filter((F.col("currentSpeed") > 0) & ~F.col("roadClosure"))
        .groupBy("point", period_start("msg_time", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("readings"), F.avg("congestion_ratio").alias("measured")
        )
        .join(roads, "point"),
        hours=F.collect_set(F.unix_micros("hour_start")),
    )
    hour_starts = sorted(metrics["hours"])
    hour_slots = [
        (start, *divmod(idx, _HOURS_PER_SPAN)) for idx, start in enumerate(hour_starts)
    ]
    hours = create_small_dataframe(
        roads.sparkSession, hour_slots, "hour_start long, span int, slot int"
    )
    hours = F.broadcast(
        hours.withColumn("hour_start", F.timestamp_micros("hour_start"))
    )
    measured = F.map_from_entries(
        F.collect_list(F.struct("slot", F.struct("readings", "measured")))
    )
    by_span = (
        observed.join(hours, "hour_start")
        .groupBy("point", "span")
        .agg(measured.alias("own"))
    )
    spans = F.lit(sorted({span for _, span, _ in hour_slots})).cast("array<int>")
    road_spans = roads.withColumn("span", F.explode(spans)).join(
        by_span, ["point", "span"], "left"
    )
    links = _aggregate_by_link(road_spans)
    for step in range(1, steps + 1):
        links = _impute_from_neighbours(materialize(links), step)
    hourly_estimates = F.posexplode(F.arrays_zip("estimate", "hops")).alias(
        "slot", "blank"
    )
    measured = F.col("own")[F.col("slot")]
    imputed = F.col("blank")
    return (
        road_spans.join(links, _LINK_SPAN_KEY)
        .select("point", "span", "own", hourly_estimates)
        .join(hours, ["span", "slot"])
        .select(
            "point",
            "hour_start",
            F.zeroifnull(measured["readings"]).alias("readings"),
            F.coalesce(measured["measured"], imputed["estimate"]).alias(
                "congestion_ratio"
            ),
            F.when(measured["measured"].isNotNull(), 0)
            .otherwise(imputed["hops"])
            .alias("hops"),
        )
    )
