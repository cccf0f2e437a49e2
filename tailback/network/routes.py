"""Fastest routes: from the main hub, between hubs, around closures, and by departure hour."""

from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tailback.functions.conditions import window_is_closed
from tailback.functions.times import HOUR, HOURS_OF_DAY, hour_of_day
from tailback.graphs.search import (
    BlockGraph,
    build_min_cost_edges,
    init_per_origin_searches,
    init_multi_source_search,
)
from tailback.network.junctions import RoadNetwork
from tailback.operators.lineage import materialize, materialize_with_count
from tailback.roads.geometry import flatten_endpoints
from tailback.sources.tables import create_small_dataframe

NUM_HUBS = 10

# Detours stay close to the closed road, so their searches do not need full-size graph blocks.
_DETOUR_BLOCK_SIZE = 50_000
_HOUR_SECONDS = HOUR.total_seconds()
_LOCATION_TYPE = "struct<latitude: double, longitude: double>"


def find_routes_from_main_hub(network: RoadNetwork) -> DataFrame:
    """Return the current travel time and last road to each junction reachable from the main hub."""
    edge_cost = F.col("currentTravelTime")
    graph = BlockGraph.of(
        build_min_cost_edges(network.open_roads, edge_cost), network.size
    )
    costs = graph.costs_from(init_multi_source_search(network.hubs(1)))
    travel_times = costs.select(
        "vertex", F.col("cost").cast("long").alias("travel_seconds")
    )
    arrival_seconds = F.col("travel_seconds") + edge_cost
    last_roads = (
        network.open_roads.join(travel_times.withColumnRenamed("vertex", "src"), "src")
        .groupBy(F.col("dst").alias("vertex"), arrival_seconds.alias("travel_seconds"))
        .agg(F.min("point").alias("via_point"))
    )
    return (
        travel_times.join(last_roads, ["vertex", "travel_seconds"], "left")
        .join(network.junctions, "vertex")
        .select("place.*", "travel_seconds", "via_point")
    )


def _build_hub_trips(network: RoadNetwork, num_hubs: int, variants: int) -> DataFrame:
    """Build one trip per ordered hub pair and `variant`, with `origin` as its search ID."""
    hub_pairs = [
        (hub_index, src_hub.vertex, src_hub.place, dst_hub.vertex, dst_hub.place)
        for (hub_index, src_hub), (_, dst_hub) in permutations(
            enumerate(network.hubs(num_hubs).collect()), 2
        )
    ]
    schema = (
        f"hub long, start long, src {_LOCATION_TYPE}, vertex long, dst {_LOCATION_TYPE}"
    )
    return (
        create_small_dataframe(network.roads.sparkSession, hub_pairs, schema)
        .withColumn("variant", F.explode(F.sequence(F.lit(0), F.lit(variants - 1))))
        .withColumn("origin", F.col("hub") * variants + F.col("variant"))
    )


def _with_travel_times(
    edges: DataFrame, num_vertices: int, trips: DataFrame
) -> DataFrame:
    """Add `seconds`, each trip's travel time from `start` to `vertex` leaving at `departure`."""
    sources = trips.select("origin", "start", "departure").toDF(
        "origin", "vertex", "cost"
    )
    sources, num_origins = materialize_with_count(sources.distinct())
    arrivals = BlockGraph.of(edges, num_vertices, num_origins).costs_to(sources, trips)
    return arrivals.withColumn("seconds", F.col("cost") - F.col("departure"))


def compute_hub_travel_times(
    network: RoadNetwork, num_hubs: int = NUM_HUBS
) -> DataFrame:
    """Compute free-flow (all roads) and current (open roads only) travel times between hubs."""
    # Variant 0 is free flow. Variant 1 is current traffic, on a graph copy searched in the same run.
    variant = F.col("variant")
    vertex_offset = F.lit(network.size).cast("long")
    current_roads = network.open_roads.withColumns(
        {name: F.col(name) + vertex_offset for name in ("src", "dst")}
    )
    edges = build_min_cost_edges(network.roads, F.col("freeFlowTravelTime")).union(
        build_min_cost_edges(current_roads, F.col("currentTravelTime"))
    )
    trips = (
        _build_hub_trips(network, num_hubs, variants=2)
        .withColumns(
            {
                name: F.col(name) + variant * vertex_offset
                for name in ("start", "vertex")
            }
        )
        .withColumn("departure", F.lit(0))
    )
    seconds = F.col("seconds").cast("long")
    free_flow_time = F.max(F.when(variant == 0, seconds))
    current_time = F.max(F.when(variant == 1, seconds))
    return flatten_endpoints(
        _with_travel_times(edges, 2 * network.size, trips)
        .groupBy("src", "dst")
        .agg(
            free_flow_time.alias("free_flow_seconds"),
            current_time.alias("current_seconds"),
            (current_time - free_flow_time).alias("lost_seconds"),
        )
    )


def find_detours(network: RoadNetwork, limit_seconds: int = 900) -> DataFrame:
    """Find the fastest open route between each closed road's endpoints; null if over the limit."""
    # Pack seconds and road count into one cost, ordered by seconds first. The count stays below
    # the scale because every road takes at least one second.
    scale = limit_seconds + 1
    edges = build_min_cost_edges(
        network.open_roads, F.col("currentTravelTime").cast("long") * scale + 1
    )
    closed_roads = network.roads.filter("closed").withColumnsRenamed(
        {"src": "origin", "dst": "vertex"}
    )
    graph = BlockGraph.of(
        edges, network.size, closed_roads.count(), scale**2 - 1, _DETOUR_BLOCK_SIZE
    )
    seconds = F.floor(F.col("cost") / scale)
    return graph.costs_to(init_per_origin_searches(closed_roads), closed_roads).select(
        "point",
        seconds.alias("detour_seconds"),
        (F.col("cost") % scale).cast("int").alias("detour_roads"),
        (seconds - F.col("freeFlowTravelTime")).alias("extra_seconds"),
    )


def with_expected_travel_times(roads: DataFrame, windows: DataFrame) -> DataFrame:
    """Add `hourly_seconds`, each road's free-flow time plus its expected delay for each hour.

    The expected delay is the road's mean delay while open at that hour. If missing, it is imputed
    from the ratio of delay to free-flow time across the roads that have history for that hour.
    """
    free_flow_time = F.col("freeFlowTravelTime")
    delays = F.col("delays")
    delay_profiles = (
        windows.filter(~window_is_closed())
        .groupBy("point", hour_of_day("window_start").alias("hour"))
        .agg(F.avg("avg_delay_10min").alias("delay"))
        .groupBy("point")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("hour", "delay"))).alias(
                "delays"
            )
        )
    )
    roads_with_delays = materialize(roads.join(delay_profiles, "point", "left"))
    delay_ratio_by_hour = dict(
        roads_with_delays.select(
            free_flow_time, F.explode(delays).alias("hour", "delay")
        )
        .groupBy("hour")
        .agg(F.sum("delay") / F.sum(free_flow_time))
        .collect()
    )

    def estimate_travel_time(delay_ratio: Column, hour: Column) -> Column:
        return F.greatest(
            free_flow_time + F.coalesce(delays[hour], free_flow_time * delay_ratio),
            F.lit(1.0),
        )

    delay_ratios = F.lit([delay_ratio_by_hour.get(hour, 0.0) for hour in HOURS_OF_DAY])
    return roads_with_delays.withColumn(
        "hourly_seconds", F.transform(delay_ratios, estimate_travel_time)
    ).drop("delays")


def _enforce_fifo(hourly_costs: Column) -> Column:
    """Adjust hourly travel times to allow waiting whenever it results in an earlier arrival.

    Shortest-path search relies on this FIFO property: departing later never means arriving earlier.
    """

    def min_cost_with_waiting(_: Column, hour: Column) -> Column:
        return F.array_min(
            F.transform(
                hourly_costs,
                lambda cost, departure_hour: cost
                + F.pmod(departure_hour - hour, 24) * _HOUR_SECONDS,
            )
        )

    may_violate_fifo = (
        F.array_max(hourly_costs) - F.array_min(hourly_costs) > _HOUR_SECONDS
    )
    return F.when(
        may_violate_fifo, F.transform(hourly_costs, min_cost_with_waiting)
    ).otherwise(hourly_costs)


def compute_travel_times_by_departure_hour(
    network: RoadNetwork, windows: DataFrame, num_hubs: int = NUM_HUBS
) -> DataFrame:
    """Compute expected hub-to-hub travel times for departures on each hour; null if unreachable.

    Each road's cost is evaluated at the time it is reached. Hourly values apply at half past the
    hour and are linearly interpolated in between. Current closures are ignored because the
    estimates are meant for any day.
    """
    min_hourly_costs = F.array(
        *(F.min(F.col("hourly_seconds")[hour]) for hour in HOURS_OF_DAY)
    )
    edges = (
        with_expected_travel_times(network.roads, windows)
        .groupBy("src", "dst")
        .agg(min_hourly_costs.alias("costs"))
        .withColumns({"costs": _enforce_fifo(F.col("costs")), "parallel": F.lit(0.0)})
    )
    # Time zero in the graph is 00:30, when the first hourly value applies.
    departure = (F.col("variant") + 23.5) * _HOUR_SECONDS
    trips = _build_hub_trips(network, num_hubs, variants=len(HOURS_OF_DAY)).withColumn(
        "departure", departure
    )
    seconds = F.col("seconds")
    daily_min_seconds = F.min(seconds).over(Window.partitionBy("src", "dst"))
    return flatten_endpoints(
        _with_travel_times(edges, network.size, trips).select(
            "src",
            "dst",
            F.col("variant").alias("departure_hour"),
            seconds.alias("predicted_seconds"),
            (seconds - daily_min_seconds).alias("seconds_over_best_hour"),
        )
    )
