"""Vertex centrality measures: PageRank and betweenness. Vertices are numbered from 0."""

import math
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailback.graphs.block_search import (
    ALL_ORIGINS,
    outline_routes,
    settle_borders,
    spread_demand,
)
from tailback.graphs.components import connected_components
from tailback.graphs.search import (
    ORIGINS_PER_LANE,
    BlockGraph,
    init_per_origin_searches,
)
from tailback.operators.groups import with_group_totals
from tailback.operators.lineage import materialize, materialize_with_metrics

_STEPS_PER_CHECKPOINT = 5
_HUB_DEGREE = 1_000_000
_GOLDEN_RATIO = (1 + 5**0.5) / 2
_OUTLINES_PER_BATCH = 16
_CELL_FIELDS = {"origin": "int64", "vertex": "int64"}
_DEMAND_SCHEMA = pa.schema(_CELL_FIELDS | {"demand": "double"})
_OUTLINE_SCHEMA = pa.schema(
    _CELL_FIELDS
    | {"cost": "double", "behind": "int64", "src": "int64", "parallel": "double"}
)
_BORDER_SCHEMA = "origin long, vertex long, cost double, routes double, demand double"


def _propagate_mass(
    vertices: DataFrame, links: DataFrame, num_steps: int, checkpoint_interval: int
) -> DataFrame:
    """Return the `mass` at each `vertex` after each `step`, starting from a mass of 1 per vertex.

    Each link forwards its `share` of the source's mass. A step's output is already partitioned for
    the next join, and steps between checkpoints reuse one shuffle of the links, so each step only
    shuffles its contributions.
    """
    walk = vertices.withColumns({"mass": F.lit(1.0), "step": F.lit(0)})
    checkpoints, pending = [walk], []
    for step in range(1, num_steps + 1):
        walk = (
            links.join(walk.withColumnRenamed("vertex", "src"), "src")
            .groupBy(F.col("dst").alias("vertex"))
            .agg(
                F.sum(F.col("mass") * F.col("share")).alias("mass"),
                F.lit(step).alias("step"),
            )
        )
        pending.append(walk)
        if step % checkpoint_interval == 0 or step == num_steps:
            checkpoints.append(materialize(reduce(DataFrame.union, pending)))
            walk = checkpoints[-1].filter(F.col("step") == step)
            pending = []
    return reduce(DataFrame.union, checkpoints)


def pagerank(
    edges: DataFrame, size: int, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each `vertex` with its `out_degree` and PageRank `score`.

    The scores of dangling vertices are redistributed uniformly.

    Each iteration adds the same teleport mass to every vertex, which then propagates along the
    edges. A score is therefore a sum of random walks, each weighted by its teleport mass. The walks
    are independent of these weights, so no iteration has to wait for a global aggregation.
    """
    vertices = edges.sparkSession.range(size).toDF("vertex")
    degrees, metrics = materialize_with_metrics(
        edges.groupBy("src").count().toDF("vertex", "out_degree"),
        hubs=F.count_if(F.col("out_degree") > _HUB_DEGREE),
    )
    edge_counts = (
        edges.groupBy("src", "dst")
        .count()
        .join(degrees.toDF("src", "out_degree"), "src")
    )
    share = (damping * F.col("count") / F.col("out_degree")).alias("share")
    links = materialize(edge_counts.select("src", "dst", share))
    # Hubs skew the join, and Spark only splits skewed partitions if both sides are freshly shuffled.
    walks = _propagate_mass(
        vertices, links, iterations, 1 if metrics["hubs"] else _STEPS_PER_CHECKPOINT
    )

    dangling_totals = (
        walks.join(degrees, "vertex", "left_anti").groupBy("step").sum("mass")
    )
    dangling_mass = dict(dangling_totals.collect())
    # Total teleport mass per iteration, latest first, so the index equals the walk length.
    teleport_mass = [1.0]
    for _ in range(iterations):
        redistributed = sum(
            dangling_mass[n] * mass / size
            for n, mass in enumerate(teleport_mass)
            if n in dangling_mass
        )
        teleport_mass.insert(0, 1 - damping + damping * redistributed)

    score = F.sum(F.col("mass") * F.lit(teleport_mass)[F.col("step")]) / size
    scores = walks.groupBy("vertex").agg(score.alias("score"))
    return scores.join(degrees, "vertex", "left").fillna({"out_degree": 0})


def required_sample_size(max_error: float, size: int, confidence: float = 0.95) -> int:
    """Return how many origins keep all `size` estimates within `max_error` (Hoeffding's bound)."""
    return math.ceil(math.log(2 * max(size, 1) / (1 - confidence)) / (2 * max_error**2))


def _sample_origins(edges: DataFrame, num_samples: int) -> DataFrame:
    """Sample about `num_samples` origins, each with its inverse sampling probability as `weight`.

    A vertex's probability grows with its component size, as does its number of trips. A golden-ratio
    sequence spreads the sample evenly over the vertex IDs, and therefore geographically.
    """
    component_sizes = with_group_totals(
        connected_components(edges), ["component"], ["vertex"], size=(F.sum, F.lit(1))
    )
    src_vertices = edges.select(F.col("src").alias("vertex")).distinct()
    candidates = component_sizes.join(src_vertices, "vertex")
    candidates, metrics = materialize_with_metrics(candidates, total=F.sum("size"))
    probability = F.least(
        F.col("size") * (num_samples / (metrics["total"] or 1)), F.lit(1.0)
    )
    sampled = candidates.filter((F.col("vertex") + 1) * _GOLDEN_RATIO % 1 < probability)
    return sampled.select(
        F.col("vertex").alias("origin"), (1 / probability).alias("weight")
    )


def _compute_border_labels(graph: BlockGraph, origins: DataFrame) -> DataFrame:
    """Compute boundary labels for the shortest paths from `origins`; see `settle_borders`.

    Only costs are computed iteratively. Paths and trips are then counted on the blocks' outlines
    (contracted DAGs) in a single pass, however often a path crosses a block boundary.
    """
    entries = graph.uncounted().entries(init_per_origin_searches(origins))
    outline = materialize(graph.per_block(entries, outline_routes, _OUTLINE_SCHEMA))
    nodes = outline.filter(F.isnull("src")).select("origin", "vertex", "cost")
    cross_block_edges = (
        graph.cross(nodes.withColumn("routes", F.lit(1.0)))
        .join(nodes, nodes.columns, "left_semi")
        .select("origin", "vertex", "src", "parallel", F.lit(True).alias("cross"))
    )
    num_groups = math.ceil(graph.lanes * ORIGINS_PER_LANE / _OUTLINES_PER_BATCH)
    group_id = F.pmod(F.xxhash64("origin"), F.lit(num_groups)).cast("int")
    return (
        outline.withColumn("cross", F.lit(False))
        .unionByName(cross_block_edges, allowMissingColumns=True)
        .withColumn("group", group_id)
        .repartitionById(graph.lanes, "group")
        .groupBy("group")
        .applyInArrow(settle_borders, _BORDER_SCHEMA)
    )


def estimate_betweenness(graph: BlockGraph, num_samples: int) -> DataFrame:
    """Estimate the `share` of shortest-path trips through each `vertex`, omitting zero shares.

    Trips run from sampled origins to every reachable vertex, split evenly over equal-cost paths.
    The graph must have path counting enabled (nonzero `parallel`).
    """
    origins = _sample_origins(graph.edges, num_samples)
    labels = _compute_border_labels(graph, origins).join(F.broadcast(origins), "origin")
    labels = labels.withColumn("demand", F.col("demand") * F.col("weight"))
    demand = graph.per_block(labels, spread_demand, _DEMAND_SCHEMA)
    demand = materialize(
        demand.filter(F.col("origin").isin(F.col("vertex"), ALL_ORIGINS))
    )
    # All demand accumulates at its origin. That includes the self-trip, so subtract it.
    origin_demand = demand.filter(F.col("origin") == F.col("vertex")).select("demand")
    total_trips = (
        origin_demand.union(origins.select(-F.col("weight")))
        .agg(F.sum("demand"))
        .first()[0]
    )
    share = F.least(F.sum("demand") / F.lit(total_trips).cast("double"), F.lit(1.0))
    return (
        demand.filter(F.col("origin") == ALL_ORIGINS)
        .groupBy("vertex")
        .agg(share.alias("share"))
    )
