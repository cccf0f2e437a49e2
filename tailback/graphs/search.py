"""Shortest paths from many origins at once, traversing one block of the graph per iteration.

A *label* holds the `cost` and number of paths (`routes`) from an `origin` to a `vertex`. Only the
labels where paths enter a block are kept between iterations, a small fraction of the total.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial, reduce

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tailback.graphs import block_search
from tailback.graphs.components import MIN_BLOCKS, drop_self_loops
from tailback.operators.lineage import materialize, materialize_with_metrics

# Pickle the module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(block_search)

# For a road network, this gives about a million edges per block and needs about 200 MB per task.
VERTICES_PER_BLOCK = 400_000
ORIGINS_PER_LANE = 128

# The halo only saves iterations and never affects results, so it is safe to cap its size.
HALO_HOPS = 4
HALO_EDGES_PER_HOP = 100_000
HALO_DEGREE = 16

_CELL_KEY = ["origin", "vertex"]
_LABEL_SCHEMA = pa.schema(
    {"origin": "int64", "vertex": "int64", "cost": "double", "routes": "double"}
)


def build_min_cost_edges(
    edges: DataFrame, cost: Column, count_routes: bool = False
) -> DataFrame:
    """Build time-independent `BlockGraph` edges, keeping the minimum cost per (`src`, `dst`)."""
    weighted_edges = edges.select("src", "dst", cost.cast("double").alias("cost"))
    parallel = F.lit(0.0)
    if count_routes:
        weighted_edges = weighted_edges.groupBy("src", "dst", "cost").count()
        parallel = F.min_by("count", "cost").cast("double")
    costs = F.array(F.min("cost"))
    return weighted_edges.groupBy("src", "dst").agg(
        costs.alias("costs"), parallel.alias("parallel")
    )


def init_multi_source_search(vertices: DataFrame) -> DataFrame:
    """Return the initial labels for one search that starts from every `vertex` at zero cost."""
    return vertices.select(F.lit(0).alias("origin"), "vertex", F.lit(0).alias("cost"))


def init_per_origin_searches(origins: DataFrame) -> DataFrame:
    """Return the initial labels for a separate search from each distinct `origin`."""
    distinct_origins = origins.select("origin").distinct()
    return distinct_origins.withColumns({"vertex": F.col("origin"), "cost": F.lit(0)})


@dataclass(frozen=True)
class BlockGraph:
    """A block-partitioned directed graph. Vertex IDs start at 0 and neighbours have nearby IDs.

    There is one edge per (`src`, `dst`). Its `costs` apply at evenly spaced times of day and are
    interpolated in between; a single value is a fixed cost. `parallel` is the edge multiplicity,
    or 0 if paths are not counted. Paths that cost more than `limit` are pruned.

    Each task processes one block of `width` vertices. Cross-block edges are traversed with a join,
    so even a high-degree vertex cannot overload a task. Each block also has a *halo* of edges
    replicated from up to `rim_hops` outside it, so a path that weaves along its boundary takes one
    iteration. Origins are split into `lanes` buckets, which search the same block in separate tasks.
    """

    edges: DataFrame
    width: int
    blocks: int
    lanes: int
    limit: float
    rim_hops: int

    @classmethod
    def of(
        cls,
        edges: DataFrame,
        size: int,
        origins: int = 1,
        limit: float = math.inf,
        block_vertices: int = VERTICES_PER_BLOCK,
    ) -> "BlockGraph":
        """Partition a graph of `size` vertices into blocks of at most `block_vertices`.

        The lane count scales with the number of `origins`. With a `limit`, searches stay near their
        origins, so each block sees only a fraction of them. The halo is disabled when counting
        paths, because a path traversed by two tasks would be double-counted.
        """
        blocks = max(MIN_BLOCKS, math.ceil(size / block_vertices))
        origins_per_block = origins if limit == math.inf else origins / blocks
        lanes = max(1, math.ceil(origins_per_block / ORIGINS_PER_LANE))
        edges, metrics = materialize_with_metrics(
            edges, counts_routes=F.bool_or(F.col("parallel") > 0)
        )
        halo_hops = 0 if metrics["counts_routes"] else HALO_HOPS
        return cls(
            edges, max(1, math.ceil(size / blocks)), blocks, lanes, limit, halo_hops
        )

    def uncounted(self) -> "BlockGraph":
        """Return a copy for cost-only searches, with path counting off and the halo enabled."""
        return replace(
            self,
            edges=self.edges.withColumn("parallel", F.lit(0.0)),
            rim_hops=HALO_HOPS,
        )

    def costs_from(self, initial_labels: DataFrame) -> DataFrame:
        """Return the minimum `cost` per `origin` and reachable `vertex`.

        `initial_labels` must have the same three columns.
        """
        return materialize(
            self.spread(self.entries(initial_labels), "all").drop("routes")
        )

    def costs_to(self, initial_labels: DataFrame, targets: DataFrame) -> DataFrame:
        """Add the minimum `cost` to each (`origin`, `vertex`) target, or null if unreachable."""
        target_keys = materialize(targets.select(*_CELL_KEY).distinct())
        # Self-loops count as cross-block edges, so a zero-cost one gives each target a label.
        self_loops = target_keys.select(
            F.col("vertex").alias("src"), F.col("vertex").alias("dst")
        )
        edges = drop_self_loops(self.edges).unionByName(
            build_min_cost_edges(self_loops, F.lit(0))
        )
        labels = replace(self, edges=materialize(edges)).entries(
            initial_labels, target_keys
        )
        return targets.join(labels.drop("routes"), _CELL_KEY, "left")

    def entries(
        self, initial_labels: DataFrame, targets: DataFrame | None = None
    ) -> DataFrame:
        """Compute the final labels of the start vertices and the block entry vertices.

        Each iteration shuffles and checkpoints only the labels of active blocks and their successors.
        Once all `targets` of an origin have labels, its search is bounded by their maximum cost.
        """
        labels = initial_labels.withColumn("routes", F.lit(1)).to(
            from_arrow_schema(_LABEL_SCHEMA)
        )
        # `unsent` counts the paths a label has yet to propagate, and is null if the label was not
        # updated. A block is active if any of its labels was updated.
        labels = labels.withColumn("unsent", F.col("routes"))
        is_updated = F.isnotnull("unsent")
        active_blocks = F.collect_set(F.when(is_updated, self.block_of("vertex")))
        affected_blocks = range(self.blocks)
        checkpoints = {}
        while True:
            labels, metrics = materialize_with_metrics(labels, active=active_blocks)
            checkpoints |= dict.fromkeys(affected_blocks, labels)
            if not metrics["active"]:
                return self._gathered(checkpoints, checkpoints).drop("unsent")
            frontier = labels.where(is_updated).select(
                *_CELL_KEY, "cost", F.col("unsent").alias("routes")
            )
            if targets is not None:
                frontier = _prune_by_target_cost(
                    targets, frontier, self._gathered(checkpoints, checkpoints)
                )
            candidates = self.cross(self.spread(frontier, "exits", metrics["active"]))
            affected_blocks = {
                block_id
                for block in metrics["active"]
                for block_id in (block, *self._reach[block])
            }
            labels = _relax_labels(
                self._gathered(checkpoints, affected_blocks), candidates
            )

    def _gathered(
        self, checkpoints: dict[int, DataFrame], blocks: Iterable[int]
    ) -> DataFrame:
        """Union the labels of `blocks`, reading each block from its latest checkpoint."""
        blocks_by_checkpoint = defaultdict(list)
        for block in blocks:
            blocks_by_checkpoint[checkpoints[block]].append(block)
        parts = (
            df.where(self.block_of("vertex").isin(ids))
            for df, ids in blocks_by_checkpoint.items()
        )
        return reduce(DataFrame.union, parts)

    def block_of(self, vertex_col: str) -> Column:
        """Return the block ID of the vertex in `vertex_col`."""
        return F.expr(f"{vertex_col} div {self.width}")

    def spread(
        self,
        labels: DataFrame,
        report: block_search.ReportMode,
        active_blocks: Sequence[int] = (),
    ) -> DataFrame:
        """Propagate labels within their blocks; see `block_search.spread_labels`."""
        block_func = partial(
            block_search.spread_labels, report=report, limit=self.limit
        )
        return self.per_block(labels, block_func, _LABEL_SCHEMA, active_blocks)

    def cross(self, exit_labels: DataFrame) -> DataFrame:
        """Propagate labels along cross-block edges, keeping each edge's `src` and `parallel`."""
        joined = exit_labels.withColumnRenamed("vertex", "src").join(
            self._crossing, "src"
        )
        return joined.select(
            "origin",
            F.col("dst").alias("vertex"),
            _arrival_time(F.col("costs"), F.col("cost")).alias("cost"),
            (F.col("routes") * F.col("parallel")).alias("routes"),
            "src",
            "parallel",
        ).where(F.col("cost") <= self.limit)

    def per_block(
        self,
        labels: DataFrame,
        block_func: Callable[[block_search.Block, pa.Table], Iterator[pa.Table]],
        schema: pa.Schema,
        active_blocks: Sequence[int] = (),
    ) -> DataFrame:
        """Call `block_func(block, labels)` for every block and lane that has labels.

        Pass those blocks as `active_blocks` to avoid shuffling the edges of the others.
        """
        width, lanes = self.width, self.lanes

        def process_block(key: tuple, labels: pa.Table, edges: pa.Table) -> pa.Table:
            block = block_search.Block(edges, key[0].as_py() // lanes, width)
            return pa.concat_tables([schema.empty_table(), *block_func(block, labels)])

        def group_by_task(df: DataFrame, block: Column, lane: Column) -> GroupedData:
            task_id = (block * lanes + F.col("lane")).cast("int")
            with_task_id = df.withColumn("lane", lane).withColumn("task", task_id)
            return with_task_id.repartitionById(self.blocks * lanes, "task").groupBy(
                "task"
            )

        block = F.col("block")
        all_lanes = F.explode(F.sequence(F.lit(0), F.lit(lanes - 1)))
        edges = (
            self._held.where(block.isin(active_blocks)) if active_blocks else self._held
        )
        grouped_labels = group_by_task(
            labels, self.block_of("vertex"), F.col("origin") % lanes
        )
        cogrouped = grouped_labels.cogroup(group_by_task(edges, block, all_lanes))
        return cogrouped.applyInArrow(process_block, from_arrow_schema(schema))

    @cached_property
    def _crossing(self) -> DataFrame:
        return self.edges.where(self._crosses)

    @property
    def _crosses(self) -> Column:
        return (self.block_of("src") != self.block_of("dst")) | (
            F.col("src") == F.col("dst")
        )

    @cached_property
    def _rim(self) -> DataFrame:
        """The halo edges replicated to each `block`, excluding edges from high-degree vertices."""
        src_block = self.block_of("src")
        halo = self.edges.withColumn("block", src_block).limit(0)
        if not self.rim_hops:
            return halo
        hubs = self.edges.groupBy("src").count().where(F.col("count") > HALO_DEGREE)
        non_hub_edges = materialize(
            drop_self_loops(self.edges).join(hubs, "src", "left_anti")
        )
        layer = non_hub_edges.where(self._crosses).withColumn("block", src_block)
        rank = F.row_number().over(Window.partitionBy("block").orderBy("src", "dst"))
        for _ in range(self.rim_hops):
            layer = layer.withColumn("rank", rank).where(
                F.col("rank") <= HALO_EDGES_PER_HOP
            )
            halo = halo.unionByName(layer.drop("rank"))
            frontier = layer.where(self.block_of("dst") != F.col("block")).select(
                "block", "dst"
            )
            layer = non_hub_edges.join(frontier.distinct().toDF("block", "src"), "src")
        return materialize(halo.distinct())

    @cached_property
    def _exits(self) -> DataFrame:
        """The exit vertices (`src`) of each `block`, with their destination blocks (`ahead`)."""
        own_exits = self._crossing.select(self.block_of("src").alias("block"), "src")
        candidates = own_exits.union(self._rim.select("block", "src")).distinct()
        dst_blocks = F.collect_set(self.block_of("dst")).alias("ahead")
        return materialize(
            candidates.join(self._crossing.groupBy("src").agg(dst_blocks), "src")
        )

    @cached_property
    def _reach(self) -> dict[int, list[int]]:
        """A mapping from each block to the blocks it can send labels to in one iteration."""
        pairs = self._exits.select("block", F.explode("ahead").alias("ahead"))
        return defaultdict(
            list, pairs.groupBy("block").agg(F.collect_set("ahead")).collect()
        )

    @cached_property
    def _held(self) -> DataFrame:
        """The internal and halo edges of each `block`, plus a null-`dst` row per exit vertex."""
        internal_edges = self.edges.where(~self._crosses).withColumn(
            "block", self.block_of("src")
        )
        exits = self._exits.drop("ahead")
        return internal_edges.unionByName(self._rim).unionByName(
            exits, allowMissingColumns=True
        )


def _arrival_time(costs: Column, departure: Column) -> Column:
    """Return an edge's arrival time for a given `departure`; mirrors `block_search.Block.arrival`."""
    num_knots = F.size(costs)
    knot = departure * num_knots / block_search.SECONDS_PER_DAY
    before, after = (
        costs[((F.floor(knot) + step) % num_knots).cast("int")] for step in (0, 1)
    )
    return departure + before + (after - before) * (knot % 1)


def _prune_by_target_cost(
    targets: DataFrame, frontier: DataFrame, labels: DataFrame
) -> DataFrame:
    """Keep the `frontier` labels that cost less than their origin's current maximum target cost."""
    max_target_cost = F.max(F.coalesce("cost", F.lit(math.inf))).alias("horizon")
    cost_bounds = (
        targets.join(labels, _CELL_KEY, "left").groupBy("origin").agg(max_target_cost)
    )
    return (
        frontier.join(cost_bounds, "origin")
        .where(F.col("cost") < F.col("horizon"))
        .drop("horizon")
    )


def _relax_labels(labels: DataFrame, candidates: DataFrame) -> DataFrame:
    """Keep the cheapest label per origin and vertex; set `unsent` if it is new or gained paths."""
    is_candidate = F.col("offered")
    existing = labels.select(*_LABEL_SCHEMA.names, F.lit(False).alias("offered"))
    combined = existing.union(candidates.select(*_LABEL_SCHEMA.names, F.lit(True)))
    added_routes = F.sum(F.when(is_candidate, F.col("routes")).otherwise(0.0))
    per_cost = combined.groupBy(*_CELL_KEY, "cost").agg(
        F.sum("routes").alias("routes"),
        F.when(F.every(is_candidate) | (added_routes > 0), added_routes).alias(
            "unsent"
        ),
    )
    min_cost_aggs = [
        F.min_by(name, "cost").alias(name) for name in ("cost", "routes", "unsent")
    ]
    return per_cost.groupBy(*_CELL_KEY).agg(*min_cost_aggs)
