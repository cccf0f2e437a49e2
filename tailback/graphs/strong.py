"""Strongly connected components (SCCs)."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailback.graphs.block_components import strongly_connected
from tailback.graphs.components import (
    EDGES_PER_BLOCK,
    MIN_BLOCKS,
    find_block_roots,
    connected_components,
    contract_edges,
    relabel_vertices,
    drop_self_loops,
)
from tailback.graphs.search import (
    BlockGraph,
    build_min_cost_edges,
    init_multi_source_search,
)
from tailback.operators.lineage import materialize, materialize_with_count


def _find_local_sccs(edges: DataFrame, num_blocks: int) -> DataFrame:
    """Return a vertex-to-root mapping for vertices that are strongly connected within a block."""
    roots = find_block_roots(edges, num_blocks, strongly_connected)
    return materialize(connected_components(drop_self_loops(roots.toDF("src", "dst"))))


def _trim_edges(edges: DataFrame) -> DataFrame:
    """Drop edges that start at a source vertex or end at a sink, as they cannot be on a cycle."""
    has_incoming = edges.select(F.col("dst").alias("src")).distinct()
    has_outgoing = edges.select(F.col("src").alias("dst")).distinct()
    return (
        edges.join(has_incoming, "src").join(has_outgoing, "dst").select("src", "dst")
    )


def _split_by_reachability(edges: DataFrame, size: int) -> tuple[DataFrame, DataFrame]:
    """Return the vertex-to-root mapping of resolved SCCs, and edges that may be in other SCCs.

    Each vertex gets a pseudorandom label, and the minimum label is propagated forwards and
    backwards. A vertex whose upstream and downstream minimums match is in the same SCC as the
    vertex that label came from. An edge whose endpoints have different minimums is not on a cycle.
    """
    # `label % size` recovers the vertex id, and labels are exactly representable as doubles.
    label = F.pmod(F.xxhash64("vertex"), F.lit(2**52 // size)) * size + F.col("vertex")
    vertices = edges.select(F.explode(F.array("src", "dst")).alias("vertex")).distinct()
    # Search both directions at once by encoding vertex v as 2v forwards and 2v + 1 backwards.
    ids = F.explode(F.array(2 * F.col("vertex"), 2 * F.col("vertex") + 1))
    seeds = (
        init_multi_source_search(vertices)
        .withColumn("cost", label)
        .withColumn("vertex", ids)
    )
    src, dst = 2 * F.col("src"), 2 * F.col("dst")
    search_edges = (
        edges.select(src, dst).union(edges.select(dst + 1, src + 1)).toDF("src", "dst")
    )
    costs = BlockGraph.of(
        build_min_cost_edges(search_edges, F.lit(0)), 2 * size
    ).costs_from(seeds)

    def min_label(direction: int) -> Column:
        return F.min(F.when(F.col("vertex") % 2 == direction, F.col("cost"))).cast(
            "long"
        )

    by_vertex = costs.groupBy(F.expr("vertex div 2").alias("original"))
    labels = materialize(
        by_vertex.agg(min_label(0), min_label(1)).toDF("vertex", "up", "down")
    )
    is_resolved = F.col("up") == F.col("down")
    unresolved = labels.filter(~is_resolved)
    remaining = edges.join(unresolved.withColumnRenamed("vertex", "src"), "src").join(
        unresolved.withColumnRenamed("vertex", "dst"), ["dst", "up", "down"]
    )
    merges = labels.filter(is_resolved).select(
        "vertex", (F.col("up") % size).alias("root")
    )
    return merges, remaining.select("src", "dst")


def strong_components(
    edges: DataFrame, size: int, block_edges: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Map each `vertex` from 0 to `size - 1` to its `component`, identified by a member vertex.

    Each pass first contracts the cycles within blocks, which greatly shrinks a road network. The
    remainder, such as long one-way loops, is split by reachability. Passes repeat until no edge
    that could be on a cycle remains.
    """
    edges, count = materialize_with_count(
        drop_self_loops(edges).select("src", "dst").distinct()
    )
    components = (
        edges.sparkSession.range(size).select("id", "id").toDF("vertex", "component")
    )
    use_reachability = False
    while count:
        if use_reachability:
            merges, edges = _split_by_reachability(edges, size)
        else:
            merges = _find_local_sccs(
                edges, max(MIN_BLOCKS, math.ceil(count / block_edges))
            )
            edges = contract_edges(edges, merges).distinct()
        components = materialize(relabel_vertices(components, "component", merges))
        edges, count = materialize_with_count(_trim_edges(materialize(edges)))
        use_reachability = not use_reachability
    return components
