"""Connected components by contracting blocks of edges."""

import math
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailback.graphs import block_components
from tailback.graphs.block_components import RootFinder, label_block, lowest_connected
from tailback.operators.lineage import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

# Pickle the module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(block_components)

EDGES_PER_BLOCK = 500_000
MIN_BLOCKS = 4


def canonical_edge(src_col: str = "src", dst_col: str = "dst") -> list[Column]:
    """Return the `src` and `dst` columns of an undirected edge, ordered so that `src <= dst`."""
    return [
        F.least(src_col, dst_col).alias("src"),
        F.greatest(src_col, dst_col).alias("dst"),
    ]


def reverse_edges(edges: DataFrame) -> DataFrame:
    """Swap `src` and `dst` on every edge."""
    return edges.withColumns({"src": F.col("dst"), "dst": F.col("src")})


def drop_self_loops(edges: DataFrame) -> DataFrame:
    """Keep only the edges whose `src` and `dst` differ."""
    return edges.filter(F.col("src") != F.col("dst"))


def relabel_vertices(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Apply an (old ID, new ID) `mapping` to `column`, leaving unmapped vertices unchanged."""
    joined = df.join(mapping.toDF(column, "_merged"), column, "left")
    return joined.withColumn(column, F.coalesce("_merged", column)).select(*df.columns)


def contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Relabel both endpoints using `mapping` and drop self-loops."""
    return drop_self_loops(
        relabel_vertices(relabel_vertices(edges, "src", mapping), "dst", mapping)
    )


def find_block_roots(
    edges: DataFrame, num_blocks: int, find_roots: RootFinder
) -> DataFrame:
    """Range-partition the edges into blocks and find the `root` of every `vertex` in each block.

    The edges of a high-degree vertex can span several blocks, but an edge is always in the same
    block as its reverse.
    """
    vertex_type = edges.schema["src"].dataType.simpleString()
    higher = F.greatest("src", "dst")
    lower = F.least("src", "dst")
    return edges.repartitionByRange(num_blocks, higher, lower).mapInArrow(
        partial(label_block, find_roots=find_roots),
        f"vertex {vertex_type}, root {vertex_type}",
    )


def _find_components(edges: DataFrame, num_blocks: int, block_edges: int) -> DataFrame:
    """Contract blocks recursively. Edges point from higher to lower IDs, so each level shrinks."""
    roots = find_block_roots(edges, num_blocks, lowest_connected)
    if num_blocks == 1:
        return materialize(roots).toDF("vertex", "component")
    # A vertex has at most one root per block, and all of its roots belong to the same component.
    vertices, metrics = materialize_with_metrics(
        roots.groupBy("vertex").agg(F.collect_set("root").alias("roots")),
        ties=F.sum(F.size("roots") - 1),
    )
    min_root = F.array_min("roots")
    components = vertices.select("vertex", min_root.alias("component"))
    if not metrics["ties"]:
        return components
    root_edges = vertices.select(
        F.explode(F.array_remove("roots", min_root)), min_root
    ).toDF("src", "dst")
    root_mapping = _find_components(
        root_edges.distinct(), math.ceil(metrics["ties"] / block_edges), block_edges
    )
    return relabel_vertices(components, "component", root_mapping)


def connected_components(
    edges: DataFrame, block_edges: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Label each `vertex` with the minimum vertex ID in its `component`, ignoring edge direction.

    Vertex IDs are numbers or flat structs of numbers. Each level contracts its blocks and recurses
    only on their boundaries, so few levels are needed if nearby vertices are close in sort order.
    """
    descending_edges = reverse_edges(edges.select(*canonical_edge()))
    descending_edges, num_edges = materialize_with_count(descending_edges.distinct())
    return _find_components(
        descending_edges,
        max(MIN_BLOCKS, math.ceil(num_edges / block_edges)),
        block_edges,
    )
