"""Bridge detection: find the edges of an undirected graph that are not part of any cycle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailback.graphs.components import (
    connected_components,
    canonical_edge,
    reverse_edges,
)
from tailback.graphs.search import (
    BlockGraph,
    build_min_cost_edges,
    init_multi_source_search,
)
from tailback.operators.groups import with_group_totals
from tailback.operators.lineage import materialize, materialize_with_metrics


def _build_spanning_forest(
    edges: DataFrame, roots: DataFrame, num_vertices: int
) -> DataFrame:
    """Build a BFS spanning forest that maps each non-root `vertex` to its parent (`above`)."""
    symmetric_edges = edges.union(reverse_edges(edges))
    graph = BlockGraph.of(build_min_cost_edges(symmetric_edges, F.lit(1)), num_vertices)
    depths = graph.costs_from(init_multi_source_search(roots)).select("vertex", "cost")
    return materialize(
        symmetric_edges.join(depths.toDF("src", "src_depth"), "src")
        .join(depths.toDF("dst", "dst_depth"), "dst")
        .filter(F.col("src_depth") < F.col("dst_depth"))
        .groupBy(F.col("dst").alias("vertex"))
        .agg(F.min("src").alias("above"))
    )


def _aggregate_subtrees(forest: DataFrame) -> DataFrame:
    """Compute the sum of `size` and the XOR of `mark` over the subtree of each `vertex`.

    Uses pointer jumping: `above` starts as the parent and doubles its distance each iteration, so
    the number of iterations is logarithmic in the tree depth.
    """
    while True:
        totals = forest.groupBy("vertex").agg(
            F.sum("size").alias("size"),
            F.bit_xor("mark").alias("mark"),
            F.max("above").alias("above"),
        )
        totals, metrics = materialize_with_metrics(totals, climbing=F.count("above"))
        if not metrics["climbing"]:
            return totals.drop("above")
        with_ancestor = totals.dropna(subset=["above"])
        pointers = with_ancestor.select("vertex", "above")
        next_pointers = pointers.toDF("vertex", "via").join(
            pointers.toDF("via", "above"), "via"
        )
        forest = (
            totals.drop("above")
            .union(with_ancestor.select("above", "size", "mark"))
            .unionByName(next_pointers.drop("via"), allowMissingColumns=True)
        )


def find_bridges(edges: DataFrame, num_vertices: int) -> DataFrame:
    """Return each bridge with the number of vertices on its `smaller_side`.

    `edges` must be distinct and have `src < dst`.

    Each non-tree edge marks both endpoints with its 64-bit hash. A subtree's marks XOR to zero if
    no such edge leaves it, which makes the edge to its parent a bridge (Pritchard and Thurimella,
    2011). The probability of a false positive is 2**-64 per edge.
    """
    edges = edges.select("src", "dst")
    components = materialize(connected_components(edges))
    parents = _build_spanning_forest(
        edges, components.filter(F.col("vertex") == F.col("component")), num_vertices
    )
    tree_edges = parents.select("vertex", *canonical_edge("vertex", "above"))
    endpoint_hashes = edges.join(tree_edges, ["src", "dst"], "left_anti").select(
        F.explode(F.array("src", "dst")), F.lit(0), F.xxhash64("src", "dst")
    )
    vertices = components.select(
        "vertex", F.lit(1).alias("size"), F.lit(0).alias("mark")
    )
    subtrees = _aggregate_subtrees(
        vertices.union(endpoint_hashes).unionByName(parents, allowMissingColumns=True)
    )
    component_sizes = with_group_totals(
        components, ["component"], ["vertex"], whole=(F.sum, F.lit(1))
    )
    return (
        tree_edges.join(subtrees.filter(F.col("mark") == 0), "vertex")
        .join(component_sizes, "vertex")
        .select(
            "src",
            "dst",
            F.least("size", F.col("whole") - F.col("size")).alias("smaller_side"),
        )
    )
