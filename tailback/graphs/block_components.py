"""Components within one block of edges. This runs inside a task."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa

RootFinder = Callable[[np.ndarray, np.ndarray, int], np.ndarray]
"""From the edges' two ends and the number of vertices to one root for every vertex."""


def lowest_connected(src: np.ndarray, dst: np.ndarray, size: int) -> np.ndarray:
    """The lowest vertex in the connected component of every vertex."""
    root = np.arange(size)
    while (apart := root[src] != root[dst]).any():
        src, dst = root[src[apart]], root[dst[apart]]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root[root] != root).any():
            root = root[root]
    return root


def _build_adjacency_list(
    tails: np.ndarray, heads: np.ndarray, size: int
) -> list[list[int]]:
    neighbours = [[] for _ in range(size)]
    for tail, head in zip(tails.tolist(), heads.tolist()):
        neighbours[tail].append(head)
    return neighbours


def _dfs_postorder(successors: list[list[int]]) -> list[int]:
    """The vertices in the order in which a depth-first search is done with them."""
    seen, finished = set(), []
    pending = [(vertex, False) for vertex in range(len(successors))]
    while pending:
        vertex, is_done = pending.pop()
        if is_done:
            finished.append(vertex)
        elif vertex not in seen:
            seen.add(vertex)
            pending.append((vertex, True))
            pending.extend((head, False) for head in successors[vertex])
    return finished


def strongly_connected(src: np.ndarray, dst: np.ndarray, size: int) -> np.ndarray:
    """The lowest vertex in the strong component of every vertex, by Kosaraju's two searches."""
    predecessors = _build_adjacency_list(dst, src, size)
    root = [None] * size
    for start in reversed(_dfs_postorder(_build_adjacency_list(src, dst, size))):
        pending = [start]
        while pending:
            vertex = pending.pop()
            if root[vertex] is None:
                root[vertex] = start
                pending.extend(predecessors[vertex])
    # Which member was found first depends on the order of the edges, and a retry may change that.
    _, lowest, component = np.unique(root, return_index=True, return_inverse=True)
    return lowest[component]


def _dense_rank(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Where each distinct value first occurs, in sort order, and every value's rank among them."""
    ranks = np.zeros(len(values), dtype=np.int64)
    for field in values.flatten() if pa.types.is_struct(values.type) else [values]:
        distinct, field_ranks = np.unique(field.to_numpy(), return_inverse=True)
        combined = ranks * len(distinct) + field_ranks
        _, firsts, ranks = np.unique(combined, return_index=True, return_inverse=True)
    return firsts, ranks


def label_block(
    batches: Iterable[pa.RecordBatch], find_roots: RootFinder
) -> Iterator[pa.RecordBatch]:
    """Every `vertex` of a block's edges, with its `root` according to `find_roots`."""
    batches = [batch for batch in batches if batch.num_rows]
    if batches:
        ends = pa.concat_arrays(
            [batch[end] for end in ("src", "dst") for batch in batches]
        )
        firsts, ranks = _dense_rank(ends)
        vertices = ends.take(firsts)
        roots = find_roots(*np.split(ranks, 2), len(vertices))
        yield pa.record_batch({"vertex": vertices, "root": vertices.take(roots)})
