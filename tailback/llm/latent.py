"""Latent semantic analysis using a distributed randomised SVD of TF-IDF passage vectors.

The passage matrix A stays distributed across the executors. Subspace iteration (Halko, Martinsson
and Tropp, 2011) starts from a random basis Q and replaces it with an orthonormal basis of A'AQ.
Each partition computes a partial product, and a shuffle sums the partial products by term block.
The singular vectors are recovered from the final product with the same paper's Nyström method.
Only fixed-size (terms x rank) matrices are ever collected or broadcast.
"""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailback.llm.passages import (
    PADDING_TERM,
    VOCAB_SIZE,
    WIDTH,
    add_transposed_matmul,
    copy_aligned,
    empty_aligned_matrix,
    first_occurrence_mask,
    iter_normalised_chunks,
    extract_passages,
    tf_idf,
    sparse_matmul,
)

OVERSAMPLING = 16
POWER_ITERATIONS = 1
# Each task shuffles a full (terms x rank) matrix; it takes this many passages to amortise that.
PASSAGES_PER_TASK = 1_000_000
# Passages are streamed, so this limits only the work lost when a task fails, not its memory use.
MAX_PASSAGES_PER_TASK = 4_000_000

_PASSAGES_PER_BATCH = 1 << 15
_ROWS_IN_CACHE = 512
_SIGNS_PER_TERM = 3
_TERMS_PER_BLOCK = 256
_NOISE_THRESHOLD = 1e-10
_ROUNDING_TOLERANCE = 1e-6

# Takes terms, weights and an output buffer for the product.
_Projection = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def build_passage_rows(texts: DataFrame) -> DataFrame:
    """Split each `text` into passages. Each row holds the packed `terms` of a batch of passages."""

    def split_passages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, normalised in iter_normalised_chunks(batch):
                terms = extract_passages(normalised).terms.astype(np.uint16)
                for start in range(0, len(terms), _PASSAGES_PER_BATCH):
                    batch_terms = terms[start : start + _PASSAGES_PER_BATCH]
                    yield pa.record_batch({"terms": [batch_terms.tobytes()]})

    return texts.select("text").mapInArrow(split_passages, "terms binary")


def _unpack_terms(packed: pa.BinaryScalar) -> np.ndarray:
    return np.frombuffer(packed.as_buffer(), np.uint16).reshape(-1, WIDTH)


def compute_idf(texts: DataFrame) -> tuple[np.ndarray, int]:
    """Return each term's IDF across all passages in `text`, and the total passage count."""
    return inverse_frequencies_in(build_passage_rows(texts))


def inverse_frequencies_in(rows: DataFrame) -> tuple[np.ndarray, int]:
    """Return the same result as `compute_idf`, given the output of `build_passage_rows`."""

    def count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(VOCAB_SIZE, dtype=np.int64)
        num_passages = 0
        for terms in (
            _unpack_terms(packed) for batch in batches for packed in batch["terms"]
        ):
            counts += np.bincount(
                terms[first_occurrence_mask(terms)], minlength=VOCAB_SIZE
            )
            num_passages += len(terms)
        # The padding term has no frequency, so reuse its slot for the total passage count.
        counts[PADDING_TERM] = num_passages
        seen_terms = np.flatnonzero(counts)
        yield pa.record_batch({"term": seen_terms, "passages": counts[seen_terms]})

    partial_counts = rows.mapInArrow(count_terms, "term long, passages long")
    totals = (
        partial_counts.groupBy("term")
        .agg(F.sum("passages").alias("passages"))
        .toArrow()
    )
    counts = np.zeros(VOCAB_SIZE)
    counts[totals["term"].to_numpy()] = totals["passages"].to_numpy()
    idf = np.log1p((1 + counts[PADDING_TERM]) / (1 + counts)).astype(np.float32)
    idf[PADDING_TERM] = 0
    return idf, int(counts[PADDING_TERM])


def passage_count() -> Column:
    """Return an aggregate expression that counts passages in the output of `build_passage_rows`."""
    total_bytes = F.zeroifnull(F.sum(F.octet_length("terms")))
    return (total_bytes / (WIDTH * np.uint16().nbytes)).cast("long")


def coalesce_passages(rows: DataFrame, count: int) -> DataFrame:
    """Coalesce materialised passage rows holding `count` passages before aggregating by term.

    Each task shuffles a value for every term regardless of its input size. The partition count
    therefore scales with the passage count, and exceeds the number of cores only when tasks would
    otherwise exceed `MAX_PASSAGES_PER_TASK`.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    waves = math.ceil(count / (cores * MAX_PASSAGES_PER_TASK))
    return rows.coalesce(
        max(1, min(waves * cores, math.ceil(count / PASSAGES_PER_TASK)))
    )


def _iter_sparse_rows(
    batches: Iterable[pa.RecordBatch], idf: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of A as (terms, weights), scaled so each row counts `weight` times in A'A."""
    terms, weights = [], []
    for batch in batches:
        for packed, weight in zip(batch["terms"], batch["weight"].to_pylist()):
            terms.append(_unpack_terms(packed))
            weights.append(tf_idf(terms[-1], idf) * math.sqrt(weight))
            if sum(map(len, terms)) >= _PASSAGES_PER_BATCH:
                yield np.concatenate(terms), np.concatenate(weights)
                terms, weights = [], []
    if terms:
        yield np.concatenate(terms), np.concatenate(weights)


def _unpack_column(column: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def _gram_times(
    rows: DataFrame,
    idf: np.ndarray,
    make_projection: Callable[[], _Projection],
    width: int,
) -> np.ndarray:
    """Compute A'AQ for a Q with `width` columns.

    Each task calls `make_projection` to get a function that multiplies its rows by Q.
    """

    def multiply_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial = np.zeros((VOCAB_SIZE, width), dtype=np.float32)
        project = make_projection()
        # Chunks are built from whole passage batches, so one can be nearly twice the batch size.
        buffer = empty_aligned_matrix(2 * _PASSAGES_PER_BATCH, width)
        for terms, weights in _iter_sparse_rows(batches, idf):
            add_transposed_matmul(
                partial, terms, weights, project(terms, weights, buffer[: len(terms)])
            )
        for start in range(0, VOCAB_SIZE, _TERMS_PER_BLOCK):
            if (block := partial[start : start + _TERMS_PER_BLOCK]).any():
                yield pa.record_batch({"first": [start], "block": [block.tobytes()]})

    def sum_blocks(blocks: pa.Table) -> pa.Table:
        block = (
            _unpack_column(blocks["block"], np.float32)
            .reshape(len(blocks), -1)
            .sum(0, np.float64)
        )
        return pa.table(
            {"first": blocks["first"][:1], "block": [bytes(block.astype(np.float32))]}
        )

    schema = "first long, block binary"
    sums = (
        rows.mapInArrow(multiply_partition, schema)
        .groupBy("first")
        .applyInArrow(sum_blocks, schema)
    )
    product = np.zeros((VOCAB_SIZE, width), dtype=np.float32)
    for start, block in zip(*sums.toArrow().columns):
        values = np.frombuffer(block.as_buffer(), np.float32).reshape(-1, width)
        product[start.as_py() :][: len(values)] = values
    return product


def _random_projection(width: int, seed: int) -> _Projection:
    """Return a projection by a sparse random sign matrix (Martinsson and Tropp, 2020)."""
    rng = np.random.default_rng(seed)
    column_groups = np.array_split(np.arange(width), _SIGNS_PER_TERM)
    # Each sign accumulates in its own half of the buffer, so one lookup gives column and sign.
    half = _ROWS_IN_CACHE * width
    lookups = [
        rng.choice(group, VOCAB_SIZE) + rng.choice([half, 0], VOCAB_SIZE)
        for group in column_groups
    ]
    row_offsets = np.repeat(np.arange(0, half, width), WIDTH)

    def project(terms: np.ndarray, weights: np.ndarray, out: np.ndarray) -> np.ndarray:
        for start in range(0, len(terms), _ROWS_IN_CACHE):
            rows = slice(start, start + _ROWS_IN_CACHE)
            term_ids = terms[rows].astype(np.intp).ravel()
            values = weights[rows].ravel()
            sums = np.zeros((2, _ROWS_IN_CACHE, width), dtype=np.float32)
            for lookup in lookups:
                np.add.at(
                    sums.ravel(),
                    row_offsets[: len(term_ids)] + lookup.take(term_ids),
                    values,
                )
            np.subtract(*sums[:, : len(terms) - start], out=out[rows])
        return out

    return project


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute `left.T @ right` in double precision, in blocks to avoid copying the tall inputs."""
    products = np.zeros((left.shape[1], right.shape[1]))
    for start in range(0, len(left), _TERMS_PER_BLOCK):
        block = slice(start, start + _TERMS_PER_BLOCK)
        products += left[block].T.astype(np.float64) @ right[block].astype(np.float64)
    return products


def _inverse_sqrt(gram: np.ndarray, rtol: float) -> np.ndarray:
    """Return the eigenvectors divided by the square roots of their eigenvalues, largest last.

    Columns whose eigenvalue is at most `rtol` times the largest are treated as noise and zeroed.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    scales = np.sqrt(
        np.where(eigenvalues > eigenvalues[-1] * rtol, eigenvalues, np.inf)
    )
    return (eigenvectors / scales).astype(np.float32)


def _orthonormalise(columns: np.ndarray) -> np.ndarray:
    """Return the left singular vectors by ascending singular value, zero-padded if rank-deficient.

    Unlike a QR decomposition, using the small Gram matrix avoids copying the tall input matrix.
    """
    return columns @ _inverse_sqrt(_inner_products(columns, columns), _NOISE_THRESHOLD)


def _run_power_iteration(
    rows: DataFrame, idf: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Compute A'AQ, where Q is the dense matrix `basis`."""
    broadcast_basis = rows.sparkSession.sparkContext.broadcast(basis)

    def make_projection() -> _Projection:
        local_basis = copy_aligned(broadcast_basis.value)
        return lambda terms, weights, out: sparse_matmul(
            terms, weights, local_basis, out
        )

    product = _gram_times(rows, idf, make_projection, basis.shape[1])
    broadcast_basis.destroy()
    return product


def right_singular_vectors(
    rows: DataFrame, count: int, idf: np.ndarray, rank: int, seed: int = 0
) -> np.ndarray:
    """Return the top `rank` right singular vectors of the passage matrix, as columns.

    `rows` comes from `build_passage_rows`, holds `count` passages in total and must also have a
    `weight` column. It is scanned several times, so it should be materialised.
    """
    rows = coalesce_passages(rows, count)
    width = rank + OVERSAMPLING
    product = _gram_times(rows, idf, lambda: _random_projection(width, seed), width)
    for _ in range(POWER_ITERATIONS):
        basis = _orthonormalise(product)
        product = _run_power_iteration(rows, idf, basis)
    vectors = _orthonormalise(
        product @ _inverse_sqrt(_inner_products(basis, product), _ROUNDING_TOLERANCE)
    )
    return vectors[:, ::-1][:, :rank].copy()
