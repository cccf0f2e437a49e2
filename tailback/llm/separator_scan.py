"""Count tokens per document in flat, unindexed token files.

Each file contains only fixed-width token ids, with a separator id after each document. Files are
split into blocks, each scanned with one vectorised comparison, so even a single large file is
processed in parallel across the cluster. A prefix scan over one summary row per block then gives
each block the number of documents that ended before it and the start offset of its first document.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailback.llm.columns import indices
from tailback.operators.lineage import materialize, materialize_with_count
from tailback.operators.ordered import Ordered, previous, running_sum

BLOCK_TOKENS = 1 << 22
BLOCKS_PER_TASK = 16


def list_token_files(spark: SparkSession, pattern: str) -> DataFrame:
    """List the `path` and `n_bytes` of files in a directory or glob without reading them."""
    files = spark.read.format("binaryFile").load(pattern)
    return files.select("_metadata.file_path", "length").toDF("path", "n_bytes")


def _split_into_blocks(
    files: DataFrame, bytes_per_token: int, block_tokens: int
) -> DataFrame:
    file_sizes = files.filter(F.col("path").isNotNull()).groupBy("path")
    file_sizes = file_sizes.agg(
        F.expr(f"max(n_bytes) div {bytes_per_token}").alias("file_tokens")
    )
    block_ids = indices(F.ceil(F.col("file_tokens") / block_tokens))
    blocks, n_blocks = materialize_with_count(
        file_sizes.withColumn("block", F.explode(block_ids))
    )
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    return blocks.repartition(
        max(parallelism, n_blocks // BLOCKS_PER_TASK), "path", "block"
    )


def _find_document_ends(
    blocks: DataFrame, separator: int, dtype: np.dtype, block_tokens: int
) -> DataFrame:
    """Return the blocks in which documents end, with `ends` as token offsets into the file."""

    def find_ends_in_block(path: str, file_tokens: int, block: int) -> np.ndarray:
        start = block * block_tokens
        stop = min((block + 1) * block_tokens, file_tokens)
        fs, fs_path = FileSystem.from_uri(path)
        with fs.open_input_file(fs_path) as file:
            data = file.read_at((stop - start) * dtype.itemsize, start * dtype.itemsize)
        token_ids = np.frombuffer(data, dtype, count=stop - start)
        ends = np.flatnonzero(token_ids == separator) + start
        is_unterminated = stop == file_tokens and token_ids[-1] != separator
        return np.append(ends, stop) if is_unterminated else ends

    def scan_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                if len(ends := find_ends_in_block(**block)):
                    yield pa.RecordBatch.from_pylist([block | {"ends": ends}])

    return blocks.mapInArrow(
        scan_partition, "path string, file_tokens long, block long, ends array<long>"
    )


def find_document_spans(
    files: DataFrame,
    separator: int,
    dtype: str = "<u2",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return one row per document in the token files that `files` lists by `path` and `n_bytes`.

    Each row has the file `path`, a zero-based `document` index within the file, `start`, and
    `n_tokens` excluding the separator. Consecutive separators delimit an empty document. Tokens
    after a file's last separator form a document with `terminated` set to false; trailing bytes too
    short for a token id are ignored. Duplicate paths are read once, rows with a null path or size
    are skipped, and other columns are ignored. `dtype` is the NumPy dtype of the token ids. Paths
    must be URIs that PyArrow can open.
    """
    token_dtype = np.dtype(dtype)
    blocks = _split_into_blocks(files, token_dtype.itemsize, block_tokens)
    ends_by_block = materialize(
        _find_document_ends(blocks, separator, token_dtype, block_tokens)
    )
    ends = F.col("ends")
    prefix_scan = Ordered.by_serial(ends_by_block, ["path"], "block", bits=8).scan(
        ended=running_sum(F.size(ends)), end_before=previous(F.element_at(ends, -1))
    )
    spans = prefix_scan.rows.select("*", F.posexplode(ends).alias("at", "end"))
    start = F.coalesce(F.get(ends, F.col("at") - 1), "end_before", F.lit(-1)) + 1
    return spans.select(
        "path",
        (F.col("ended") - F.size(ends) + F.col("at")).alias("document"),
        start.alias("start"),
        (F.col("end") - start).alias("n_tokens"),
        (F.col("end") < F.col("file_tokens")).alias("terminated"),
    )
