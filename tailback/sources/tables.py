"""Batch and streaming I/O for Parquet tables with explicit schemas."""

import math
import re
from collections.abc import Iterable, Sequence
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tailback.sources.files import StoredPath

# Compressed rows expand roughly 30x in memory while a task aggregates and sorts them.
FILE_BYTES_PER_TASK = 8 << 20
ROWS_PER_TASK = 400_000
# A task that chains aggregations and sorts without a shuffle buffers its rows once per operator.
ROWS_PER_CHAINED_TASK = ROWS_PER_TASK // 4

_ROWS_PER_RUN = 1000


def read_table(
    spark: SparkSession, path: str, schema: StructType, **options: str
) -> DataFrame:
    """Read the columns in `schema` from a Parquet file or directory."""
    return (
        spark.read.schema(schema).options(**options).parquet(path).select(*schema.names)
    )


def stream_table(
    spark: SparkSession, path: str, schema: StructType, **options: str
) -> DataFrame:
    """Stream a Parquet file or directory, including both existing and newly arriving files."""
    if StoredPath(spark, path).is_file():
        # The file source rejects a single file path, but accepts a glob matching only that file.
        path = re.sub(r"([^/]+)$", r"{\1}", path)
    return (
        spark.readStream.schema(schema)
        .options(**options)
        .parquet(path)
        .select(*schema.names)
    )


def repartition_small_table(df: DataFrame, like: DataFrame | None = None) -> DataFrame:
    """Repartition a file scan across all cores if it has too few splits to keep them busy.

    Compressed JSON costs far more to process than its size suggests. Rows are distributed in
    contiguous chunks, so rows close in time still benefit from partial aggregation before a later
    shuffle. Large tables have enough file splits and are never shuffled here. For a stream, the
    split count comes from `like`, a batch read of the same table.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    num_splits = (df if like is None else like).rdd.getNumPartitions()
    if num_splits == 0 or 2 * num_splits > cores:
        return df
    base_partition = F.hash("_metadata.file_name") % cores
    chunk_index = (F.col("_metadata.row_index") / _ROWS_PER_RUN).cast("int")
    return df.repartitionById(cores, base_partition + chunk_index)


def _estimate_task_count(df: DataFrame) -> float:
    """Estimate the task count from input file size, or from the row count if there are no files."""
    paths = [
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri)) for uri in df.inputFiles()
    ]
    if not paths:
        return df.count() / ROWS_PER_TASK
    files = df.sparkSession.read.format("binaryFile").load(paths)
    return (files.agg(F.sum("length")).first()[0] or 0) / FILE_BYTES_PER_TASK


def repartition_by_size(df: DataFrame, *columns: str | Column) -> DataFrame:
    """Hash-partition by `columns`, scaling the partition count to keep the size per task bounded.

    By default, Spark never exceeds the session's shuffle partition count. That setting still
    applies to small inputs.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    waves = math.ceil(_estimate_task_count(df) / cores)
    return (
        df.repartition(waves * cores, *columns)
        if waves > 1
        else df.repartition(*columns)
    )


def repartition_for_chain(df: DataFrame, row_count: int, *columns: str) -> DataFrame:
    """Hash-partition once for a chain of aggregations and sorts over `row_count` total rows.

    The partition count is derived from `row_count`. Spark would size partitions by shuffle bytes,
    and so coalesce partitions whose rows fan out only after the shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    waves = math.ceil(row_count / (cores * ROWS_PER_CHAINED_TASK))
    return df.repartition(max(waves, 1) * cores, *columns)


def append_if_absent(df: DataFrame, path: str, keys: Sequence[str]) -> None:
    """Append only rows whose keys are not already in the table, so reruns are idempotent."""
    spark = df.sparkSession
    if StoredPath(spark, path).exists():
        existing = read_table(spark, path, df.schema)
        df = df.join(existing, list(keys), "left_anti").select(*df.columns)
    df.write.mode("append").parquet(path)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[tuple], ddl: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting Python workers."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))
