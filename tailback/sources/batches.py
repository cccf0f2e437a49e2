"""Append-only batch logs, and upsert tables built on top of them."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tailback.sources.files import StoredPath

FOLD = 16

_BATCH_PREFIX = "batch="
_BATCH_NUMBER_WIDTH = 9


class BatchLog:
    """A single-writer log with one numbered subdirectory per named batch.

    Each batch is written to a hidden staging directory and then renamed, so its directory acts as
    the commit marker: readers never see a partial batch, and reruns detect it by name.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._root = StoredPath(spark, path)

    def folders(self) -> list[str]:
        """List the batch directory paths, oldest first."""
        names = (name for name in self._root.names() if name.startswith(_BATCH_PREFIX))
        return [f"{self._root.address}/{name}" for name in names]

    def names(self) -> list[str]:
        """List the batch names, oldest first."""
        return [
            batch_dir.rpartition(f"/{_BATCH_PREFIX}")[2][_BATCH_NUMBER_WIDTH + 1 :]
            for batch_dir in self.folders()
        ]

    @contextmanager
    def adding(self, batch_name: str) -> Iterator[StoredPath]:
        """Yield a staging directory and commit it as the next batch if the block succeeds."""
        staging_dir = self._root / f"_staged-{uuid.uuid4().hex}"
        yield staging_dir
        staging_dir.move_to(
            self._root
            / f"{_BATCH_PREFIX}{len(self.folders()) + 1:0{_BATCH_NUMBER_WIDTH}}-{batch_name}"
        )

    def add_once(self, batch_name: str, df: DataFrame) -> None:
        """Append `df` as a Parquet batch, unless a batch with this name already exists."""
        if batch_name not in self.names():
            with self.adding(batch_name) as staging_dir:
                df.write.parquet(staging_dir.address)

    def read(self, schema: StructType, batch_dirs: Sequence[str]) -> DataFrame:
        """Read the given batch directories."""
        return self._spark.read.schema(schema).parquet(*batch_dirs)


def _compaction_span(batch_number: int) -> int:
    """Return how many batches this one covers: the largest power of `FOLD` dividing its number."""
    return 1 if batch_number % FOLD else FOLD * _compaction_span(batch_number // FOLD)


def _iter_covering_positions(end: int, start: int = 0) -> Iterator[int]:
    """Yield the indices of the directories that cover the batch index range [`start`, `end`)."""
    while end > start:
        yield end - 1
        end -= _compaction_span(end)


@dataclass(frozen=True)
class UpsertedTable:
    """A merge-on-read table with one row per key, where upsert cost scales with batch size.

    `combine` reduces rows of `schema` to one per key and must accept its own output. Each batch is
    stored as a delta, and reads combine the deltas. Every 16th batch also compacts the previous 15,
    every 256th the previous 255, and so on. Read and write amplification therefore both grow
    logarithmically with the number of batches.
    """

    path: str
    schema: StructType
    combine: Callable[[DataFrame], DataFrame]

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the current snapshot of the table."""
        log = BatchLog(spark, self.path)
        batch_dirs = log.folders()
        return self.combine(
            log.read(
                self.schema,
                [batch_dirs[i] for i in _iter_covering_positions(len(batch_dirs))],
            )
        )

    def upsert(self, updates: DataFrame, batch_name: str) -> None:
        """Upsert `updates` into the table, unless a batch with this name is already committed."""
        log = BatchLog(updates.sparkSession, self.path)
        batch_dirs = log.folders()
        batch_number = len(batch_dirs) + 1
        dirs_to_compact = [
            batch_dirs[i]
            for i in _iter_covering_positions(
                batch_number - 1, batch_number - _compaction_span(batch_number)
            )
        ]
        unioned = log.read(self.schema, dirs_to_compact).unionByName(
            updates.select(*self.schema.names)
        )
        log.add_once(batch_name, self.combine(unioned))
