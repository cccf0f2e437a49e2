"""Crash-safe merges into a plain partitioned Parquet table."""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tailback.functions.times import hour_of_day, utc_date
from tailback.operators.lineage import materialize_with_metrics
from tailback.sources.files import StoredPath
from tailback.sources.tables import read_table

MergeFn = Callable[[DataFrame, DataFrame], DataFrame]
"""Takes the existing rows and the updates and returns the rows to write. Must be idempotent."""


def replace_by_key(keys: Sequence[str]) -> MergeFn:
    """Return a merge function in which an update replaces all existing rows with the same key."""
    return lambda existing, updates: updates.unionByName(
        existing.join(updates, list(keys), "left_anti")
    )


@dataclass(frozen=True)
class PartitionedTable:
    """A single-writer table with one directory per value of `partition`.

    Spark's partition overwrite is not atomic, so a merge first writes the new contents of the
    affected partitions to `_staged`. If it is interrupted after that, the next write completes it.
    """

    path: str
    partition_name: str
    partition: Column

    @classmethod
    def by_date(cls, path: str) -> "PartitionedTable":
        """Return a table partitioned by the UTC date of `window_start`."""
        return cls(path, "window_date", utc_date("window_start"))

    @classmethod
    def by_hour(cls, path: str) -> "PartitionedTable":
        """Return a table partitioned by window hour, for merges too frequent to rewrite a day."""
        hour = F.lpad(hour_of_day("window_start").cast("string"), 2, "0")
        return cls(
            path, "window_hour", F.concat_ws("_", utc_date("window_start"), hour)
        )

    def write(self, df: DataFrame) -> None:
        """Overwrite the whole table with `df`, moving the previous partitions to `_replaced`."""
        spark, run_id = df.sparkSession, uuid.uuid4().hex
        root = StoredPath(spark, self.path)
        self._prepare(spark)
        with (root / "_staged" / run_id).claimed() as staging_dir:
            replace(self, path=staging_dir.address)._overwrite(self._placed(df))
            for source, target in (
                (root, root / "_replaced" / run_id),
                (staging_dir, root),
            ):
                for name in _list_visible_names(source):
                    (source / name).move_to(target / name)

    def merge(self, updates: DataFrame, merge_fn: MergeFn) -> None:
        """Merge `updates` into the table, reading and rewriting only the affected partitions."""
        spark = updates.sparkSession
        if not self._prepare(spark):
            self._overwrite(self._placed(merge_fn(updates.limit(0), updates)))
            return
        updates, metrics = materialize_with_metrics(
            updates,
            values=F.collect_set(self.partition),
            nulls=F.count_if(self.partition.isNull()),
        )
        partition_col = F.col(self.partition_name)
        is_affected = partition_col.isin(metrics["values"]) | (
            partition_col.isNull() & (metrics["nulls"] > 0)
        )
        existing = read_table(spark, self.path, self._placed(updates).schema).filter(
            is_affected
        )
        self._overwrite_from_copy(
            self._placed(merge_fn(existing.drop(self.partition_name), updates))
        )

    def _prepare(self, spark: SparkSession) -> bool:
        """Validate the layout and recover interrupted merges. Return True if the table has data."""
        root = StoredPath(spark, self.path)
        if not all(
            name.startswith(f"{self.partition_name}=")
            for name in _list_visible_names(root)
        ):
            raise ValueError(
                f"{self.path} is not a table partitioned by {self.partition_name}."
            )
        for name in (root / "_staged").names():
            staging_dir = root / "_staged" / name
            if (staging_dir / "_READY").exists() and not (
                staging_dir / "_APPLIED"
            ).exists():
                self._overwrite(spark.read.parquet(staging_dir.address))
                (staging_dir / "_APPLIED").touch()
        return bool(_list_visible_names(root))

    def _placed(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.partition_name, self.partition)

    def _overwrite_from_copy(self, df: DataFrame) -> None:
        spark = df.sparkSession
        with StoredPath(
            spark, f"{self.path}/_staged/{uuid.uuid4().hex}"
        ).claimed() as staging_dir:
            df.write.parquet(staging_dir.address)
            # Delete the marker first, so a partially deleted copy is never treated as complete.
            with (staging_dir / "_READY").claimed() as ready_marker:
                ready_marker.touch()
                self._overwrite(read_table(spark, staging_dir.address, df.schema))

    def _overwrite(self, df: DataFrame) -> None:
        """Overwrite the partitions present in `df`.

        Rebalancing writes one file per small partition and splits large ones across tasks.
        """
        (
            df.hint("rebalance", self.partition_name)
            .write.partitionBy(self.partition_name)
            .option("partitionOverwriteMode", "dynamic")
            .parquet(self.path, mode="overwrite")
        )


def _list_visible_names(directory: StoredPath) -> list[str]:
    return [name for name in directory.names() if not name.startswith(("_", "."))]
