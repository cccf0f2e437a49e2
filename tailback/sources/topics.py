"""Message topics backed by Kafka or by a Parquet directory.

Both return records with the `schemas.RECORD` schema, so jobs are independent of the backend.
"""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tailback.operators.ordered import Ordered, position
from tailback.schemas import RECORD
from tailback.sources.batches import BatchLog
from tailback.sources.files import StoredPath
from tailback.sources.tables import (
    append_if_absent,
    read_table,
    repartition_small_table,
    stream_table,
)

KAFKA_SCHEME = "kafka://"

_RECURSIVE_READ_OPTIONS = {"recursiveFileLookup": "true"}
_NEXT_OFFSETS = "_next_offsets"


class Topic(Protocol):
    """A partitioned log of keyed messages, with increasing offsets in each partition."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all records currently in the topic as a batch."""

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream all records, starting from the earliest offset."""

    def stream_new(self, spark: SparkSession, checkpoint: str) -> DataFrame:
        """Stream only records that arrive after the query first starts with this checkpoint."""

    def publish(self, messages: DataFrame, batch_name: str) -> None:
        """Publish rows of `msg_key`, `msg_value`, `msg_time` and `serial` (breaks time ties)."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath.

    `options` are passed through to the connector, for example `minPartitions`, which splits a hot
    topic partition across several tasks. Publishing has at-least-once semantics.
    """

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        return self._load(spark.read, "earliest")

    def stream(self, spark: SparkSession) -> DataFrame:
        return self._load(spark.readStream, "earliest")

    def stream_new(self, spark: SparkSession, checkpoint: str) -> DataFrame:
        return self._load(spark.readStream, "latest")

    def publish(self, messages: DataFrame, batch_name: str) -> None:
        records = messages.select(
            F.col("msg_key").alias("key"),
            F.col("msg_value").alias("value"),
            F.col("msg_time").alias("timestamp"),
        )
        records.write.save(format="kafka", topic=self.name, **self._connection())

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}

    def _load(self, reader, start_offsets: str) -> DataFrame:
        records = reader.load(
            format="kafka",
            subscribe=self.name,
            startingOffsets=start_offsets,
            **self._connection(),
        )
        return records.select(
            F.col("offset").alias("msg_offset"),
            F.col("partition").alias("msg_partition"),
            "topic",
            F.col("key").alias("msg_key"),
            F.col("value").alias("msg_value"),
            F.col("timestamp").alias("msg_time"),
        )


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a Parquet file or directory, such as an archive of a Kafka topic.

    `options` are passed through to Spark's file stream source, for example `maxFilesPerTrigger`.
    """

    path: str
    partitions: int = 8
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession, schema: StructType = RECORD) -> DataFrame:
        return repartition_small_table(
            read_table(spark, self.path, schema, **_RECURSIVE_READ_OPTIONS)
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        records = stream_table(
            spark, self.path, RECORD, **_RECURSIVE_READ_OPTIONS, **self.options
        )
        return repartition_small_table(
            records,
            like=read_table(spark, self.path, RECORD, **_RECURSIVE_READ_OPTIONS),
        )

    def stream_new(self, spark: SparkSession, checkpoint: str) -> DataFrame:
        """Stream records past each partition's last offset, as checkpointed on the first start."""
        backlog_path = StoredPath(spark, checkpoint) / "backlog"
        last_offsets = self._last_offsets(spark)
        if not (backlog_path / "_NOTED").exists():
            append_if_absent(last_offsets, backlog_path.address, ["msg_partition"])
            (backlog_path / "_NOTED").touch()
        backlog_offsets = read_table(spark, backlog_path.address, last_offsets.schema)
        is_new = F.col("backlog_end").isNull() | (
            F.col("msg_offset") > F.col("backlog_end")
        )
        # Safe to broadcast: the offsets table has one row per topic partition.
        joined = self.stream(spark).join(
            F.broadcast(backlog_offsets), "msg_partition", "left"
        )
        return joined.filter(is_new).select(*RECORD.names)

    def publish(self, messages: DataFrame, batch_name: str) -> None:
        """Append a batch unless `batch_name` already exists, continuing each partition's offsets.

        Each batch saves the next batch's starting offsets to avoid scanning existing records.
        """
        log = BatchLog(messages.sparkSession, self.path)
        if batch_name in log.names():
            return
        start_offsets = self._next_offsets(messages.sparkSession, log)
        partition = F.col("msg_partition")
        offset = F.col("msg_offset")
        keyed = messages.withColumn(
            "msg_partition", F.pmod(F.hash("msg_key"), self.partitions)
        )
        ordered = Ordered.by_time(keyed, ["msg_partition"], ["msg_time", "serial"])
        records = ordered.scan(number=position()).rows.select(
            (F.lit(start_offsets)[partition] + F.col("number") - 1).alias("msg_offset"),
            partition,
            F.lit(self.path.rstrip("/").rpartition("/")[2]).alias("topic"),
            F.col("msg_key").cast("binary"),
            F.col("msg_value").cast("binary"),
            "msg_time",
            "serial",
        )
        end_offsets = [
            F.greatest(
                F.max(F.when(partition == partition_id, offset + 1)),
                F.lit(start_offset),
            )
            for partition_id, start_offset in enumerate(start_offsets)
        ]
        with log.adding(batch_name) as folder:
            observation = Observation()
            records.observe(
                observation, F.array(*end_offsets).alias("ends")
            ).write.parquet(folder.address)
            # Spark may optimize away an empty plan along with its observation.
            next_offsets = (
                start_offsets if messages.isEmpty() else observation.get["ends"]
            )
            (folder / _NEXT_OFFSETS).touch(json.dumps(next_offsets))

    def _last_offsets(self, spark: SparkSession) -> DataFrame:
        records = read_table(spark, self.path, RECORD, **_RECURSIVE_READ_OPTIONS)
        return records.groupBy("msg_partition").agg(
            F.max("msg_offset").alias("backlog_end")
        )

    def _next_offsets(self, spark: SparkSession, log: BatchLog) -> list[int]:
        """Return each partition's next offset, scanning records only if no batch was published."""
        offsets = {}
        if folders := log.folders():
            offsets_json = (StoredPath(spark, folders[-1]) / _NEXT_OFFSETS).note()
            offsets = dict(enumerate(json.loads(offsets_json)))
        elif StoredPath(spark, self.path).exists():
            offsets = {
                partition_id: last + 1
                for partition_id, last in self._last_offsets(spark).collect()
            }
        return [offsets.get(partition_id, 0) for partition_id in range(self.partitions)]


def resolve_topic(uri: str, kafka_options: Mapping[str, str] | None = None) -> Topic:
    """Return a `KafkaTopic` for `kafka://host:port[,host:port]/name`, otherwise a `FolderTopic`."""
    if not uri.startswith(KAFKA_SCHEME):
        return FolderTopic(uri)
    servers, _, name = uri.removeprefix(KAFKA_SCHEME).partition("/")
    if not servers or not name:
        raise ValueError(f"Expected {KAFKA_SCHEME}host:port/topic, got {uri!r}.")
    return KafkaTopic(servers, name, kafka_options or {})
