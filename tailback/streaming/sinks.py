"""Output, checkpoint and trigger configuration for starting streaming queries."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tailback.session import changed_settings, default_settings

CONSOLE = "console"
AVAILABLE_NOW = "available-now"

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# Defaults for all streaming queries. Explicit session settings take precedence.
STREAM_SETTINGS = {
    # The checkpoint fixes this value permanently, so it must not depend on the initial core count.
    _SHUFFLE_PARTITIONS_KEY: "32",
    # State grows with the number of points. RocksDB keeps it on disk instead of on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress metrics would add a lookup per write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Merge sessions within each input partition to reduce shuffle volume for hot points.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}


@dataclass(frozen=True)
class Sink:
    """The output path, checkpoint location and trigger of a streaming query.

    A query restarted with the same `checkpoint` resumes where it stopped. `trigger` is an interval
    such as `"30 seconds"`, or `AVAILABLE_NOW` to process all available data and stop; if unset,
    the job's default applies. `tags` are added to appended rows as literal columns, for example a
    run number or release version. `state_partitions` sets the number of state store partitions on
    the first start, overriding the session's shuffle partition count.
    """

    path: str
    checkpoint: str
    trigger: str | None = None
    tags: Mapping[str, object] = field(default_factory=dict)
    state_partitions: int | None = None

    @classmethod
    def once_under(cls, folder: str, **tags: object) -> "Sink":
        """Create an `AVAILABLE_NOW` sink with its output and checkpoint under `folder`."""
        return cls(f"{folder}/output", f"{folder}/checkpoint", AVAILABLE_NOW, tags)

    def append(
        self, df: DataFrame, default_trigger: str | None = None
    ) -> StreamingQuery:
        """Append rows to Parquet exactly once, or print them untruncated if `path` is `CONSOLE`."""
        writer = df.withColumns(
            {name: F.lit(tag) for name, tag in self.tags.items()}
        ).writeStream
        if self.path == CONSOLE:
            writer.format("console").option("truncate", False)
        else:
            writer.format("parquet").option("path", self.path)
        return self._start(df.sparkSession, writer, self.trigger or default_trigger)

    def for_each_batch(
        self, df: DataFrame, write_batch: Callable[[DataFrame, str], None]
    ) -> StreamingQuery:
        """Call `write_batch` with each micro-batch and a name that is stable across replays."""

        def write_named_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            write_batch(batch_df, f"{query_id}-{batch_id}")

        writer = df.writeStream.foreachBatch(write_named_batch)
        return self._start(df.sparkSession, writer, self.trigger)

    def _start(
        self, spark: SparkSession, writer: DataStreamWriter, trigger: str | None
    ) -> StreamingQuery:
        if trigger == AVAILABLE_NOW:
            writer.trigger(availableNow=True)
        elif trigger:
            writer.trigger(processingTime=trigger)
        overrides = (
            {_SHUFFLE_PARTITIONS_KEY: str(self.state_partitions)}
            if self.state_partitions
            else {}
        )
        with default_settings(spark, STREAM_SETTINGS), changed_settings(
            spark, overrides
        ):
            return writer.start(checkpointLocation=self.checkpoint)


class FinalizingQuery(StreamingQuery):
    """A bounded query that calls `finish` once, when `awaitTermination` detects completion."""

    def __init__(self, query: StreamingQuery, finish: Callable[[], None]):
        super().__init__(query._jsq)
        self._pending = [finish]

    def awaitTermination(self, timeout: int | None = None) -> bool | None:
        terminated = super().awaitTermination(timeout)
        if terminated is not False and self._pending:
            self._pending.pop()()
        return terminated


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Block until all queries terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()
