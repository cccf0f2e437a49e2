"""Streaming jobs that incrementally maintain a stored table.

The target table holds the state: each micro-batch is aggregated independently and merged into it.
This avoids a growing state store and lets arbitrarily late rows update the result.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tailback.features.windows import (
    feature_merge_aggregates,
    compute_ten_minute_features,
)
from tailback.functions import metrics
from tailback.functions.metrics import weighted_mean
from tailback.functions.times import TEN_MINUTES, period_start
from tailback.ingest.cleaning import to_readings
from tailback.operators.groups import last_per_key, union_with_label
from tailback.roads.geometry import parse_geometry, segments, flatten_endpoints
from tailback.roads.graph import SOURCE_COLS, TARGET_COLS
from tailback.schemas import (
    EVENT_ORDER,
    POINT_STATUS,
    RECORD,
    RECORD_ID,
    SEGMENT_STATISTICS,
    WINDOW_KEY,
    build_schema,
)
from tailback.sources.batches import UpsertedTable
from tailback.sources.partitioned import PartitionedTable
from tailback.sources.topics import Topic
from tailback.streaming.sinks import Sink


@dataclass(frozen=True)
class RunningTotals:
    """A table with one row of running totals per key, merged using the `combined` aggregates.

    Each stored row records the `last_batch` merged into it, so replays are idempotent.
    """

    table: PartitionedTable
    keys: Sequence[str]
    combined: Mapping[str, Column]

    def add(self, parts: DataFrame, batch_name: str) -> None:
        """Merge a micro-batch of partial aggregates, each covering one or more messages."""
        is_already_merged = F.col("last_batch") == batch_name

        def merge(existing: DataFrame, updates: DataFrame) -> DataFrame:
            pending = updates.join(
                existing.filter(is_already_merged), list(self.keys), "left_anti"
            )
            return self._added_up(
                existing.unionByName(pending), F.max_by("last_batch", is_already_merged)
            )

        self.table.merge(self._added_up(parts, F.lit(batch_name)), merge)

    def _added_up(self, parts: DataFrame, last_batch: Column) -> DataFrame:
        agg_exprs = [aggregate.alias(name) for name, aggregate in self.combined.items()]
        return parts.groupBy(*self.keys).agg(*agg_exprs, last_batch.alias("last_batch"))


def latest_per_point(readings: DataFrame) -> DataFrame:
    """Return the latest reading for each point, by event order."""
    return last_per_key(readings, ["point"], EVENT_ORDER)


def status_table(path: str) -> UpsertedTable:
    """Return the table written by `start_status_table`: `schemas.POINT_STATUS` plus record ID."""
    record_id_types = {name: RECORD[name].dataType for name in RECORD_ID}
    return UpsertedTable(
        path, build_schema(POINT_STATUS, **record_id_types), latest_per_point
    )


def start_status_table(spark: SparkSession, topic: Topic, sink: Sink) -> StreamingQuery:
    """Upsert each point's latest speed, delay and condition; read them with `status_table`."""
    table = status_table(sink.path)
    readings = to_readings(topic.stream(spark)).select(*table.schema.names)
    return sink.for_each_batch(readings, table.upsert)


def start_feature_upserts(
    spark: SparkSession, topic: Topic, sink: Sink, run_number: int = 1
) -> StreamingQuery:
    """Upsert 10-minute features, including those of open windows.

    `first_run` and `last_run` are the lowest and highest `run_number` that contributed to a window.
    """
    run_aggs = {"first_run": F.min("first_run"), "last_run": F.max("last_run")}
    table = PartitionedTable.by_hour(sink.path)
    totals = RunningTotals(table, WINDOW_KEY, feature_merge_aggregates() | run_aggs)

    def upsert(readings: DataFrame, batch_name: str) -> None:
        features = compute_ten_minute_features(readings)
        totals.add(
            features.withColumns(dict.fromkeys(run_aggs, F.lit(run_number))), batch_name
        )

    return sink.for_each_batch(to_readings(topic.stream(spark)), upsert)


def start_topic_comparison(
    spark: SparkSession, flow: Topic, graph: Topic, sink: Sink
) -> StreamingQuery:
    """Maintain message counts and mean speeds for both topics; see `schemas.TOPIC_COMPARISON`."""
    feeds = {
        "flow": to_readings(flow.stream(spark)),
        "graph": to_readings(graph.stream(spark)),
    }
    is_flow = F.col("feed") == "flow"
    speed = F.col("currentSpeed")
    messages = union_with_label("feed", feeds).select(
        "point",
        period_start("msg_time", TEN_MINUTES).alias("window_start"),
        is_flow.cast("long").alias("flow_messages"),
        (~is_flow).cast("long").alias("graph_messages"),
        F.when(is_flow, speed).alias("flow_speed"),
        F.when(~is_flow, speed).alias("graph_speed"),
    )
    flow_count = F.sum("flow_messages")
    graph_count = F.sum("graph_messages")
    merge_aggs = {
        "flow_messages": flow_count,
        "graph_messages": graph_count,
        "flow_speed": weighted_mean("flow_speed", "flow_messages"),
        "graph_speed": weighted_mean("graph_speed", "graph_messages"),
        "seen_in": F.when(graph_count == 0, "flow")
        .when(flow_count == 0, "graph")
        .otherwise("both"),
    }
    totals = RunningTotals(PartitionedTable.by_hour(sink.path), WINDOW_KEY, merge_aggs)
    return sink.for_each_batch(messages, totals.add)


def _merge_segment_totals(parts: DataFrame) -> DataFrame:
    return parts.groupBy(*SOURCE_COLS, *TARGET_COLS).agg(
        F.sum("observations").alias("observations"),
        weighted_mean("mean_ratio", "observations").alias("mean_ratio"),
        F.min("min_ratio").alias("min_ratio"),
        F.max("max_delay").alias("max_delay"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def segment_table(path: str) -> UpsertedTable:
    """Return the table written by `start_segment_table`."""
    return UpsertedTable(path, SEGMENT_STATISTICS, _merge_segment_totals)


def start_segment_table(
    spark: SparkSession, topic: Topic, sink: Sink
) -> StreamingQuery:
    """Maintain running statistics per directed road segment; read them with `segment_table`."""
    observations = segments(
        parse_geometry(topic.stream(spark)).filter(metrics.has_valid_metrics()),
        F.lit(1).alias("observations"),
        metrics.congestion_ratio().alias("mean_ratio"),
        metrics.congestion_ratio().alias("min_ratio"),
        metrics.delay_seconds().alias("max_delay"),
        F.col("msg_time").alias("first_seen"),
        F.col("msg_time").alias("last_seen"),
    )
    return sink.for_each_batch(
        flatten_endpoints(observations), segment_table(sink.path).upsert
    )
