"""Streaming jobs that emit alerts for individual readings."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tailback.features.history import WEIGHT_COLUMN, compute_speed_baselines
from tailback.features.table import settled_windows
from tailback.functions.times import TEN_MINUTES, hour_of_day, to_micros, period_start
from tailback.ingest.cleaning import to_readings
from tailback.operators.joins import skew_join
from tailback.operators.lineage import materialize
from tailback.readings.events import condition_changes
from tailback.schemas import EVENT_ORDER, RECORD_ID
from tailback.sources.batches import BatchLog, UpsertedTable
from tailback.sources.tables import repartition_by_size
from tailback.sources.topics import Topic
from tailback.streaming.sinks import AVAILABLE_NOW, FinalizingQuery, Sink
from tailback.streaming.tables import latest_per_point
from tailback.streaming.windows import WATERMARK_DELAY

_ALERT_COLS = (
    *RECORD_ID,
    "point",
    "msg_time",
    "previous_condition",
    "traffic_condition",
)
_REMAINDER_PREFIX = "rest-of-"


def _find_hot_points(history: DataFrame) -> list[str]:
    """Return points whose message count exceeds both 1% of the total and 10x the median."""
    counts = materialize(
        history.groupBy("point").agg(F.sum(F.abs(WEIGHT_COLUMN)).alias("sent"))
    )
    threshold = counts.agg(
        F.greatest(F.sum("sent") / 100, 10 * F.percentile_approx("sent", 0.5))
    )
    return [
        row.point for row in counts.filter(F.col("sent") > threshold.scalar()).collect()
    ]


def start_baseline_alerts(
    spark: SparkSession, topic: Topic, history: DataFrame, sink: Sink, drop: float = 0.5
) -> StreamingQuery:
    """Append readings with a positive speed below `drop` times the road's baseline speed.

    Baselines are computed from `history` once at startup, not per micro-batch. The join spreads
    readings for the hot points in `history` across multiple tasks to mitigate skew.
    """
    baselines = materialize(compute_speed_baselines(settled_windows(history)))
    readings = to_readings(topic.stream(spark)).withColumn(
        "hour_of_day", hour_of_day("msg_time")
    )
    is_hot_key = F.col("point").isin(_find_hot_points(history))
    speed = F.col("currentSpeed")
    alerts = (
        skew_join(
            readings,
            baselines,
            ["point", "hour_of_day"],
            is_hot_key,
            F.col("msg_offset"),
        )
        .filter((speed > 0) & (speed < F.col("usual_speed") * drop))
        .select(
            *RECORD_ID, "point", "msg_time", speed, "usual_speed", "baseline_windows"
        )
    )
    return sink.append(alerts)


class _ConditionTracker:
    """Orders readings by event time across micro-batches and writes traffic condition changes.

    State is stored in two tables in the checkpoint directory: buffered readings, and the last
    processed reading per point. A per-key stateful operator would send all readings of a hot point
    to one task. Every write is a named batch, so a replay skips completed writes.
    """

    def __init__(
        self, spark: SparkSession, schema: StructType, sink: Sink, late_path: str
    ):
        self._spark, self._schema = spark, schema
        self._alerts = BatchLog(spark, sink.path)
        self._late = BatchLog(spark, late_path)
        self._held = BatchLog(spark, f"{sink.checkpoint}/held")
        self._last = UpsertedTable(
            f"{sink.checkpoint}/last_conditions", schema, latest_per_point
        )

    def hold(self, batch_df: DataFrame, batch_name: str) -> None:
        """Buffer a micro-batch of readings. Duplicates are handled later, in `release`."""
        self._held.add_once(batch_name, batch_df)

    def release(self, wait: timedelta) -> None:
        """Process buffered readings that are at least `wait` older than the latest one."""
        batch_names = self._held.names()
        folders = self._held.folders()
        release_id = str(len(batch_names))
        # The remainder batch written by a release supersedes all earlier buffered batches.
        start_index = max(
            (
                i
                for i, name in enumerate(batch_names)
                if name.startswith(_REMAINDER_PREFIX)
            ),
            default=0,
        )
        buffered = self._held.read(self._schema, folders[start_index:])
        max_event_micros = buffered.agg(F.max(F.unix_micros("msg_time"))).first()[0]
        is_ready = F.unix_micros("msg_time") <= (max_event_micros or 0) - to_micros(
            wait
        )
        changes = materialize(
            condition_changes(buffered.filter(is_ready), self._last.read(self._spark))
        )
        is_late = F.col("too_late")
        self._alerts.add_once(
            f"{release_id}-{to_micros(wait)}",
            changes.filter(~is_late).select(*_ALERT_COLS),
        )
        self._late.add_once(
            release_id, changes.filter(is_late).select(*self._schema.names)
        )
        # Finding the latest readings sorts each partition, and a file split is too large for that.
        period = period_start("msg_time", TEN_MINUTES)
        self._last.upsert(
            repartition_by_size(buffered.filter(is_ready), "point", period), release_id
        )
        self._held.add_once(_REMAINDER_PREFIX + release_id, buffered.filter(~is_ready))

    def resume(self) -> None:
        """Complete a release that was interrupted after writing its alerts."""
        for batch_name in self._alerts.names()[-1:]:
            batch_count_at_release, wait_micros = map(int, batch_name.split("-"))
            if batch_count_at_release == len(self._held.names()):
                self.release(timedelta(microseconds=wait_micros))


def start_condition_changes(
    spark: SparkSession,
    topic: Topic,
    sink: Sink,
    wait: timedelta = WATERMARK_DELAY,
    late_path: str | None = None,
) -> StreamingQuery:
    """Append an alert whenever a point's traffic condition changes between consecutive readings.

    An unbounded query buffers each reading for `wait` in event time to handle out-of-order data.
    A bounded query buffers all readings until `awaitTermination` detects completion, so its alerts
    do not depend on micro-batch boundaries. Readings older than their point's last processed one
    are appended to `late_path`, which defaults to the sink path with a `-late` suffix.
    """
    conditions = to_readings(topic.stream(spark)).select(
        "point", *EVENT_ORDER, "traffic_condition"
    )
    tracker = _ConditionTracker(
        spark, conditions.schema, sink, late_path or f"{sink.path}-late"
    )
    tracker.resume()
    if sink.trigger == AVAILABLE_NOW:
        query = sink.for_each_batch(conditions, tracker.hold)
        return FinalizingQuery(query, finish=lambda: tracker.release(timedelta()))

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        tracker.hold(batch_df, batch_name)
        tracker.release(wait)

    return sink.for_each_batch(conditions, process_batch)
