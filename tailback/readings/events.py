"""Event detection on each point's time series: closures, slowdowns, outages and changes."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tailback.functions.times import (
    TEN_MINUTES,
    period_start,
    seconds_between,
    shift_time,
)
from tailback.ingest.cleaning import deduplicate_records
from tailback.operators.joins import with_hot_key_flag
from tailback.operators.lineage import materialize_with_count
from tailback.operators.ordered import (
    Ordered,
    following,
    previous,
    running_count,
    total,
)
from tailback.schemas import EVENT_ORDER, RECORD_ID
from tailback.sources.tables import repartition_for_chain

# Longer buckets duplicate fewer readings; shorter ones spread a hot point over more tasks.
_SPANS_PER_BUCKET = 12
_BUCKET_KEY = ("point", "stretch")
# The lookback computation sorts each reading and its time-shifted copy.
_ROWS_PER_READING = 2


def _build_timelines(readings: DataFrame, value: Column) -> Ordered:
    """Select `value` once per record, ignoring redeliveries, in event order within each point."""
    return Ordered.by_time(
        readings.select("point", *EVENT_ORDER, value), ["point"], EVENT_ORDER
    )


def closures(readings: DataFrame) -> DataFrame:
    """Return one row per run of consecutive closed readings, with its reopening time if any."""
    is_closed = F.col("roadClosure")
    was_closed = F.col("before").eqNullSafe(True)
    # The first open reading shares its closure's number, so one aggregation also finds `reopened_at`.
    numbered = (
        _build_timelines(readings, is_closed)
        .scan(before=previous(is_closed))
        .narrowed(is_closed | was_closed)
        .scan(closures=running_count(~was_closed))
        .rows
    )
    return numbered.groupBy(
        "point", F.col("closures").cast("int").alias("period_number")
    ).agg(
        F.min("msg_time").alias("closed_at"),
        F.max(F.when(is_closed, F.col("msg_time"))).alias("last_closed_at"),
        F.min(F.when(~is_closed, F.col("msg_time"))).alias("reopened_at"),
        F.count_if(is_closed).alias("readings"),
    )


def _time_bucket_start(time: Column | str, span: timedelta) -> Column:
    return period_start(time, span * _SPANS_PER_BUCKET)


def _assign_time_buckets(readings: DataFrame, span: timedelta) -> DataFrame:
    """Assign each point's readings to overlapping time buckets that cover their lookback windows.

    Readings in the last `span` of a bucket are duplicated into the next. Buckets too large for one
    task are flagged as hot keys in the `busy` column.
    """
    bucket = _time_bucket_start("msg_time", span)
    overlap_bucket = _time_bucket_start(shift_time("msg_time", span), span)
    bucketed = readings.withColumn(
        "stretch", F.explode(F.array_distinct(F.array(bucket, overlap_bucket)))
    )
    keyed = bucketed.withColumn("key", F.xxhash64(*_BUCKET_KEY))
    return with_hot_key_flag(keyed, "key", F.lit(_ROWS_PER_READING)).drop("key")


def _with_lookback_stats(speed_stats: DataFrame, span: timedelta) -> DataFrame:
    """Add the maximum speed and reading count over the `span` preceding each row in a bucket.

    Each input row represents `count` readings at one timestamp, with their `top_speed`. Timestamps
    need not be unique. Overlap rows from the previous bucket count towards the statistics but are
    not returned.

    A sliding window frame would be rescanned for every row, which is quadratic for a hot point.
    Instead, time is split into periods of length `span`, so a lookback window covers the start of
    the current period and the end of the previous one. Each row is copied one period forward
    (`is_echo`). The originals before a timestamp and the copies at or after it then form exactly
    its lookback window, and both can be computed as running aggregates.
    """
    is_copy = F.col("is_echo")
    speed = F.col("top_speed")
    count = F.col("count")
    sort_time = F.when(is_copy, shift_time("msg_time", span)).otherwise(
        F.col("msg_time")
    )
    with_copies = speed_stats.withColumn(
        "is_echo", F.explode(F.lit([False, True]))
    ).withColumns(
        {"at": F.unix_micros(sort_time), "period": period_start(sort_time, span)}
    )
    window = Window.partitionBy(*_BUCKET_KEY, "period")
    earlier = window.orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    later = window.orderBy(F.desc("at")).rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    max_speed = F.greatest(
        F.max(F.when(~is_copy, speed)).over(earlier),
        F.max(F.when(is_copy, speed)).over(later),
    )
    current_count = F.zeroifnull(F.sum(F.when(~is_copy, count)).over(earlier))
    previous_count = F.zeroifnull(F.sum(F.when(is_copy, count)).over(later))
    return with_copies.withColumns(
        {
            "recent_max_speed": max_speed,
            "recent_readings": current_count + previous_count,
        }
    ).filter(~is_copy & (F.col("stretch") == _time_bucket_start("period", span)))


def _slowdowns_by_reading(
    bucketed: DataFrame, span: timedelta, limit: Column
) -> DataFrame:
    """Detect slowdowns per reading. Needs no shuffle if the input is partitioned by bucket key."""
    speed = F.col("currentSpeed")
    deduplicated = deduplicate_records(bucketed, *_BUCKET_KEY, speed)
    speed_stats = deduplicated.withColumns({"count": F.lit(1), "top_speed": speed})
    return _with_lookback_stats(speed_stats, span).filter(speed < limit)


def _slowdowns_by_instant(
    bucketed: DataFrame, span: timedelta, limit: Column
) -> DataFrame:
    """Detect slowdowns in hot buckets by pre-aggregating readings per timestamp.

    This bounds each window partition by the number of distinct timestamps in two periods,
    regardless of how many readings share them.
    """
    speed = F.col("currentSpeed")
    deduplicated = deduplicate_records(bucketed, *_BUCKET_KEY, speed)
    speed_stats = deduplicated.groupBy(*_BUCKET_KEY, "msg_time").agg(
        F.count("*").alias("count"),
        F.max(speed).alias("top_speed"),
        F.min(speed).alias("low_speed"),
    )
    candidates = _with_lookback_stats(speed_stats, span).filter(
        F.col("low_speed") < limit
    )
    return deduplicated.join(candidates, [*_BUCKET_KEY, "msg_time"]).filter(
        speed < limit
    )


def detect_slowdowns(
    readings: DataFrame, span: timedelta = TEN_MINUTES, speed_ratio: float = 0.5
) -> DataFrame:
    """Return readings below `speed_ratio` times their point's max speed in the preceding `span`.

    Readings are shuffled once, by point and time bucket. Only hot buckets are split further.
    """
    speed = F.col("currentSpeed")
    limit = F.col("recent_max_speed") * speed_ratio
    is_hot = F.col("busy")
    valid = readings.filter(
        (speed > 0) & F.isnotnull("point") & F.isnotnull("msg_time")
    )
    moving, count = materialize_with_count(
        valid.select(*RECORD_ID, "point", "msg_time", speed)
    )
    bucketed = _assign_time_buckets(moving, span)
    partitioned = repartition_for_chain(
        bucketed.filter(~is_hot), count * _ROWS_PER_READING, *_BUCKET_KEY
    )
    columns = [*moving.columns, "recent_max_speed", "recent_readings"]
    regular_slowdowns = _slowdowns_by_reading(partitioned, span, limit).select(columns)
    hot_key_slowdowns = _slowdowns_by_instant(
        bucketed.filter(is_hot), span, limit
    ).select(columns)
    return regular_slowdowns.unionByName(hot_key_slowdowns)


def detect_outages(readings: DataFrame, max_gap: timedelta = TEN_MINUTES) -> DataFrame:
    """Return gaps over `max_gap` in each point's readings; `resumed_at` is null if still ongoing.

    Such a gap cannot fit within a period of length `max_gap`, so only the first and last timestamps
    of each period are needed.
    """
    periods = readings.groupBy(
        "point", period_start("msg_time", max_gap).alias("period")
    ).agg(F.min("msg_time").alias("first_seen"), F.max("msg_time").alias("last_seen"))
    ordered = Ordered.by(periods, ["point"], ["period"])
    max_event_time = ordered.rows.agg(F.max("last_seen")).scalar()
    gap = seconds_between("last_seen", F.coalesce("resumed_at", max_event_time))
    return (
        ordered.scan(resumed_at=following(F.col("first_seen")))
        .rows.select("point", "last_seen", "resumed_at", gap.alias("gap_seconds"))
        .filter(F.col("gap_seconds") > max_gap.total_seconds())
    )


def condition_changes(conditions: DataFrame, state: DataFrame) -> DataFrame:
    """Return distinct readings whose condition differs from the previous one in event order.

    `state` holds the last processed reading for each point. New readings that precede it are also
    returned, flagged as `too_late`. The state is unioned and sorted with the new readings, which
    avoids a skewed join on hot points.
    """
    condition = F.col("traffic_condition")
    is_new = F.col("is_new")
    new_readings = conditions.withColumn("is_new", F.lit(True))
    combined = new_readings.unionByName(state.withColumn("is_new", F.lit(False)))
    scanned = Ordered.by_time(combined, ["point"], [*EVENT_ORDER, "is_new"]).scan(
        previous_condition=previous(condition),
        known_so_far=running_count(~is_new),
        known=total((~is_new).cast("long")),
    )
    is_late = F.col("known_so_far") < F.col("known")
    has_changed = ~condition.eqNullSafe(F.col("previous_condition"))
    return scanned.rows.filter(is_new & (is_late | has_changed)).select(
        *conditions.columns, "previous_condition", is_late.alias("too_late")
    )


def measure_redundancy(readings: DataFrame) -> DataFrame:
    """Compare each point's reporting rate to how often its speed, travel time or closure changes."""
    traffic = F.struct("currentSpeed", "currentTravelTime", "roadClosure").alias(
        "traffic"
    )
    timelines = _build_timelines(readings, traffic)
    intervals = F.count("before")
    changes = F.count_if(F.col("traffic") != F.col("before"))
    elapsed_seconds = seconds_between(F.min("msg_time"), F.max("msg_time"))
    return (
        timelines.scan(before=previous(F.col("traffic")))
        .rows.groupBy("point")
        .agg(
            F.count("*").alias("readings"),
            changes.alias("changes"),
            (1 - F.try_divide(changes, intervals)).alias("unchanged_share"),
            F.try_divide(elapsed_seconds, intervals).alias("seconds_per_reading"),
            F.try_divide(elapsed_seconds, changes).alias("seconds_per_change"),
        )
    )
