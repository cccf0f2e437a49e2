"""Historical traffic analysis. All functions expect the output of `table.settled_windows`.

The input is deduplicated by point and window start, so a point has at most six rows per hour
regardless of message volume. Group sizes for exact medians are therefore bounded by the date range.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tailback.features.table import with_next_window
from tailback.features.windows import MEAN_SOURCE_COLUMNS
from tailback.functions import times
from tailback.functions.conditions import (
    window_condition,
    window_is_closed,
    window_is_jammed,
)
from tailback.functions.metrics import round_for_comparison, weighted_mean
from tailback.functions.times import DAY, HOUR, TEN_MINUTES
from tailback.ingest.cleaning import UNKNOWN
from tailback.operators.lineage import materialize
from tailback.operators.ordered import (
    Ordered,
    following,
    last_known,
    position,
    previous,
)

WEIGHT_COLUMN = "traffic_events_10min"


def rollup_windows(windows: DataFrame) -> DataFrame:
    """Aggregate windows per point by hour, day and week, weighting means by message count."""
    period_starts = {
        "hour": times.period_start("window_start", HOUR),
        "day": times.period_start("window_start", DAY),
        "week": times.week_start("window_start"),
    }
    return (
        windows.select("*", times.explode_grains(period_starts))
        .groupBy("grain", "point", "period_start")
        .agg(
            F.count("*").alias("windows"),
            F.count_if(window_is_closed()).alias("closed_windows"),
            F.sum(WEIGHT_COLUMN).alias("traffic_events"),
            weighted_mean("avg_speed_10min", WEIGHT_COLUMN).alias("mean_speed"),
            weighted_mean("avg_delay_10min", WEIGHT_COLUMN).alias("mean_delay"),
            weighted_mean("avg_congestion_10min", WEIGHT_COLUMN).alias(
                "mean_congestion"
            ),
            F.max("max_speed_10min").alias("max_speed"),
            F.min("min_speed_10min").alias("min_speed"),
        )
    )


def _with_time_slot(windows: DataFrame) -> DataFrame:
    day_type = F.when(times.is_weekend("window_start"), "weekend").otherwise("weekday")
    return windows.withColumns(
        {"day_type": day_type, "hour_of_day": times.hour_of_day("window_start")}
    )


def build_daily_profile(windows: DataFrame) -> DataFrame:
    """Summarise traffic by point, day type (weekday or weekend) and hour, excluding closures."""
    return (
        _with_time_slot(windows.filter(~window_is_closed()))
        .groupBy("point", "day_type", "hour_of_day")
        .agg(
            F.count("*").alias("windows"),
            F.median("avg_speed_10min").alias("median_speed"),
            F.avg("avg_speed_10min").alias("mean_speed"),
            F.avg("avg_congestion_10min").alias("mean_congestion"),
            F.avg("avg_delay_10min").alias("mean_delay"),
            F.avg(window_is_jammed().cast("int")).alias("congested_share"),
        )
    )


def compute_speed_baselines(windows: DataFrame, min_windows: int = 6) -> DataFrame:
    """Return the median speed of each point and hour of day with at least `min_windows` windows."""
    return (
        windows.groupBy("point", times.hour_of_day("window_start").alias("hour_of_day"))
        .agg(
            F.median("avg_speed_10min").alias("usual_speed"),
            F.count("*").alias("baseline_windows"),
        )
        .filter(F.col("baseline_windows") >= min_windows)
    )


def detect_anomalies(
    windows: DataFrame, min_windows: int = 10, threshold: float = 4.0
) -> DataFrame:
    """Return windows with abnormally low speed for their point, day type and hour.

    A speed is anomalous if it is more than `threshold` median absolute deviations below the median.
    """
    slot_spec = Window.partitionBy("point", "day_type", "hour_of_day")
    speed = F.col("avg_speed_10min")
    speed_drop = F.col("usual_speed") - speed
    return (
        _with_time_slot(windows)
        .withColumns(
            {
                "usual_speed": F.median(speed).over(slot_spec),
                "peers": F.count("*").over(slot_spec),
            }
        )
        .filter(F.col("peers") >= min_windows)
        .withColumn(
            "speed_spread",
            F.greatest(F.median(F.abs(speed_drop)).over(slot_spec), F.lit(1.0)),
        )
        .withColumn("score", speed_drop / F.col("speed_spread"))
        .filter(round_for_comparison("score") > threshold)
        .select("point", "window_start", speed, "usual_speed", "speed_spread", "score")
    )


def find_congestion_episodes(windows: DataFrame) -> DataFrame:
    """Group each point's consecutive jammed or closed windows into congestion episodes."""
    flagged_df = windows.select(
        "point",
        "window_start",
        "avg_congestion_10min",
        "avg_delay_10min",
        window_is_closed().alias("closed"),
        (window_is_jammed() | window_is_closed()).alias("congested"),
    )
    is_congested = F.col("congested")
    start = F.col("window_start")
    end = times.shift_time(start, TEN_MINUTES)
    is_episode_start = ~start.eqNullSafe(F.col("congested_until"))
    return (
        Ordered.by(flagged_df, ["point"], ["window_start"])
        .scan(congested_until=previous(F.when(is_congested, end)))
        .narrowed(is_congested)
        .scan(episode_start=last_known(F.when(is_episode_start, start)))
        .rows.groupBy("point", "episode_start")
        .agg(
            F.max(end).alias("episode_end"),
            F.count("*").alias("windows"),
            F.min("avg_congestion_10min").alias("lowest_congestion"),
            F.max("avg_delay_10min").alias("peak_delay"),
            F.bool_or("closed").alias("had_closure"),
        )
    )


def estimate_jam_survival(windows: DataFrame) -> DataFrame:
    """Estimate jam survival probability at each age, by hour of onset (Kaplan and Meier, 1958).

    Only jams directly preceded by an uncongested window are included. A jam not directly followed
    by one is right-censored (`lost`): it is in the risk set at all earlier ages, but not at its
    last observed age.
    """
    windows = materialize(windows)
    uncongested_df = windows.filter(~(window_is_jammed() | window_is_closed()))
    onsets_df = uncongested_df.select(
        "point", times.shift_time("window_start", TEN_MINUTES)
    )
    ends_df = uncongested_df.select("point", "window_start", F.lit(True)).toDF(
        "point", "episode_end", "seen"
    )
    start_hour = times.hour_of_day("episode_start").alias("start_hour")
    duration_counts_df = materialize(
        find_congestion_episodes(windows)
        .join(onsets_df.toDF("point", "episode_start"), ["point", "episode_start"])
        .join(ends_df, ["point", "episode_end"], "left")
        .groupBy(start_hour, "windows")
        .agg(
            F.count("seen").alias("cleared"), F.count_if(F.isnull("seen")).alias("lost")
        )
    )
    ages_df = duration_counts_df.groupBy("start_hour").agg(
        F.sequence(F.lit(1), F.max("windows")).alias("all")
    )
    age_spec = Window.partitionBy("start_hour").orderBy("windows")
    later_ages_spec = age_spec.orderBy(F.desc("windows")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    cleared = F.col("cleared")
    conditional_survival = 1 - F.zeroifnull(F.try_divide(cleared, "at_risk"))
    return (
        ages_df.select("start_hour", F.explode("all").alias("windows"))
        .join(duration_counts_df, ["start_hour", "windows"], "left")
        .fillna(0)
        .withColumn(
            "at_risk",
            cleared
            + F.zeroifnull(F.sum(cleared + F.col("lost")).over(later_ages_spec)),
        )
        .withColumn("age_minutes", (10 * F.col("windows")).cast("int"))
        .withColumn("still_jammed", F.product(conditional_survival).over(age_spec))
        .select(
            "start_hour", "age_minutes", "at_risk", "cleared", "lost", "still_jammed"
        )
    )


def transitions(windows: DataFrame) -> DataFrame:
    """Compute condition transition counts and probabilities between consecutive windows."""
    pairs_df = with_next_window(windows, to_condition=window_condition())
    counts_df = pairs_df.groupBy(
        window_condition().alias("from_condition"), "to_condition"
    ).agg(F.count("*").alias("transitions"))
    outgoing_total = F.sum("transitions").over(Window.partitionBy("from_condition"))
    return counts_df.withColumn("probability", F.col("transitions") / outgoing_total)


def rank_roads_by_daily_delay(windows: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's `top_n` roads by mean delay, with their rank on the previous day."""
    daily_df = (
        windows.filter(F.col("point") != UNKNOWN)
        .groupBy(times.utc_date("window_start").alias("window_date"), "point")
        .agg(
            weighted_mean("avg_delay_10min", WEIGHT_COLUMN).alias("mean_delay"),
            F.sum(WEIGHT_COLUMN).alias("traffic_events"),
        )
        .filter(F.col("traffic_events") > 0)
        .withColumn("worst_first", -round_for_comparison("mean_delay"))
    )
    ordered = Ordered.by(daily_df, ["window_date"], ["worst_first", "point"])
    ranked_df = ordered.scan(rank=position()).rows.withColumn(
        "position", F.col("rank").cast("int")
    )
    previous_day_df = ranked_df.select(
        F.date_add("window_date", 1).alias("window_date"),
        "point",
        F.col("position").alias("previous_position"),
    )
    top_df = ranked_df.filter(F.col("position") <= top_n)
    return top_df.join(previous_day_df, ["window_date", "point"], "left").select(
        "window_date",
        "position",
        "point",
        "mean_delay",
        "traffic_events",
        "previous_position",
    )


def fill_gaps(windows: DataFrame, max_gap: timedelta = HOUR) -> DataFrame:
    """Add linearly interpolated rows between windows that start at most `max_gap` apart."""
    observed_df = windows.select(
        "point", "window_start", *MEAN_SOURCE_COLUMNS, WEIGHT_COLUMN
    )
    paired = Ordered.by(observed_df, ["point"], ["window_start"]).scan(
        after=following(F.struct("window_start", *MEAN_SOURCE_COLUMNS))
    )
    start = F.unix_micros("window_start")
    next_window = F.col("after")
    elapsed = F.col("elapsed")
    gap = F.unix_micros(next_window["window_start"]) - start
    max_offset = F.when(gap <= times.to_micros(max_gap), gap - 1).otherwise(0)
    offsets = F.sequence(F.lit(0), max_offset, F.lit(times.to_micros(TEN_MINUTES)))
    is_interpolated = elapsed > 0

    def interpolate(name: str) -> Column:
        value = F.col(name)
        return (
            F.when(
                is_interpolated, value + (next_window[name] - value) * (elapsed / gap)
            )
            .otherwise(value)
            .alias(name)
        )

    return paired.rows.withColumn("elapsed", F.explode(offsets)).select(
        "point",
        F.timestamp_micros(start + elapsed).alias("window_start"),
        *(interpolate(name) for name in MEAN_SOURCE_COLUMNS),
        F.when(is_interpolated, 0).otherwise(F.col(WEIGHT_COLUMN)).alias(WEIGHT_COLUMN),
        is_interpolated.alias("interpolated"),
    )
