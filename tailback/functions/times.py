"""UTC calendar arithmetic on timestamps, independent of the session time zone."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

TEN_MINUTES = timedelta(minutes=10)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)
HOURS_OF_DAY = range(24)

_EPOCH_TO_MONDAY = timedelta(days=4)


def to_micros(duration: timedelta) -> int:
    """Convert `duration` to microseconds."""
    return duration // timedelta(microseconds=1)


def interval(duration: timedelta) -> str:
    """Format `duration` as an interval string for Spark windows and watermarks."""
    return f"{to_micros(duration)} microseconds"


def micros_into_period(
    time: Column | str, period: timedelta, offset: timedelta = timedelta()
) -> Column:
    """Return the microseconds since the period began. Periods are aligned to epoch + `offset`."""
    return F.pmod(F.unix_micros(time) - to_micros(offset), F.lit(to_micros(period)))


def period_start(
    time: Column | str, period: timedelta, offset: timedelta = timedelta()
) -> Column:
    """Truncate `time` to the start of its period."""
    return F.timestamp_micros(
        F.unix_micros(time) - micros_into_period(time, period, offset)
    )


def week_start(time: Column | str) -> Column:
    """Truncate `time` to the start of its week (Monday 00:00 UTC)."""
    return period_start(time, WEEK, _EPOCH_TO_MONDAY)


def explode_grains(starts_by_grain: Mapping[str, Column]) -> Column:
    """Return a generator expression that emits one (`grain`, `period_start`) row per grain."""
    periods = [
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in starts_by_grain.items()
    ]
    return F.inline(F.array(*periods))


def shift_time(time: Column | str, duration: timedelta) -> Column:
    """Add `duration` to `time`."""
    return F.timestamp_micros(F.unix_micros(time) + to_micros(duration))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from `start` to `end`, including the fractional part."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6


def hour_of_day(time: Column | str) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return (micros_into_period(time, DAY) / to_micros(HOUR)).cast("int")


def utc_date(time: Column | str) -> Column:
    """Return the UTC date of `time`."""
    days = F.unix_seconds(period_start(time, DAY)) / DAY.total_seconds()
    return F.date_from_unix_date(days.cast("int"))


def is_weekend(time: Column | str) -> Column:
    """Return whether `time` falls on a Saturday or Sunday in UTC."""
    return micros_into_period(time, WEEK, _EPOCH_TO_MONDAY) >= to_micros(5 * DAY)
