"""Window functions for keys with too many rows for a single task.

`Window.partitionBy(key)` shuffles all rows of a key to a single task. This module first splits the
rows into slices along the sort order, so a hot key spans many slices. The window function runs
within each slice, and one summary row per key and slice carries state across slice boundaries. The
result matches a standard window regardless of where the boundaries fall.

    Ordered.by(readings, ["point"], ["msg_time"]).scan(last_speed=previous(speed)).rows
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tailback.functions.times import TEN_MINUTES, period_start
from tailback.operators.lineage import materialize, materialize_with_metrics
from tailback.sources.tables import repartition_by_size

_SLICE_COL = "_slice"
_MIN_LONG = -(2**63)


@dataclass(frozen=True)
class Scan:
    """A window function decomposed into four steps so that it can be computed per slice."""

    within: Callable[[WindowSpec], Column]
    """Compute a row's slice-local result, given the window over its slice."""
    summary: Callable[[Column], Column]
    """Aggregate a slice into the state that other slices need, given the rows' sort key."""
    carry: Callable[[Column, WindowSpec], Column]
    """Compute a slice's carry from the summaries, given the window over its key's slices."""
    combine: Callable[[Column, Column], Column]
    """Merge the result of `within` with the carry, which is null if no state is carried over."""


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _shift_scan(
    value: Column,
    shift_func: Callable[..., Column],
    boundary_agg: Callable[..., Column],
) -> Scan:
    # Wrap the value in a struct to distinguish a null value from a missing adjacent row.
    wrapped = F.struct(value.alias("value"))
    return Scan(
        within=lambda window: shift_func(wrapped).over(window),
        summary=lambda sort_key: boundary_agg(wrapped, sort_key),
        carry=lambda summary, window: shift_func(summary).over(window),
        combine=lambda local, carry: F.coalesce(local, carry)["value"],
    )


def previous(value: Column) -> Scan:
    """Build a lag scan: `value` from the previous row, or null for a key's first row."""
    return _shift_scan(value, F.lag, F.max_by)


def following(value: Column) -> Scan:
    """Build a lead scan: `value` from the next row, or null for a key's last row."""
    return _shift_scan(value, F.lead, F.min_by)


def last_known(value: Column) -> Scan:
    """Build a forward-fill scan: the last non-null `value` up to and including the current row."""
    return Scan(
        within=lambda window: F.last(value, ignorenulls=True).over(
            _cumulative_frame(window)
        ),
        summary=lambda sort_key: F.max_by(value, F.when(value.isNotNull(), sort_key)),
        carry=lambda summary, window: F.last(summary, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        combine=F.coalesce,
    )


def running_sum(value: Column) -> Scan:
    """Build a scan that sums `value` up to and including the current row, treating nulls as 0."""
    value_or_zero = F.coalesce(value, F.lit(0))
    return Scan(
        within=lambda window: F.sum(value_or_zero).over(_cumulative_frame(window)),
        summary=lambda _: F.sum(value_or_zero),
        carry=lambda summary, window: F.sum(summary).over(_preceding_frame(window)),
        combine=lambda local, carry: local + F.coalesce(carry, F.lit(0)),
    )


def running_count(condition: Column) -> Scan:
    """Build a scan that counts rows matching `condition` up to and including the current row."""
    return running_sum(condition.cast("long"))


def position() -> Scan:
    """Build a scan for the 1-based row number within each key."""
    return running_sum(F.lit(1))


def running_max(value: Column) -> Scan:
    """Build a scan for the maximum `value` up to and including the current row."""
    return Scan(
        within=lambda window: F.max(value).over(_cumulative_frame(window)),
        summary=lambda _: F.max(value),
        carry=lambda summary, window: F.max(summary).over(_preceding_frame(window)),
        combine=F.greatest,
    )


def total(value: Column) -> Scan:
    """Build a scan that sums `value` over all rows of each key."""
    return Scan(
        within=lambda window: F.sum(value).over(_unbounded_frame(window)),
        summary=lambda _: F.sum(value),
        carry=lambda summary, window: F.sum(summary).over(_unbounded_frame(window)),
        combine=lambda local, carry: F.coalesce(carry, local),
    )


def _range_partition(df: DataFrame, order: Sequence[str]) -> DataFrame:
    partitioned_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return partitioned_df.withColumn(_SLICE_COL, F.spark_partition_id())


@dataclass(frozen=True)
class Ordered:
    """Rows in a total order within each key, split into slices. Keys must not be null.

    `ranges` is the slice count if the whole table is range-partitioned, or None if sliced per key.
    """

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    ranges: int | None = None

    @classmethod
    def by(cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> "Ordered":
        """Range-partition into slices of roughly equal size, regardless of key or time skew.

        Spark picks the range boundaries by sampling, so the rows are materialized to pin them.
        """
        sliced_df, metrics = materialize_with_metrics(
            _range_partition(df, [*keys, *order]), last=F.max(_SLICE_COL)
        )
        return cls(sliced_df, keys, order, ranges=(metrics["last"] or 0) + 1)

    @classmethod
    def by_serial(
        cls, df: DataFrame, keys: Sequence[str], sequence_col: str, bits: int = 16
    ) -> "Ordered":
        """Order by an integer that is unique within a key; a slice has at most 2**bits rows."""
        return cls(
            df.withColumn(_SLICE_COL, F.shiftright(sequence_col, bits)),
            keys,
            [sequence_col],
        )

    @classmethod
    def by_time(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        period: timedelta = TEN_MINUTES,
    ) -> "Ordered":
        """Deduplicate rows and create one slice per `period`. `order` must start with a timestamp.

        The boundaries are known in advance, so no sampling or checkpoint is needed. Deduplication,
        summaries and the scan share one shuffle, whose partition count scales with the input size.
        """
        slice_start = F.coalesce(
            F.unix_micros(period_start(order[0], period)), F.lit(_MIN_LONG)
        )
        # Spark would infer this filter only for the summaries, which would prevent shuffle reuse.
        for key in keys:
            df = df.filter(F.isnotnull(key))
        partitioned_df = repartition_by_size(
            df.withColumn(_SLICE_COL, slice_start), *keys, _SLICE_COL
        )
        return cls(partitioned_df.distinct(), keys, order)

    @property
    def rows(self) -> DataFrame:
        """The rows, including all columns added by scans."""
        return self.sliced.drop(_SLICE_COL)

    def narrowed(self, condition: Column) -> "Ordered":
        """Filter by `condition` and materialize, so later scans do not recompute earlier ones."""
        return replace(self, sliced=materialize(self.sliced.filter(condition)))

    def scan(self, **scans: Scan) -> "Ordered":
        """Add one column per scan. Subsequent calls can reference these columns."""
        slice_keys = [*self.keys, _SLICE_COL]
        df, carry_df = self.sliced, self._carries(scans)
        if self.ranges:
            # Safe to broadcast: a boundary splits at most one key, so each range has at most two
            # carry rows.
            df = df.repartitionById(self.ranges, _SLICE_COL)
            carry_df = F.broadcast(carry_df)
        slice_window = Window.partitionBy(*slice_keys).orderBy(*self.order)
        partial_df = df.withColumns(
            {name: scan.within(slice_window) for name, scan in scans.items()}
        )
        combined_df = partial_df.join(carry_df, slice_keys, "left").withColumns(
            {
                name: scan.combine(F.col(name), F.col("_carry")[name])
                for name, scan in scans.items()
            }
        )
        return replace(self, sliced=combined_df.select(*partial_df.columns))

    def _carries(self, scans: dict[str, Scan]) -> DataFrame:
        """Compute the state carried into each slice, for keys that span multiple slices."""
        slice_keys = [*self.keys, _SLICE_COL]
        summaries = self.sliced.groupBy(*slice_keys).agg(
            *(
                scan.summary(F.struct(*self.order)).alias(name)
                for name, scan in scans.items()
            )
        )
        key_window = Window.partitionBy(*self.keys).orderBy(_SLICE_COL)
        carry_exprs = [
            scan.carry(F.col(name), key_window).alias(name)
            for name, scan in scans.items()
        ]
        spans_multiple_slices = F.count("*").over(_unbounded_frame(key_window)) > 1
        carry = F.when(spans_multiple_slices, F.struct(*carry_exprs)).alias("_carry")
        return summaries.select(*slice_keys, carry).filter(F.col("_carry").isNotNull())


def with_global_index(
    df: DataFrame, order: Sequence[str], index_col: str
) -> tuple[DataFrame, int]:
    """Add a contiguous 0-based index in a total order, and return the result and its row count.

    Each range partition is indexed locally; only one summary row per partition reaches the driver.
    """
    indexed_df = materialize(
        _range_partition(df, order).withColumn(
            index_col, F.monotonically_increasing_id()
        )
    )
    partition_stats = (
        indexed_df.groupBy(_SLICE_COL).agg(F.min(index_col), F.count("*")).collect()
    )
    offsets = [0] * (max((row[_SLICE_COL] for row in partition_stats), default=0) + 1)
    cumulative_count = 0
    for partition_id, first_id, count in sorted(partition_stats):
        offsets[partition_id] = cumulative_count - first_id
        cumulative_count += count
    global_index = F.col(index_col) + F.lit(offsets)[F.col(_SLICE_COL)]
    return (
        indexed_df.withColumn(index_col, global_index).drop(_SLICE_COL),
        cumulative_count,
    )
