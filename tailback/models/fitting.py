"""Shared training utilities: deterministic feature preparation and a time-based train/test split."""

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tailback.functions.times import to_micros

SEED = 20
TEST_PERIOD = timedelta(hours=72)
FEATURES_COL = "features"

# Values with a relative difference below roughly 1 / _GRID_RESOLUTION share a grid step.
_GRID_RESOLUTION = 1000


def build_assembler(input_cols: Sequence[str]) -> VectorAssembler:
    """Build a VectorAssembler that combines `input_cols`, in order, into the feature vector."""
    return VectorAssembler(inputCols=list(input_cols), outputCol=FEATURES_COL)


def build_quantile_bucketizer(
    df: DataFrame, input_cols: Sequence[str], num_bins: int, min_bin_share: float = 0.0
) -> Bucketizer:
    """Build a Bucketizer that adds `<input>_bin` with up to `num_bins` approximate quantile bins.

    Splits come from exact counts on a logarithmic grid whose size is independent of the row count.
    Unlike splits from a sample or sketch, they do not depend on partitioning or row order.
    A bin with less than `min_bin_share` of the rows is merged into an adjacent bin.
    """
    numeric_df = df.select(*(F.col(name).cast("double") for name in input_cols))
    histogram = (
        numeric_df.unpivot([], list(input_cols), "input", "value")
        .groupBy("input", F.floor(F.asinh("value") * _GRID_RESOLUTION).alias("step"))
        .agg(F.count("*").alias("count"), F.min("value").alias("value"))
    )
    input_window = Window.partitionBy("input")
    midrank = F.sum("count").over(input_window.orderBy("step")) - F.col("count") / 2
    bin_starts = (
        histogram.withColumn(
            "bin", F.floor(num_bins * midrank / F.sum("count").over(input_window))
        )
        .withColumn("share", F.col("count") / F.sum("count").over(input_window))
        .groupBy("input", "bin")
        .agg(F.min("value").alias("value"), F.sum("share").alias("share"))
        .filter(F.col("share") >= min_bin_share)
        .collect()
    )

    def get_splits(name: str) -> list[float]:
        starts = sorted(row.value for row in bin_starts if row.input == name)
        splits = [start for start in starts[1:] if math.isfinite(start)]
        # Bucketizer requires at least one interior split, even for a constant column.
        return [-math.inf, *(splits or [0.0]), math.inf]

    return Bucketizer(
        inputCols=list(input_cols),
        outputCols=[f"{name}_bin" for name in input_cols],
        splitsArray=[get_splits(name) for name in input_cols],
    )


def in_test_period(windows: DataFrame, timestamp: Column) -> Column:
    """Check whether `timestamp` is after the latest `window_start` minus `TEST_PERIOD`."""
    latest_start_micros = (
        windows.agg(F.max(F.unix_micros("window_start"))).first()[0] or 0
    )
    return F.unix_micros(timestamp) > latest_start_micros - to_micros(TEST_PERIOD)
