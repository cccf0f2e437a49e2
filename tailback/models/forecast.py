"""Ten-minute-ahead road forecasts for the last three days, trained on earlier data.

The random forests avoid per-partition sampling, so results do not depend on partitioning.
Bootstrapping is disabled, so trees differ only in the feature subsets considered at each node, and
features are binned in advance using exact counts.
"""

from pyspark.ml import Estimator
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailback.features.table import neighbours, with_next_window
from tailback.functions import times
from tailback.functions.conditions import PREDICTION_SCALE, labels, window_condition
from tailback.models.fitting import (
    SEED,
    build_assembler,
    build_quantile_bucketizer,
    in_test_period,
)
from tailback.operators.lineage import materialize
from tailback.schemas import DELAY_INPUTS, DELAY_LABEL, WINDOW_KEY

# All features are available by the end of the current window, so no future data leaks in.
INPUT_COLS = (
    *DELAY_INPUTS,
    DELAY_LABEL,
    "road_closure_flag",
    "condition_index",
    "delay_trend",
    "congestion_trend",
    "time_of_day",
    "weekend",
)
FOREST_PARAMS = {
    "numTrees": 12,
    "maxDepth": 7,
    "minInstancesPerNode": 10,
    "featureSubsetStrategy": "0.5",
    "bootstrap": False,
}

_NUM_BINS = 32
# Spark finds splits from a 10,000-row sample; bins at least this frequent reliably appear in it.
_MIN_BIN_SHARE = 0.003
# Quantize labels to multiples of a power of two so that sums are exact in any order.
_LABEL_STEPS = 1024
_CONDITIONS = labels(PREDICTION_SCALE)


def _condition_index(condition: Column) -> Column:
    return F.array_position(F.lit(_CONDITIONS), condition) - 1


def examples(windows: DataFrame) -> DataFrame:
    """Build features and next-window labels for each finalized window that has a successor."""
    delay = F.col(DELAY_LABEL)
    congestion = F.col("avg_congestion_10min")
    labelled_df = with_next_window(
        windows, next_delay_seconds=delay, next_condition=window_condition()
    )
    previous_df = neighbours(windows, -1, last_delay=delay, last_congestion=congestion)
    return labelled_df.join(previous_df, list(WINDOW_KEY), "left").withColumns(
        {
            "condition_index": _condition_index(window_condition()),
            "delay_trend": F.zeroifnull(delay - F.col("last_delay")),
            "congestion_trend": F.zeroifnull(congestion - F.col("last_congestion")),
            "time_of_day": times.micros_into_period("window_start", times.DAY),
            "weekend": times.is_weekend("window_start").cast("int"),
        }
    )


def _predict_test_period(
    windows: DataFrame, estimator: Estimator, label: Column
) -> DataFrame:
    """Score examples whose target window is in the test period with a model fitted on the rest."""
    windows = materialize(windows)
    is_test = in_test_period(
        windows, times.shift_time("window_start", times.TEN_MINUTES)
    )
    examples_df = materialize(examples(windows))
    train_df = examples_df.filter(~is_test).select(*INPUT_COLS, label.alias("label"))
    if train_df.isEmpty():
        return examples_df.withColumn("prediction", F.lit(0.0)).limit(0)
    bucketizer = build_quantile_bucketizer(
        train_df, INPUT_COLS, _NUM_BINS, _MIN_BIN_SHARE
    )
    bin_cols = bucketizer.getOutputCols()

    def assemble_features(df: DataFrame) -> DataFrame:
        # Cast to drop the metadata that would make the trees treat bins as unordered categories.
        ordinal_bins = {name: F.col(name).cast("int") for name in bin_cols}
        return build_assembler(bin_cols).transform(
            bucketizer.transform(df).withColumns(ordinal_bins)
        )

    model = estimator.fit(assemble_features(train_df))
    return model.transform(assemble_features(examples_df.filter(is_test)))


def next_delay(windows: DataFrame) -> DataFrame:
    """Return the forecast and actual delay for the next window.

    The target is the change in asinh-transformed delay. Like a log transform, asinh compresses the
    long tail so the model generalizes across short and long roads, but it also accepts negatives.
    """
    scaled_delay = F.asinh(F.col(DELAY_LABEL) / 10)
    delta_steps = F.round(
        (F.asinh(F.col("next_delay_seconds") / 10) - scaled_delay) * _LABEL_STEPS
    )
    label = delta_steps / _LABEL_STEPS
    return _predict_test_period(
        windows, RandomForestRegressor(seed=SEED, **FOREST_PARAMS), label
    ).select(
        *WINDOW_KEY,
        F.col(DELAY_LABEL).alias("current_delay_seconds"),
        "next_delay_seconds",
        (10 * F.sinh(scaled_delay + F.col("prediction"))).alias(
            "forecast_delay_seconds"
        ),
    )


def next_condition(windows: DataFrame) -> DataFrame:
    """Return the forecast and actual traffic condition for the next window."""
    label = _condition_index(F.col("next_condition"))
    return _predict_test_period(
        windows, RandomForestClassifier(seed=SEED, **FOREST_PARAMS), label
    ).select(
        *WINDOW_KEY,
        window_condition().alias("current_condition"),
        "next_condition",
        F.lit(_CONDITIONS)[F.col("prediction").cast("int")].alias("forecast_condition"),
    )
