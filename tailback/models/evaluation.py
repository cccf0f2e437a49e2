"""Evaluation, hyperparameter tuning and feature importance for the delay model."""

import math
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailback.models.delay import (
    PREDICTION_COL,
    BoostingParams,
    DelayModel,
    TrainingCells,
)
from tailback.models.fitting import in_test_period
from tailback.schemas import DELAY_INPUTS, DELAY_LABEL
from tailback.sources.tables import create_small_dataframe

BASELINE_COL = "baseline_delay_seconds"


def split_by_time(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split into training and test sets, holding out the last three days."""
    is_test = in_test_period(df, F.col("window_start"))
    return df.filter(~is_test), df.filter(is_test)


def _rmse(prediction: Column) -> Column:
    return F.sqrt(F.avg((prediction - F.col(DELAY_LABEL)) ** 2))


def _mae(prediction: Column) -> Column:
    return F.avg(F.abs(prediction - F.col(DELAY_LABEL)))


def predict_holdout(df: DataFrame) -> DataFrame:
    """Fit on the training set and score the test set, with the mean training label as baseline."""
    train_df, test_df = split_by_time(df)
    mean_label = train_df.agg(F.avg(DELAY_LABEL)).first()[0]
    test_df = test_df.withColumn(BASELINE_COL, F.lit(mean_label).cast("double"))
    if mean_label is None:
        return test_df.withColumn(PREDICTION_COL, F.col(BASELINE_COL)).limit(0)
    return DelayModel.fit(train_df).score(test_df)


def holdout_errors(scored_df: DataFrame) -> DataFrame:
    """Return one row with the test row count and the RMSE and MAE of the model and baseline."""
    prediction = F.col(PREDICTION_COL)
    baseline = F.col(BASELINE_COL)
    return scored_df.agg(
        F.count("*").alias("test_rows"),
        _rmse(prediction).alias("model_rmse"),
        _mae(prediction).alias("model_mae"),
        _rmse(baseline).alias("baseline_rmse"),
        _mae(baseline).alias("baseline_mae"),
    )


class _Trial(NamedTuple):
    """A grid search result. Field order defines the ranking: the smallest tuple is the best."""

    test_rmse: float
    trees: int
    max_depth: int
    training_rmse: float


def _rmse_per_iteration(model: DelayModel, df: DataFrame) -> list[float]:
    assembled_df = model.vectors(df).withColumn("weight", F.lit(1.0))
    return [
        math.sqrt(mse)
        for mse in model.ensemble.evaluateEachIteration(assembled_df, "squared")
    ]


def _run_grid_search(
    train_df: DataFrame,
    test_df: DataFrame,
    depths: Sequence[int],
    tree_counts: Sequence[int],
) -> list[_Trial]:
    """Evaluate the grid with one fit per depth, as smaller ensembles are prefixes of the largest."""
    cells = TrainingCells.of(train_df)

    @inheritable_thread_target(train_df.sparkSession)
    def evaluate_depth(depth: int) -> list[_Trial]:
        model = cells.fit(BoostingParams(max(tree_counts), depth))
        test_rmses = _rmse_per_iteration(model, test_df)
        train_rmses = _rmse_per_iteration(model, train_df)
        return [
            _Trial(test_rmses[n - 1], n, depth, train_rmses[n - 1]) for n in tree_counts
        ]

    with ThreadPoolExecutor(len(depths)) as pool:
        return [
            trial for trials in pool.map(evaluate_depth, depths) for trial in trials
        ]


def tune(
    df: DataFrame,
    model_dir: str,
    depths: Sequence[int] = (3, 5, 7),
    tree_counts: Sequence[int] = (10, 20),
) -> DataFrame:
    """Grid-search depth and tree count by test RMSE, then refit the best on all rows and save it."""
    spark = df.sparkSession
    train_df, test_df = split_by_time(df)
    trials = _run_grid_search(train_df, test_df, depths, tree_counts)
    best = min(trials)
    DelayModel.fit(df, BoostingParams(best.trees, best.max_depth)).save(
        spark, model_dir
    )

    train_count, mean_label = train_df.agg(F.count("*"), F.avg(DELAY_LABEL)).first()
    test_count, baseline_rmse = test_df.agg(
        F.count("*"), _rmse(F.lit(mean_label))
    ).first()
    split_stats = train_count, test_count, baseline_rmse
    return create_small_dataframe(
        spark,
        [
            (
                t.max_depth,
                t.trees,
                *split_stats,
                t.training_rmse,
                t.test_rmse,
                t == best,
            )
            for t in trials
        ],
        "max_depth int, trees int, training_rows long, test_rows long, "
        "baseline_rmse double, training_rmse double, test_rmse double, chosen boolean",
    )


def compute_feature_importance(model: DelayModel, df: DataFrame) -> DataFrame:
    """Compute feature importance by split gain and by mean ablation.

    `split_gain_share` is the feature's share of the error reduction across tree splits. Ablation
    replaces the feature with its mean in every row: `mean_effect_seconds` is the mean absolute
    change in the prediction, and `rmse_increase` is the resulting increase in RMSE.
    """
    means = df.agg(*(F.avg(name).alias(name) for name in DELAY_INPUTS)).first()
    feature_names = F.lit(list(DELAY_INPUTS))
    ablated_feature = F.col("input_name")
    ablated_df = (
        model.score(df)
        .withColumnRenamed(PREDICTION_COL, "intact")
        .withColumn("input_name", F.explode(feature_names))
        .withColumns(
            {
                n: F.when(ablated_feature == n, means[n]).otherwise(F.col(n))
                for n in DELAY_INPUTS
            }
        )
    )
    gains = F.map_from_arrays(
        feature_names, F.lit(model.ensemble.featureImportances.toArray().tolist())
    )
    ablated_prediction = F.col(PREDICTION_COL)
    original_prediction = F.col("intact")
    return (
        model.score(ablated_df)
        .groupBy(ablated_feature)
        .agg(
            gains[ablated_feature].alias("split_gain_share"),
            F.avg(F.abs(ablated_prediction - original_prediction)).alias(
                "mean_effect_seconds"
            ),
            (_rmse(ablated_prediction) - _rmse(original_prediction)).alias(
                "rmse_increase"
            ),
        )
    )
