"""Tests for delay model training, persistence, streaming inference and evaluation."""

import math
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.regression import GBTRegressor

from tailback.features.queries import training_set
from tailback.models import evaluation
from tailback.models.delay import (
    PREDICTION_COL,
    BoostingParams,
    DelayModel,
    is_scorable,
)
from tailback.models.fitting import FEATURES_COL
from tailback.schemas import DELAY_INPUTS, DELAY_LABEL, FEATURES
from tailback.sources.dataset import history
from tailback.statements import load_statement
from tailback.streaming.scoring import start_unscorable
from tailback.streaming.sinks import Sink
from tests.samples import write_stream_file, make_dataframe, window
from tests.support import (
    assert_same_rows,
    assert_same_table,
    for_query,
    collect_sorted_rows,
    run_sql,
)

FEATURE_COLUMNS = list(DELAY_INPUTS)
SMALL_BOOSTING_CONFIG = BoostingParams(trees=2, max_depth=3)


def rmse(errors) -> float:
    return math.sqrt(np.mean(np.square(errors)))


def round_to_two_decimals(value: float | None) -> float | None:
    if value is None or math.isnan(value):
        return value
    return float(Decimal(repr(value)).quantize(Decimal("0.01"), ROUND_HALF_UP))


def classify_traffic_condition(row: dict) -> str:
    bounds = {
        "STAND_STILL": 0.5,
        "HEAVY": 0.75,
        "MODERATE": 0.98,
        "FREE_FLOW": math.inf,
    }
    label = next(
        label for label, bound in bounds.items() if row["avg_congestion_10min"] < bound
    )
    return "CLOSED" if row["road_closure_flag"] == 1 else label


@pytest.fixture(scope="module")
def data_dir(medium_dir) -> str:
    """Use the medium dataset so models are evaluated only on realistic data."""
    return medium_dir


@pytest.fixture(scope="module")
def rows(spark, data_dir):
    return training_set(spark, data_dir)


@pytest.fixture(scope="module")
def model(rows):
    """Fit on repartitioned rows, so comparisons with this model also check reproducibility."""
    return DelayModel.fit(rows.repartition(5))


@pytest.fixture(scope="module")
def periods(data_dir) -> tuple[pd.DataFrame, pd.DataFrame]:
    pdf = run_sql(load_statement("training_set"), data_dir).to_pandas()
    is_holdout = pdf.window_start > pdf.window_start.max() - pd.Timedelta(hours=72)
    return pdf[~is_holdout], pdf[is_holdout]


def test_ensemble_has_configured_size_and_depth(model):
    assert model.ensemble.treeWeights == [1.0] + [0.1] * 19
    assert max(tree.depth for tree in model.ensemble.trees) == 5
    assert " in {" not in model.ensemble.toDebugString


@for_query("train_delay_model")
def test_saved_model_outperforms_linear_baseline(rows, model, result):
    assert_same_table(result, model.score(rows).toDF(*result.column_names).toArrow())

    fitted_pdf = result.to_pandas()
    features = fitted_pdf[FEATURE_COLUMNS].assign(intercept=1.0).to_numpy()
    labels = fitted_pdf[DELAY_LABEL]
    linear_predictions = features @ np.linalg.lstsq(features, labels)[0]
    assert rmse(fitted_pdf.fitted_delay_seconds - labels) < rmse(
        linear_predictions - labels
    )
    assert (
        fitted_pdf.groupby(FEATURE_COLUMNS).fitted_delay_seconds.nunique().eq(1).all()
    )


def test_training_on_aggregated_rows_matches_training_on_raw_rows(rows):
    aggregated_model = DelayModel.fit(rows, SMALL_BOOSTING_CONFIG)
    vectors_df = aggregated_model.vectors(rows).withMetadata(FEATURES_COL, {})
    reference_model = GBTRegressor(labelCol=DELAY_LABEL, maxIter=2, maxDepth=3).fit(
        vectors_df
    )
    predictions_df = aggregated_model.ensemble.transform(
        reference_model.transform(vectors_df)
    ).select(PREDICTION_COL, "prediction")
    np.testing.assert_allclose(*predictions_df.toArrow().columns, atol=1e-3)


def test_fit_accepts_single_row_and_rejects_empty_input(spark):
    single_row_df = make_dataframe(spark, [window(speed=20.0)], FEATURES)
    assert collect_sorted_rows(
        DelayModel.fit(single_row_df, SMALL_BOOSTING_CONFIG).score(single_row_df),
        PREDICTION_COL,
    ) == [(60.0,)]
    assert evaluation.predict_holdout(single_row_df).isEmpty()
    with pytest.raises(ValueError, match="at least one complete feature row"):
        DelayModel.fit(single_row_df.limit(0))


def test_load_returns_latest_complete_model_version(spark, tmp_path, rows, model):
    with pytest.raises(FileNotFoundError):
        DelayModel.load(spark, str(tmp_path))
    model.save(spark, str(tmp_path))
    DelayModel.fit(rows, SMALL_BOOSTING_CONFIG).save(spark, str(tmp_path))
    (tmp_path / "3" / "metadata").mkdir(parents=True)

    loaded_model = DelayModel.load(spark, str(tmp_path))

    assert (loaded_model.version, loaded_model.ensemble.getNumTrees) == (
        2,
        SMALL_BOOSTING_CONFIG.trees,
    )
    assert loaded_model.pipeline.stages[0].getInputCols() == FEATURE_COLUMNS


@for_query("predict_delay_stream")
def test_streaming_predictions_match_batch_predictions(spark, data_dir, model, result):
    scored_rows = (
        model.score(history(spark, data_dir).where(is_scorable())).toArrow().to_pylist()
    )
    expected = [
        (
            row["point"],
            row["window_start"],
            row["window_end"],
            round_to_two_decimals(row["avg_congestion_10min"]),
            classify_traffic_condition(row),
            round_to_two_decimals(row[DELAY_LABEL]),
            round_to_two_decimals(row[PREDICTION_COL]),
        )
        for row in scored_rows
    ]
    assert_same_rows(result, expected)


def test_only_rows_with_missing_features_are_quarantined(spark, tmp_path):
    rows = [
        window("null", max_speed_10min=None),
        window("not a number", avg_speed_10min=math.nan),
        window("scorable", avg_delay_10min=None, road_closure_flag=None),
    ]
    write_stream_file(tmp_path / "features", rows, FEATURES)
    sink = Sink.once_under(str(tmp_path))
    start_unscorable(spark, f"{tmp_path}/features", sink).awaitTermination()
    assert collect_sorted_rows(spark.read.parquet(sink.path), "point") == [
        ("not a number",),
        ("null",),
    ]


@for_query("live_delay_stream")
def test_live_stream_scores_finalized_windows(spark, data_dir, model, periods, result):
    windows = result.drop_columns(PREDICTION_COL)
    assert_same_table(
        windows, run_sql(load_statement("finished_window_features"), data_dir)
    )
    assert_same_table(result, model.score(spark.createDataFrame(windows)).toArrow())

    scored_pdf = result.to_pandas()
    mean_label = pd.concat(periods)[DELAY_LABEL].mean()
    labels = scored_pdf[DELAY_LABEL]
    assert (
        abs(scored_pdf[PREDICTION_COL] - labels).mean()
        < abs(mean_label - labels).mean()
    )


@for_query("delay_model_holdout")
def test_holdout_predictions_outperform_mean_baseline(spark, periods, result):
    train_pdf, test_pdf = periods
    predictions_df = spark.createDataFrame(result)
    metrics = evaluation.holdout_errors(predictions_df).first()
    baseline_errors = test_pdf[DELAY_LABEL] - train_pdf[DELAY_LABEL].mean()
    assert metrics.test_rows == len(test_pdf)
    assert metrics.baseline_mae == pytest.approx(abs(baseline_errors).mean())
    assert metrics.baseline_rmse == pytest.approx(rmse(baseline_errors))
    assert metrics.model_mae <= 0.6 * metrics.baseline_mae


@for_query("delay_model_tuning")
def test_tuning_selects_lowest_test_rmse(periods, result):
    trials = result.to_pandas()
    training_rmse = trials.pivot(
        index="max_depth", columns="trees", values="training_rmse"
    )
    (best_trial,) = trials[trials.chosen].itertuples()
    assert (
        list(training_rmse.index) == [3, 5, 7]
        and (training_rmse[20] <= training_rmse[10]).all()
    )
    assert best_trial.test_rmse == trials.test_rmse.min() < best_trial.baseline_rmse
    assert (best_trial.training_rows, best_trial.test_rows) == tuple(map(len, periods))


def test_feature_importance_identifies_only_predictive_feature(spark):
    rows = [window(traffic_events_10min=n, avg_delay_10min=10.0 * n) for n in range(8)]
    df = make_dataframe(spark, rows, FEATURES)
    *other_rows, events_row = collect_sorted_rows(
        evaluation.compute_feature_importance(
            DelayModel.fit(df, SMALL_BOOSTING_CONFIG), df
        )
    )
    assert events_row[:2] == ("traffic_events_10min", 1.0) and min(events_row[2:]) >= 20
    assert [row[1:] for row in other_rows] == [(0.0, 0.0, 0.0)] * 4
