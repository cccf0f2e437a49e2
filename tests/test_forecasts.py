"""Tests for forecasts on the holdout period and clustering of daily congestion profiles."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tailback.features.queries import read_stored_windows
from tailback.models import forecast, profiles
from tailback.schemas import FEATURES
from tailback.session import changed_settings
from tailback.statements import load_statement
from tests.samples import make_dataframe, window
from tests.support import assert_same_table, for_query, collect_sorted_rows, run_sql

KEY_COLUMNS = ["point", "window_start"]
WINDOW_INTERVAL = pd.Timedelta(minutes=10)


@pytest.fixture(scope="module")
def data_dir(medium_dir) -> str:
    """Use the medium dataset so models are evaluated only on realistic data."""
    return medium_dir


@pytest.fixture(scope="module")
def windows(data_dir) -> pd.DataFrame:
    pdf = run_sql(load_statement("settled_windows"), data_dir).to_pandas()
    ratio = pdf.avg_congestion_10min
    conditions = [pdf.road_closure_flag == 1, ratio < 0.5, ratio < 0.75, ratio < 0.98]
    labels = ["CLOSED", "STAND_STILL", "HEAVY", "MODERATE"]
    return pdf.assign(label=np.select(conditions, labels, "FREE_FLOW"))


@pytest.fixture(scope="module")
def examples(windows) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Return the train/test split. Columns from the next window have the suffix `_next`."""
    next_windows = windows.assign(window_start=windows.window_start - WINDOW_INTERVAL)
    pairs = windows.merge(
        next_windows, on=KEY_COLUMNS, suffixes=("", "_next")
    ).sort_values(KEY_COLUMNS)
    is_holdout = (
        pairs.window_start + WINDOW_INTERVAL
        > windows.window_start.max() - pd.Timedelta(hours=72)
    )
    return pairs[~is_holdout], pairs[is_holdout]


@for_query("delay_forecast")
def test_delay_forecast_outperforms_mean_baseline(examples, result):
    train_pdf, test_pdf = examples
    rows = collect_sorted_rows(result)
    expected = test_pdf[[*KEY_COLUMNS, "avg_delay_10min", "avg_delay_10min_next"]]
    assert [row[:-1] for row in rows] == list(expected.itertuples(index=False))

    model_mae = abs(test_pdf.avg_delay_10min_next - [row[-1] for row in rows]).mean()
    baseline_mae = abs(
        test_pdf.avg_delay_10min_next - train_pdf.avg_delay_10min_next.mean()
    ).mean()
    assert model_mae <= 0.6 * baseline_mae


@for_query("condition_forecast")
def test_condition_forecast_outperforms_majority_class_baseline(examples, result):
    train_pdf, test_pdf = examples
    rows = collect_sorted_rows(result)
    expected = test_pdf[[*KEY_COLUMNS, "label", "label_next"]]
    assert [row[:-1] for row in rows] == list(expected.itertuples(index=False))

    num_correct = (test_pdf.label_next == [row[-1] for row in rows]).sum()
    assert num_correct > (test_pdf.label_next == train_pdf.label_next.mode()[0]).sum()


def test_forecast_does_not_leak_future_data(spark, small_dir):
    windows_df = read_stored_windows(spark, small_dir)
    start_seconds = F.unix_seconds("window_start")
    is_past = (
        start_seconds <= windows_df.agg(F.max(start_seconds)).first()[0] - 26 * 3600
    )
    perturbed_delay = F.when(is_past, F.col("avg_delay_10min")).otherwise(999.0)

    def collect_past_forecasts(windows):
        return (
            forecast.next_delay(windows)
            .where(is_past)
            .drop("next_delay_seconds")
            .toArrow()
        )

    original = collect_past_forecasts(windows_df)
    assert original.num_rows > 0
    assert_same_table(
        collect_past_forecasts(
            windows_df.withColumn("avg_delay_10min", perturbed_delay)
        ),
        original,
    )


def _cluster_congestion_profiles(windows):
    return profiles.cluster_profiles(profiles.build_congestion_profiles(windows))


@pytest.mark.parametrize(
    "fit", [forecast.next_delay, forecast.next_condition, _cluster_congestion_profiles]
)
def test_fit_is_independent_of_shuffle_partition_count(spark, large_dir, fit):
    def fit_with_partitions(num_partitions: int):
        with changed_settings(
            spark, {"spark.sql.shuffle.partitions": str(num_partitions)}
        ):
            return fit(read_stored_windows(spark, large_dir)).toArrow()

    assert_same_table(fit_with_partitions(2), fit_with_partitions(7))


@for_query("point_profile_clusters")
def test_profile_clusters_are_compact(windows, result):
    point_stats = windows.groupby("point").avg_congestion_10min.agg(["size", "mean"])
    hourly_means = windows.pivot_table(
        "avg_congestion_10min", "hour_of_day", "point"
    ).reindex(range(24))
    vectors = hourly_means.fillna(point_stats["mean"]).T.to_numpy()

    points = result.sort_by("point").to_pandas()

    centroids = np.array(
        [vectors[points.cluster_id == n].mean(axis=0) for n in range(4)]
    )
    distances = np.linalg.norm(vectors[:, None] - centroids, axis=2)
    np.testing.assert_allclose(points[["windows", "mean_congestion"]], point_stats)
    assigned_distances = distances[points.index, points.cluster_id]
    np.testing.assert_allclose(points.centre_distance, assigned_distances, atol=1e-9)
    assert (distances.argmin(axis=1) == points.cluster_id).mean() >= 0.95
    assert (
        np.square(assigned_distances).sum()
        <= 0.75 * np.square(vectors - vectors.mean(axis=0)).sum()
    )


def test_four_distinct_profiles_produce_four_clusters(spark):
    speeds = [30.0] * 40 + [30.001, 30.002, 5.0]
    df = make_dataframe(
        spark, [window(f"road {n}", speed=s) for n, s in enumerate(speeds)], FEATURES
    )
    clustered_df = profiles.cluster_profiles(profiles.build_congestion_profiles(df))
    assert collect_sorted_rows(clustered_df.groupBy("cluster_id").count(), "count") == [
        (1,),
        (1,),
        (1,),
        (40,),
    ]
