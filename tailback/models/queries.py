"""Training, evaluation and forecasting queries over a data directory's feature history."""

from pyspark.sql import DataFrame, SparkSession

from tailback.features.queries import read_stored_windows, training_set
from tailback.models import delay, evaluation, forecast, profiles
from tailback.session import new_work_folder
from tailback.sources import dataset


def _train_and_reload_model(spark: SparkSession, data_dir: str) -> delay.DelayModel:
    """Train and save the model, then reload it as a scoring job would."""
    model_dir = new_work_folder(spark, "delay-model")
    delay.train(spark, dataset.history_path(data_dir), model_dir)
    return delay.DelayModel.load(spark, model_dir)


def train_delay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the delay model, and return its prediction for every training row."""
    scored_df = _train_and_reload_model(spark, data_dir).score(
        training_set(spark, data_dir)
    )
    return scored_df.withColumnRenamed(delay.PREDICTION_COL, "fitted_delay_seconds")


def delay_model_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the last three days with a model trained on earlier days, and save error metrics."""
    predictions = evaluation.predict_holdout(training_set(spark, data_dir))
    evaluation.holdout_errors(predictions).write.json(
        new_work_folder(spark, "holdout-errors")
    )
    return predictions


def delay_model_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the errors of six delay model sizes on the last three days, and save the best model."""
    return evaluation.tune(
        training_set(spark, data_dir), new_work_folder(spark, "delay-model")
    )


def delay_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the delay model, and return its feature importances."""
    return evaluation.compute_feature_importance(
        _train_and_reload_model(spark, data_dir), training_set(spark, data_dir)
    )


def delay_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each road's forecast and actual delay ten minutes ahead, for the last three days."""
    return forecast.next_delay(read_stored_windows(spark, data_dir))


def condition_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each road's forecast and actual condition ten minutes ahead, for the last three days."""
    return forecast.next_condition(read_stored_windows(spark, data_dir))


def point_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group roads into four clusters by their daily congestion profile."""
    return profiles.cluster_profiles(
        profiles.build_congestion_profiles(read_stored_windows(spark, data_dir))
    )
