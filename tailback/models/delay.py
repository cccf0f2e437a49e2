"""Gradient-boosted tree model that predicts a window's mean delay from its speed features.

Predictions apply to the same window as the features. For next-window predictions, see `forecast`.
"""

import math
import operator
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.feature import Bucketizer
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tailback.features.table import read_validated_table, training_rows
from tailback.functions.conditions import window_condition
from tailback.functions.metrics import is_number
from tailback.models import versions
from tailback.models.fitting import (
    SEED,
    FEATURES_COL,
    build_assembler,
    build_quantile_bucketizer,
)
from tailback.operators.lineage import materialize, materialize_with_count
from tailback.schemas import DELAY_INPUTS, DELAY_LABEL

PREDICTION_COL = "predicted_delay_seconds"
VERSION_COL = "model_version"
NUM_BINS = 32
REPORT_DECIMALS = 2

_CELLS_PER_PARTITION = 50_000


@dataclass(frozen=True)
class BoostingParams:
    """Gradient boosting hyperparameters. The loss is always squared error."""

    trees: int = 20
    max_depth: int = 5
    step_size: float = 0.1


@dataclass(frozen=True)
class DelayModel:
    """A fitted pipeline of bucketizer, vector assembler and GBT. `version` is 0 until saved."""

    pipeline: PipelineModel
    version: int = 0

    @classmethod
    def fit(
        cls, rows: DataFrame, params: BoostingParams = BoostingParams()
    ) -> "DelayModel":
        """Fit on all of `rows`, which must have no missing features or labels."""
        return TrainingCells.of(rows).fit(params)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "DelayModel":
        """Load the most recently saved model from `model_dir`."""
        return cls(*versions.load_current(spark, model_dir))

    def save(self, spark: SparkSession, model_dir: str) -> "DelayModel":
        """Save the model, including its feature order, as the current version."""
        return replace(
            self, version=versions.save_as_current(spark, model_dir, self.pipeline)
        )

    @property
    def ensemble(self) -> GBTRegressionModel:
        """The fitted GBT stage of the pipeline."""
        return self.pipeline.stages[-1]

    def vectors(self, features: DataFrame) -> DataFrame:
        """Add the binned feature vector to scorable rows."""
        return PipelineModel(self.pipeline.stages[:-1]).transform(features)

    def score(self, features: DataFrame) -> DataFrame:
        """Add predictions to a batch or streaming DataFrame of scorable rows."""
        return self.pipeline.transform(features).select(
            *features.columns, PREDICTION_COL
        )


@dataclass(frozen=True)
class TrainingCells:
    """Training data aggregated into one weighted row (cell) per combination of feature bins.

    Trees split only on bin indices, and squared error needs only the row count and mean label of
    each cell, so training on cells produces the same trees as training on the original rows.
    Boosting makes one pass per tree and level, but over at most `NUM_BINS ** 5` cells regardless
    of history length. The original rows are scanned twice.
    """

    bins: Bucketizer
    cells: DataFrame

    @classmethod
    def of(cls, rows: DataFrame) -> "TrainingCells":
        """Aggregate all of `rows`, which must have no missing features or labels, into cells."""
        bucketizer = build_quantile_bucketizer(rows, DELAY_INPUTS, NUM_BINS)
        bin_cols = bucketizer.getOutputCols()
        # Cast to drop the metadata that would make the trees treat bins as unordered categories.
        ordinal_bins = [F.col(name).cast("int").alias(name) for name in bin_cols]
        # Single precision masks summation-order differences, keeping the trees reproducible.
        label = F.avg(DELAY_LABEL).cast("float").alias(DELAY_LABEL)
        cells, num_cells = materialize_with_count(
            bucketizer.transform(rows)
            .groupBy(*ordinal_bins)
            .agg(label, F.count("*").alias("weight"))
        )
        if num_cells == 0:
            raise ValueError("The delay model needs at least one complete feature row.")
        # Partitioning and row order depend only on the data, so every cluster fits the same trees.
        partitioned_df = cells.repartition(
            math.ceil(num_cells / _CELLS_PER_PARTITION), *bin_cols
        )
        assembled_df = build_assembler(bin_cols).transform(
            partitioned_df.sortWithinPartitions(*bin_cols)
        )
        return cls(
            bucketizer,
            materialize(assembled_df.select(FEATURES_COL, DELAY_LABEL, "weight")),
        )

    def fit(self, params: BoostingParams) -> DelayModel:
        """Fit a model with the given hyperparameters."""
        regressor = GBTRegressor(
            labelCol=DELAY_LABEL,
            weightCol="weight",
            predictionCol=PREDICTION_COL,
            maxIter=params.trees,
            maxDepth=params.max_depth,
            stepSize=params.step_size,
            maxBins=NUM_BINS,
            seed=SEED,
        )
        stages = [
            self.bins,
            build_assembler(self.bins.getOutputCols()),
            regressor.fit(self.cells),
        ]
        return DelayModel(PipelineModel(stages))


def train(
    spark: SparkSession,
    feature_dir: str,
    model_dir: str,
    params: BoostingParams = BoostingParams(),
) -> DelayModel:
    """Fit the model on all complete rows of the feature table, and save it."""
    rows = training_rows(read_validated_table(spark, feature_dir))
    return DelayModel.fit(rows, params).save(spark, model_dir)


def is_scorable() -> Column:
    """Return a predicate for rows with a valid number in every model feature."""
    return reduce(operator.and_, (is_number(name) for name in DELAY_INPUTS))


def build_prediction_report(scored_df: DataFrame) -> DataFrame:
    """Format scored windows with a traffic condition and metrics rounded to two decimals."""

    def round_metric(name: str) -> Column:
        return F.round(name, REPORT_DECIMALS)

    report_cols = {
        "location": F.col("point"),
        "window_start": F.col("window_start"),
        "window_end": F.col("window_end"),
        "avg_congestion_10min": round_metric("avg_congestion_10min"),
        "traffic_condition": window_condition(),
        "actual_avg_delay_seconds": round_metric(DELAY_LABEL),
        PREDICTION_COL: round_metric(PREDICTION_COL),
    }
    return scored_df.select(*(expr.alias(name) for name, expr in report_cols.items()))
