"""Distribution drift between training and live features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailback.functions.metrics import round_for_comparison
from tailback.operators.groups import union_with_label
from tailback.operators.ordered import Ordered, running_sum, total
from tailback.sources.tables import create_small_dataframe


def _build_histogram(
    training_df: DataFrame, live_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Count and sum each dataset's values, grouped by column and rounded value."""
    numeric_cols = [F.col(name).cast("double") for name in columns]
    datasets = {
        "training": training_df.select(*numeric_cols),
        "live": live_df.select(*numeric_cols),
    }
    values_by_side = {
        side: F.when(F.col("side") == side, F.col("value")) for side in datasets
    }
    return (
        union_with_label("side", datasets)
        .unpivot("side", list(columns), "column_name", "value")
        .groupBy("column_name", round_for_comparison("value").alias("rounded"))
        .agg(
            *(
                F.count(value).alias(f"{side}_count")
                for side, value in values_by_side.items()
            ),
            *(
                F.sum(value).alias(f"{side}_sum")
                for side, value in values_by_side.items()
            ),
        )
    )


def compute_distribution_drift(
    training_df: DataFrame, live_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return each dataset's count and mean and the exact Kolmogorov-Smirnov distance per column."""
    cumulative = Ordered.by(
        _build_histogram(training_df, live_df, columns), ["column_name"], ["rounded"]
    ).scan(
        training_so_far=running_sum(F.col("training_count")),
        training_rows=total(F.col("training_count")),
        live_so_far=running_sum(F.col("live_count")),
        live_rows=total(F.col("live_count")),
    )
    training_cdf = F.try_divide("training_so_far", "training_rows")
    live_cdf = F.try_divide("live_so_far", "live_rows")
    drift_df = cumulative.rows.groupBy("column_name", "training_rows", "live_rows").agg(
        F.try_divide(F.sum("training_sum"), "training_rows").alias("training_mean"),
        F.try_divide(F.sum("live_sum"), "live_rows").alias("live_mean"),
        F.max(F.abs(training_cdf - live_cdf)).alias("ks_distance"),
    )
    # Include every requested column in the result, even if both datasets are empty.
    columns_df = create_small_dataframe(
        live_df.sparkSession, [(name,) for name in columns], "column_name string"
    )
    return columns_df.join(drift_df, "column_name", "left").fillna(
        0, ["training_rows", "live_rows"]
    )
