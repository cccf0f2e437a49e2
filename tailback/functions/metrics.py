"""Metrics derived from a message's speeds and travel times."""

from pyspark.sql import Column
from pyspark.sql import functions as F

COMPARISON_DECIMALS = 6


def congestion_ratio() -> Column:
    """Return current speed divided by free-flow speed, or null on a null input or zero divisor."""
    return F.try_divide("currentSpeed", "freeFlowSpeed")


def delay_seconds() -> Column:
    """Return current minus free-flow travel time (possibly negative), or null on overflow."""
    return F.try_subtract("currentTravelTime", "freeFlowTravelTime")


def is_number(col_name: str) -> Column:
    """Return true if the column is neither null nor NaN."""
    return F.col(col_name).isNotNull() & ~F.isnan(col_name)


def has_valid_metrics() -> Column:
    """Return true if both speeds and both travel times are present and physically possible."""
    return (
        is_number("currentSpeed")
        & is_number("freeFlowSpeed")
        & (F.col("currentSpeed") >= 0)
        & (F.col("freeFlowSpeed") > 0)
        & (F.col("currentTravelTime") > 0)
        & (F.col("freeFlowTravelTime") > 0)
    )


def weighted_mean(value_col: str, weight_col: str) -> Column:
    """Return a weighted mean aggregate expression, which is null if the weights sum to 0."""
    return F.try_divide(F.sum(F.col(value_col) * F.col(weight_col)), F.sum(weight_col))


def round_for_comparison(mean: Column | str) -> Column:
    """Round a mean so that comparisons do not depend on floating-point summation order."""
    return F.round(mean, COMPARISON_DECIMALS)
