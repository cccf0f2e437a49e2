"""Classify traffic conditions by congestion ratio, where a lower ratio means slower traffic.

Three scales are in use. They are defined separately because their thresholds and label spellings
differ and downstream consumers depend on each as is. New code should use `FEATURE_SCALE`.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

CLOSED = "CLOSED"
FREE_FLOW = "FREE_FLOW"

# Traffic is jammed below these thresholds, for a single reading and a window's mean respectively.
READING_JAM_RATIO = 0.6
WINDOW_JAM_RATIO = 0.75


class Below(NamedTuple):
    """A ratio band with an exclusive upper bound."""

    label: str
    bound: float

    def holds(self, ratio: Column) -> Column:
        return ratio < self.bound


class Within(NamedTuple):
    """A ratio band with inclusive lower and upper bounds."""

    label: str
    low: float
    high: float

    def holds(self, ratio: Column) -> Column:
        return ratio.between(self.low, self.high)


Scale = Sequence[Below | Within]

# Scale for the cleaned stream. It treats a high ratio as heavy traffic and has gaps between bands.
INGEST_SCALE = (
    Within("MODERATE", 0.20, 0.49),
    Within("HEAVY", 0.50, 0.80),
    Within("STAND STILL", 0.81, 1.00),
)
# Scale for individual readings.
FEATURE_SCALE = (Below("STAND STILL", 0.3), Below("HEAVY", 0.6), Below("MODERATE", 0.9))
# Scale for 10-minute windows in prediction reports.
PREDICTION_SCALE = (
    Below("STAND_STILL", 0.5),
    Below("HEAVY", 0.75),
    Below("MODERATE", 0.98),
)


def labels(scale: Scale) -> list[str]:
    """Return all labels that `classify_condition` can produce for this scale."""
    return [CLOSED, *(band.label for band in scale), FREE_FLOW]


def classify_condition(scale: Scale, ratio: Column, is_closed: Column) -> Column:
    """Return `CLOSED` for a closed road, else the first matching band's label, else `FREE_FLOW`."""
    condition = F.when(is_closed, CLOSED)
    for band in scale:
        condition = condition.when(band.holds(ratio), band.label)
    return condition.otherwise(FREE_FLOW)


def reading_condition(scale: Scale = FEATURE_SCALE) -> Column:
    """Classify the traffic condition of a reading."""
    return classify_condition(scale, F.col("congestion_ratio"), F.col("roadClosure"))


def reading_is_jammed() -> Column:
    """Return true if a reading's ratio is below the jam threshold or its road is closed."""
    return F.col("roadClosure") | (F.col("congestion_ratio") < READING_JAM_RATIO)


def window_is_closed() -> Column:
    """Return true if any reading in the window reported a closure."""
    return F.col("road_closure_flag") == 1


def window_is_jammed() -> Column:
    """Return true if the window's mean ratio is below the jam threshold, ignoring closures."""
    return F.col("avg_congestion_10min") < WINDOW_JAM_RATIO


def window_condition() -> Column:
    """Classify the traffic condition of a 10-minute window."""
    return classify_condition(
        PREDICTION_SCALE, F.col("avg_congestion_10min"), window_is_closed()
    )
