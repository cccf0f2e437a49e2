"""Lineage truncation using reliable checkpoints that survive executor loss."""

from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tailback.session import get_shared_folder


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared checkpoint directory."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows`, and compute small global aggregates over them in the same pass."""
    observation = Observation()
    metric_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    checkpointed_df = materialize(rows.observe(observation, *metric_exprs))
    return checkpointed_df, observation.get


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `rows`, and count them in the same pass."""
    checkpointed_df, metrics = materialize_with_metrics(rows, count=F.count("*"))
    return checkpointed_df, metrics["count"]
