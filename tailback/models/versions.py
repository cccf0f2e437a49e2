"""Versioned model storage, so the current model can be replaced while scoring jobs start and stop.

Each version is a standard Spark ML directory, numbered from 1, and becomes current once its
completion marker is written. Overwriting in place would leave no model at all after a failure.
"""

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from tailback.sources.files import StoredPath

_COMPLETE = "_COMPLETE"


def _list_versions(root: StoredPath) -> list[int]:
    return sorted(int(name) for name in root.names() if name.isdecimal())


def save_as_current(spark: SparkSession, model_dir: str, model: PipelineModel) -> int:
    """Save `model` as the current version and return its version number."""
    root = StoredPath(spark, model_dir)
    version = max(_list_versions(root), default=0) + 1
    version_path = root / str(version)
    model.write().session(spark).save(version_path.address)
    (version_path / _COMPLETE).touch()
    return version


def load_current(spark: SparkSession, model_dir: str) -> tuple[PipelineModel, int]:
    """Return the latest fully saved model and its version number."""
    root = StoredPath(spark, model_dir)
    for version in reversed(_list_versions(root)):
        version_path = root / str(version)
        if (version_path / _COMPLETE).exists():
            return (
                PipelineModel.read().session(spark).load(version_path.address),
                version,
            )
    raise FileNotFoundError(f"No model has been saved to {model_dir}.")
