"""Session settings and the shared directory for checkpoints and intermediate tables."""

import tempfile
import threading
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Optimise skewed joins even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Iterative jobs checkpoint every iteration; let Spark delete unreferenced checkpoint files.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column expression slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SETTINGS_LOCK = threading.RLock()


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended settings. spark-submit sets the master and resources."""
    config = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=config).getOrCreate()


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override SQL settings, restoring the previous values on exit."""
    with _SETTINGS_LOCK:
        previous = {key: spark.conf.get(key, None) for key in settings}
        for key, value in settings.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in previous.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the SQL settings that are not already set on the session."""
    with _SETTINGS_LOCK:
        unset = {
            key: value
            for key, value in settings.items()
            if spark.conf.get(key, None) is None
        }
        with changed_settings(spark, unset):
            yield


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, making it the checkpoint directory if unset.

    On a cluster it must be configured in `spark.checkpoint.dir`. Only local sessions may omit it.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach."
            )
        shared_dir = tempfile.mkdtemp(prefix="tailback-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
