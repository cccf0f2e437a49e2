"""Concurrent polling of the road-flow service."""

import sys
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import UTC, datetime
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import urlopen

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tailback.schemas import POLL_RESULT

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

REQUESTS_PER_TASK = 8

Service = Callable[[str], tuple[int | None, str | None]]
"""Maps a point to the response's status code and body. Both are None if there was no response."""


@dataclass(frozen=True)
class HttpService:
    """HTTP client for a `url` with a `{point}` placeholder. The URL may contain an API key."""

    url: str = field(repr=False)
    timeout_seconds: float = 30.0

    def __post_init__(self) -> None:
        if (
            not self.url.startswith(("http://", "https://"))
            or "{point}" not in self.url
        ):
            raise ValueError(
                "The service's address must be an HTTP URL that contains {point}."
            )

    def __call__(self, point: str) -> tuple[int | None, str | None]:
        url = self.url.replace("{point}", quote(point, safe=","))
        try:
            with urlopen(url, timeout=self.timeout_seconds) as response:
                return response.status, response.read().decode(errors="replace")
        except HTTPError as error:
            return error.code, None
        except (OSError, HTTPException):
            return None, None


def read_points(spark: SparkSession, path: str) -> DataFrame:
    """Read the points to poll from text files with one point per line."""
    return spark.read.text(path).toDF("point").where(F.trim("point") != "")


def poll(points: DataFrame, service: Service) -> DataFrame:
    """Call the service for each row's `point`, and add `polled_at`, `status_code` and `body`.

    The work is I/O-bound, so rows are repartitioned across all cores regardless of input size. A
    retried task sends its requests again.
    """
    result_type = to_arrow_type(POLL_RESULT)

    @F.arrow_udf(POLL_RESULT)
    def fetch_responses(batch: pa.Array) -> pa.Array:
        with ThreadPoolExecutor(REQUESTS_PER_TASK) as pool:
            results = pool.map(
                lambda p: (datetime.now(UTC), *service(p)), batch.to_pylist()
            )
            return pa.array(list(results), result_type)

    repartitioned = points.repartition(
        points.sparkSession.sparkContext.defaultParallelism, "point"
    )
    responses = repartitioned.withColumn(
        "answer", fetch_responses.asNondeterministic()("point")
    )
    return responses.select(*points.columns, "answer.*")
