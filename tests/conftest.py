import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from tailback.plans.catalog import get_all_queries
from tailback.session import RECOMMENDED_SETTINGS
from tests import awkward


@pytest.fixture(scope="session")
def spark():
    settings = RECOMMENDED_SETTINGS | {
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "2g",
        # Hundreds of tiny jobs run faster with small buffers and the optimizing JIT compiler off.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=300m",
        "spark.buffer.pageSize": "1m",
        "spark.broadcast.blockSize": "256k",
        "spark.sql.shuffle.partitions": "8",
        # Keep small inputs in multiple partitions so that tests exercise partition boundaries.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b",
        # An unusual UTC offset exposes any date logic that does not use UTC.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = SparkSession.builder.master("local[*]").config(map=settings).getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return awkward.write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session", params=["medium_dir", "awkward_dir"])
def data_dir(request) -> str:
    """Parametrize over a realistic dataset and one with many ties, invalid records and edge cases."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def running_queries(request, spark, data_dir) -> Iterator[dict[str, Future]]:
    """Submit the queries for the module's selected tests and yield their futures by name.

    Queries run concurrently because a single query leaves most cores idle.
    """

    def run_query(name: str) -> pa.Table:
        return get_all_queries()[name](spark, data_dir).toArrow()

    tests = [test for test in request.session.items if test.module is request.module]
    query_names = [
        test.callspec.params["query"] for test in tests if "result" in test.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(run_query, name) for name in dict.fromkeys(query_names)
        }
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(running_queries, query) -> pa.Table:
    """Return the result of running the catalog query named by `query` on `data_dir`."""
    return running_queries[query].result()
