import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from ordermill.runner import SESSION_DEFAULTS
from tests.helpers import LARGE_SCALE_CONFIG, configured

_TEST_SESSION = {
    **SESSION_DEFAULTS,
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "6g",
    # Results must not depend on the time zone, so the tests run in one with daylight saving time.
    "spark.sql.session.timeZone": "America/New_York",
    # The test tables are tiny, so fast JVM warm-up matters more than full JIT optimisation.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    "spark.sql.codegen.cache.maxEntries": "5000",
}


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = (
        SparkSession.builder.master("local[*]").config(map=_TEST_SESSION).getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables at several scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(params=["small", "as_if_huge"])
def either_strategy(
    request: pytest.FixtureRequest, spark: SparkSession
) -> Iterator[None]:
    """Run a test twice: with broadcast joins and plain windows, and with the strategies for large, skewed tables."""
    with configured(spark, LARGE_SCALE_CONFIG if request.param == "as_if_huge" else {}):
        yield
