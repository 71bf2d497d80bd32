"""Shared Spark session and dataset fixtures."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from skytally.session import (
    BROADCAST_BYTES,
    DENSE_GROUP_ROWS,
    SKEWED_KEY_ROWS,
    TASK_ROWS,
    local_session,
    overridden,
)


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--data-sets",
        default="sf0.01",
        help="what to compare every query with its SQL on: folders in TEST_DATA_DIR, 'empty' or 'skewed'",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    tmp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        # Retry failed tasks, as a cluster would.
        "spark.master": "local[4,2]",
        "spark.checkpoint.dir": str(tmp_dir / "shared"),
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        # All results are in UTC. Using UTC+05:45 exposes any dependency on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    session = local_session(4, settings)
    session.sparkContext.setLogLevel("FATAL")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(params=["usual_limits", "tiny_limits"])
def either_method(
    request: pytest.FixtureRequest, spark: SparkSession
) -> Iterator[None]:
    """Run a test twice: with the default thresholds, and with low thresholds that force the large-input code paths."""
    low_thresholds = {
        BROADCAST_BYTES.key: 0,
        SKEWED_KEY_ROWS.key: 20,
        DENSE_GROUP_ROWS.key: 5,
        TASK_ROWS.key: 40,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
    }
    with overridden(spark, low_thresholds if request.param == "tiny_limits" else {}):
        yield
