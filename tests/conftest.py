"""Fixtures shared by all tests."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from storetally.runtime import build_session
from storetally.sinks.warehouse import Warehouse
from tests.odd_tables import generate_edge_case_tables
from tests.rows import write_tables

TEST_SETTINGS = {
    "spark.sql.shuffle.partitions": "4",
    # Results must not depend on the session time zone. This one skips an hour for DST on 2025-10-05.
    "spark.sql.session.timeZone": "Australia/Sydney",
    "spark.driver.memory": "8g",
    "spark.ui.showConsoleProgress": "false",
    # Tests run thousands of tiny jobs, whose runtime is dominated by planning and compilation.
    "spark.driver.extraJavaOptions": "-Xms4g -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.retainedExecutions": "10",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    catalog_config = {
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog"))
    }
    # Allow one retry per task, so that tests can simulate a lost executor.
    session = build_session("local[8,2]", TEST_SETTINGS | catalog_config)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory that holds the sample tables at three scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def folders(samples: Path, tmp_path_factory: pytest.TempPathFactory) -> dict[str, str]:
    """Return the input directories for the smallest sample, the edge-case tables and the empty tables."""
    return {
        "sample": str(samples / "sf0.001"),
        "odd": write_tables(
            tmp_path_factory.mktemp("odd"), **generate_edge_case_tables()
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    """Return an empty warehouse that distributes brands across multiple shards."""
    return Warehouse(spark, str(tmp_path / "warehouse"), shards=2)
