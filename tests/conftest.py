"""Shared fixtures for Spark sessions, sample data directories and warehouses."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from rolemill.operators.skew import HOT_ROWS_SETTING
from rolemill.schemas import Table
from rolemill.session import build_session
from rolemill.sources.inputs import open_tables
from rolemill.sources.warehouse import Warehouse
from tests.rows import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
        "spark.driver.memory": "6g",
        # Disable isolation so sessions and streams share Spark's compiled code.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("rolemill-tests", "local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def cluster_like(spark: SparkSession) -> SparkSession:
    """Return a session with no auto-broadcast, a low skew threshold and a non-UTC time zone."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(HOT_ROWS_SETTING, "5")
    session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    return session


def _sample_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _sample_path("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    return _sample_path("sf0.1")


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def large_warehouse(spark: SparkSession, sample_dir: str, tmp_path: Path) -> Warehouse:
    """Return a warehouse of the sample tables, with auto-broadcast off to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    tables = open_tables(session, sample_dir)
    new_warehouse = Warehouse(session, str(tmp_path / "large"))
    new_warehouse.copy_from(tables, *tables.names())
    return new_warehouse


@pytest.fixture
def stocked(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[[dict[Table, list[dict]]], Warehouse]:
    """Return a factory that creates a warehouse seeded with the given rows."""

    def create_warehouse(tables: dict[Table, list[dict]]) -> Warehouse:
        base_dir = tmp_path_factory.mktemp("stocked")
        new_warehouse = Warehouse(spark, str(base_dir / "warehouse"))
        new_warehouse.copy_from(
            open_tables(spark, write_tables(base_dir / "exports", tables)), *tables
        )
        return new_warehouse

    return create_warehouse
