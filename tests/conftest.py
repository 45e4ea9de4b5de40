"""Shared pytest fixtures for Spark sessions and data snapshots."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from nightledger.limits import BROADCAST_ROWS, SEARCH_HOPS, TASK_ROWS
from nightledger.runtime import build_session
from nightledger.sources.landing import LandingZone
from nightledger.sources.warehouse import Warehouse
from tests.snapshots import EdgeCaseBankGenerator, write_snapshot
from tests.support import create_session


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def large_plans(spark: SparkSession) -> SparkSession:
    """Return a session that forces the large-data and skew code paths on small inputs, in a time zone with DST."""
    return create_session(
        spark,
        {
            TASK_ROWS.setting: 10,
            BROADCAST_ROWS.setting: 0,
            SEARCH_HOPS.setting: 2,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.session.timeZone": "America/New_York",
        },
    )


@pytest.fixture(scope="session")
def sample_snapshot() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_snapshot(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_snapshot(
        tmp_path_factory.mktemp("awkward"), EdgeCaseBankGenerator().tables()
    )


@pytest.fixture(scope="session")
def empty_snapshot(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_snapshot(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def zone(spark: SparkSession, tmp_path: Path) -> LandingZone:
    return LandingZone(spark, str(tmp_path / "landing"), str(tmp_path / "archive"))
