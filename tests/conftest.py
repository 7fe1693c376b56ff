"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from meterlake.session import build_session
from meterlake.sources.warehouse import Warehouse
from tests.awkward_tables import build_edge_case_rows
from tests.builders import write_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session with one task retry and a DST time zone, which must not affect results."""
    settings = {
        # The tests run thousands of tiny jobs, so the JVM's optimising JIT only adds overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.driver.memory": "3g",
        "spark.sql.shuffle.partitions": 8,
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*,2]", settings)
    context = session.sparkContext
    context.setLogLevel("ERROR")
    if not context.getCheckpointDir():
        context.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    data_dir = str(tmp_path_factory.mktemp("awkward"))
    for table, rows in build_edge_case_rows().items():
        write_table(table.path_in(data_dir), table, rows)
    return data_dir


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    data_dir = str(tmp_path_factory.mktemp("empty"))
    for table in build_edge_case_rows():
        write_table(table.path_in(data_dir), table, [])
    return data_dir
