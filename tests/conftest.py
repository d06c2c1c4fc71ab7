"""Shared fixtures for the Spark session and input data directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from hyphae.session import build_session, scoped_settings
from hyphae.sources.outputs import Workspace
from tests.odd_tables import make_edge_case_tables
from tests.support import LARGE_DATA_SETTINGS, append_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "4",
        # Results must not depend on the session time zone, so test with an unusual one.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        # Checksum files would double the number of small files that the tests create.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        # On tiny tables, JIT-optimising the generated code takes longer than running it.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


def sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def small_dir() -> str:
    return sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    input_dir = tmp_path_factory.mktemp("odd")
    for table_name, rows in make_edge_case_tables().items():
        append_rows(input_dir, table_name, rows)
    return str(input_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory in which all tables are empty except the saved models."""
    input_dir = tmp_path_factory.mktemp("empty")
    for table_name, rows in make_edge_case_tables().items():
        append_rows(
            input_dir, table_name, rows if table_name.startswith("model_") else []
        )
    return str(input_dir)


@pytest.fixture
def data_dir(tmp_path: Path) -> Path:
    """Return a per-test directory for input tables."""
    return tmp_path / "data"


@pytest.fixture
def out(spark: SparkSession, tmp_path: Path) -> Workspace:
    """Return a per-test output workspace."""
    return Workspace(spark, tmp_path / "out")


@pytest.fixture
def as_on_large_data(spark: SparkSession) -> Iterator[None]:
    with scoped_settings(spark, LARGE_DATA_SETTINGS):
        yield
