"""Shared fixtures for the Spark session and test datasets."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests import awkward
from tidelog.operators.segments import SEGMENT_ROWS_SETTING
from tidelog.scratch import SHARED_DIR_SETTING
from tidelog.session import build_session, session_settings
from tidelog.sources.folder import Folder

# Datasets for end-to-end job tests: "awkward", "empty", or a directory under TEST_DATA_DIR.
TABLES = os.environ.get("TEST_TABLES", "sf0.001,awkward").split(",")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the time zone, so use one with a half-hour offset and DST.
        "spark.sql.session.timeZone": "America/St_Johns",
        SHARED_DIR_SETTING: str(tmp_path_factory.getbasetemp() / "shared"),
    }
    # Retry failed tasks once to mimic a cluster.
    session = build_session("tidelog-tests", "local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def folder(spark: SparkSession, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path))


@pytest.fixture
def tiny_segments(spark: SparkSession) -> Iterator[None]:
    """Lower the hot-key threshold to 12 rows."""
    with session_settings(spark, {SEGMENT_ROWS_SETTING: "12"}):
        yield


@pytest.fixture(params=["whole keys", "split keys"])
def either_plan(request: pytest.FixtureRequest) -> None:
    """Run a test both with and without hot-key splitting."""
    if request.param == "split keys":
        request.getfixturevalue("tiny_segments")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return awkward.write_tables(tmp_path_factory.mktemp("awkward"), rows=600)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return awkward.write_tables(tmp_path_factory.mktemp("empty"), rows=0)


@pytest.fixture(params=TABLES)
def data_dir(request: pytest.FixtureRequest) -> str:
    """Return each dataset's directory in turn. Hot keys are split for the "awkward" dataset."""
    if request.param == "awkward":
        request.getfixturevalue("tiny_segments")
    if request.param in ("awkward", "empty"):
        return request.getfixturevalue(f"{request.param}_dir")
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)
