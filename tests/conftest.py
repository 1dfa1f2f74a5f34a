import pytest
from pyspark.sql import SparkSession

from rekindle.session import build_session
from rekindle.sources.folders import Folder
from tests.odd_tables import generate_edge_case_tables
from tests.support import LARGE_DATA_CONF, session_settings, write_tables


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory) -> SparkSession:
    """Create a session that uses a time zone with daylight saving time and retries failed tasks once."""
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path / "out"))


@pytest.fixture
def as_if_large():
    with session_settings(LARGE_DATA_CONF):
        yield


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Write empty tables except for the segment registry, which is configuration and is rejected when empty."""
    return write_tables(
        tmp_path_factory.mktemp("empty"),
        segment_registry=generate_edge_case_tables(seed=1)["segment_registry"],
    )
