import os
from pathlib import Path

import pytest

from tests.awkward import write_edge_case_tables, write_empty_tables
from tests.support import LARGE_DATA_CONF, MessageLogFixture
from tiffin.session import build_session, default_settings
from tiffin.sources.messages import ArchiveSource, StartPosition
from tiffin.streaming.runtime import AVAILABLE_NOW, StreamConfig


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        # The tests compile many short-lived queries, so the C1 JIT compiler is sufficient.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Use a large, fractional-hour UTC offset to expose dependencies on the session time zone.
        "spark.sql.session.timeZone": "Australia/Adelaide",
    }
    session = build_session("tiffin-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


def _get_test_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale}", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def sample_tables() -> str:
    return _get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_tables() -> str:
    return _get_test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    write_empty_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def as_if_large(spark):
    with default_settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture
def archive(tmp_path) -> MessageLogFixture:
    return MessageLogFixture(tmp_path / "log")


@pytest.fixture
def setup(archive, tmp_path) -> StreamConfig:
    source = ArchiveSource(str(archive.path), StartPosition.EARLIEST)
    return StreamConfig(
        source, str(tmp_path / "out"), str(tmp_path / "checkpoints"), AVAILABLE_NOW
    )
