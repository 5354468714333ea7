import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from footing.operators.skew import MIN_SLICE_ROWS_CONF
from footing.session import build_session, session_settings
from footing.sources.sinks import FolderSink
from footing.streaming.runner import RunSettings
from tests.odd_tables import make_edge_case_tables
from tests.records import FakeTopic, write_data_dir

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        "footing-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # No test runs long enough to benefit from the JVM's optimising JIT compiler.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
            ),
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    yield session
    session.stop()


@pytest.fixture
def small_slices(spark) -> Iterator[None]:
    """Lower the skew threshold so that a few rows are enough to make a key hot."""
    with session_settings(spark, {MIN_SLICE_ROWS_CONF: "5"}):
        yield


@pytest.fixture(scope="session")
def recorded_data() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory) -> str:
    return write_data_dir(tmp_path_factory.mktemp("odd"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return write_data_dir(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def scores(tmp_path) -> FakeTopic:
    return FakeTopic(tmp_path / "scores")


@pytest.fixture
def changes(tmp_path) -> FakeTopic:
    return FakeTopic(tmp_path / "changes")


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def sink(output) -> FolderSink:
    return FolderSink(output)


@pytest.fixture
def settings(tmp_path) -> RunSettings:
    return RunSettings(
        str(tmp_path / "checkpoint"), state_on_disk=False, state_partitions=1
    )
