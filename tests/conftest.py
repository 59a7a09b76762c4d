import os
import uuid
from pathlib import Path

import pytest

from statefold.session import build_session
from statefold.sources.table import StateTable

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # Tests are too short to benefit from the JVM's optimising JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "8",
            "spark.default.parallelism": "3",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.sql.debug.maxToStringFields": "100",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def large_scale_spark(spark):
    """Create a session with automatic broadcast joins disabled and a non-UTC time zone."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "4")
    session.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    return session


@pytest.fixture(params=["spark", "large_scale_spark"])
def any_spark(request):
    """Run the test with both sessions, for code whose query plan depends on data size."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def test_data() -> Path:
    """The folder that holds the datasets sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def new_table(spark, tmp_path):
    """Return a factory for consumer tables, each with a unique name and directory."""

    def open_table(**options) -> StateTable:
        name = f"consumers_{uuid.uuid4().hex}"
        return StateTable.open(
            spark, name, str(tmp_path / name), **{"buckets": 2, **options}
        )

    return open_table
