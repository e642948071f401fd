import os
from pathlib import Path

import pytest

from rostrum import Folder, build_session
from rostrum.operators import skew, statements
from tests import awkward_tables
from tests.support import settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    test_settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # The tests run many tiny jobs, on which the JVM's optimizing compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Fail any test that triggers an implicit cross join.
        "spark.sql.crossJoin.enabled": "false",
        # An unusual UTC offset exposes any result that depends on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("local[*]", test_settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("awkward")
    awkward_tables.write(tables_dir)
    return str(tables_dir)


@pytest.fixture(scope="session", params=["sample_dir", "awkward_dir"])
def data_dir(request):
    """Parametrize a test over both input datasets: the generated sample and the handwritten edge cases."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, str(tmp_path / "out"))


@pytest.fixture
def nothing_is_small(spark, monkeypatch):
    """Disable broadcasts and other small-table optimizations to force the large-table code paths."""
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(statements, "MAX_FILTER_VALUES", 0)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
