from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests.support.awkward import generate_edge_case_tables
from tests.support.data import write_dataset
from tests.support.sessions import SMALL_CHUNK_NO_BROADCAST_CONF, session_with
from tickloom.session import get_spark
from tickloom.sources.store import Store


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # The DST gap on 2024-03-10 exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = get_spark("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def crowded(spark):
    """Return a session that disables broadcasts and treats groups of a few dozen rows as skewed."""
    return session_with(spark, SMALL_CHUNK_NO_BROADCAST_CONF)


@pytest.fixture(params=["whole", "chunked"])
def either_session(request, spark, crowded):
    return spark if request.param == "whole" else crowded


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            returncode=2,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_dataset(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("empty"), {})
