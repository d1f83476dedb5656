from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from basketcast.runtime import build_session
from tests import folders


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Provide a session in a time zone far from UTC with daylight saving, to catch time zone dependence."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/Santiago",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.default.parallelism": "4",
        "spark.driver.memory": "4g",
        # On tables this small the JVM's optimising compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def no_broadcast(spark) -> Iterator[None]:
    """Disable automatic broadcast joins."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _get_test_data_path("sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir() -> str:
    return _get_test_data_path("sf0.01")


def _get_test_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample tables {name}",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return folders.write_folder(
        tmp_path_factory.mktemp("awkward"), folders.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def extreme_dir(tmp_path_factory) -> str:
    return folders.write_folder(
        tmp_path_factory.mktemp("extreme"), folders.make_boundary_value_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return folders.write_folder(
        tmp_path_factory.mktemp("empty"), folders.make_empty_tables()
    )


@pytest.fixture(scope="session")
def example_dir(tmp_path_factory) -> str:
    return folders.write_folder(
        tmp_path_factory.mktemp("example"), folders.make_example_tables()
    )


@pytest.fixture(scope="session")
def habit_dir(tmp_path_factory) -> str:
    return folders.write_folder(
        tmp_path_factory.mktemp("habit"), folders.make_learnable_tables()
    )
