"""Shared fixtures for the Spark session and input tables."""

import os
from pathlib import Path

import pytest

from tests.odd_tables import write_edge_case_tables
from vitalframe.session import get_spark_session

# The suite runs hundreds of tiny jobs, so compiling and explaining plans costs more than execution.
SMALL_DATA_SPARK_CONF = {
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    ),
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "10",
}

# Shuffle-loss tests need up-to-date stage progress and may fail the same stage repeatedly.
FAULT_TOLERANCE_SPARK_CONF = {
    "spark.ui.liveUpdate.period": "0",
    "spark.stage.maxConsecutiveAttempts": "50",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_spark_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # This time zone has a DST transition on 2025-03-09, which must not shift any reading.
            "spark.sql.session.timeZone": "America/Los_Angeles",
            **SMALL_DATA_SPARK_CONF,
            **FAULT_TOLERANCE_SPARK_CONF,
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def get_test_data_dir(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale_factor}", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def small_tables():
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_tables():
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path)
