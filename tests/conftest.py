"""Shared fixtures for the Spark session and test tables."""

import os
from pathlib import Path

import pytest

from metercast.session import build_session
from tests.odd_tables import write_with_edge_case_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        # Retry failed tasks once to mimic cluster behavior.
        "spark.master": "local[*,2]",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "3g",
        # Reduce compilation overhead, which exceeds execution time on tiny tables.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    return build_session(settings)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of sample tables at the smallest scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.001"
        )
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def odd_dir(sample_dir, tmp_path_factory) -> str:
    """Return a directory of sample tables extended with handwritten edge-case rows."""
    data_dir = tmp_path_factory.mktemp("odd")
    write_with_edge_case_rows(sample_dir, data_dir)
    return str(data_dir)


@pytest.fixture
def configure(spark):
    """Yield a function that sets session options, and restore the original values after the test."""
    original_conf = {}

    def set_option(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_option
    for key, value in original_conf.items():
        spark.conf.set(key, value)
