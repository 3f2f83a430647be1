"""Shared fixtures: the Spark session, the sample data directory, and a DuckDB connection to the sample tables."""

from __future__ import annotations

import os
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import SparkSession

from tallygraph.session import RECOMMENDED_SETTINGS
from tallygraph.storage import scratch_scope
from tests.helpers import create_duckdb_connection


def pytest_collection_modifyitems(items):
    for item in items:
        if "data_dir" in item.fixturenames:
            item.add_marker(pytest.mark.samples)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        **RECOMMENDED_SETTINGS,
        "spark.driver.memory": "4g",
        # Query planning dominates on tiny inputs, where the optimising JIT compiler costs more than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
        # Allow two attempts per task so that tests can inject a task failure.
        "spark.master": "local[*, 2]",
    }
    session = SparkSession.builder.config(map=spark_conf).getOrCreate()
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(temp_dir / "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(autouse=True)
def _tidy_scratch_files():
    with scratch_scope():
        yield


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the path to the smallest sample dataset whose topic fills several batches."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name a folder of sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def sql(data_dir) -> duckdb.DuckDBPyConnection:
    return create_duckdb_connection(data_dir)
