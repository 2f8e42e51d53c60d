import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from forumlens.runtime import BLOCK_POSTS, BROADCAST_BYTES, HOT_KEY_ROWS
from tests.awkward_tables import write_edge_case_tables
from tests.support import session_settings


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("forumlens-tests")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # These settings only reduce the fixed overhead of running many small queries.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.ui.explainMode", "simple")
        # Use a large UTC offset to expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(data_dir, tmp_path_factory) -> str:
    """Return a directory containing the standard test tables with edge-case rows appended."""
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(Path(data_dir), output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def small_dir(tmp_path_factory) -> str:
    """Return a directory containing a tenth as many posts as the standard tables, plus the same edge-case rows."""
    output_dir = tmp_path_factory.mktemp("small")
    write_edge_case_tables(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001", output_dir)
    return str(output_dir)


@pytest.fixture
def as_if_large(spark):
    """Return a context manager factory that forces large-input code paths: no broadcasts, salted joins, many tasks."""
    settings = {
        BROADCAST_BYTES: "0",
        HOT_KEY_ROWS: "10",
        BLOCK_POSTS: "20",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    return lambda: session_settings(spark, settings)
