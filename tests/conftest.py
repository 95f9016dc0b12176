import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from fleetpulse.sources.store import Store
from tests.awkward import generate_edge_case_tables
from tests.builders import INPUT_TABLES, append_table_file

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a local session that retries failed tasks, as a cluster would.

    The session time zone has a fractional-hour UTC offset to verify that results do not depend on it.
    """
    session = (
        SparkSession.builder.master("local[*, 2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.driver.memory", "4g")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        )
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def typical() -> str:
    """Return the path to a dataset of typical traffic."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("Set TEST_DATA_DIR to the folder that holds the dataset sf0.01.")
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    dataset_dir = tmp_path_factory.mktemp("awkward")
    for table, rows in generate_edge_case_tables().items():
        for part in range(2):
            append_table_file(dataset_dir, table, rows[part::2])
    return str(dataset_dir)


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    dataset_dir = tmp_path_factory.mktemp("empty")
    for table in INPUT_TABLES:
        append_table_file(dataset_dir, table, [])
    return str(dataset_dir)


@pytest.fixture(params=["typical", "awkward", "empty"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))
