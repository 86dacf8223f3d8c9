"""Shared Spark session and ledger fixtures."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from shareledger.operators.ordered import MIN_SEGMENT_ROWS
from tests.ledgers import WORKED_EXAMPLE, edge_case_tables
from tests.support import make_ledger, settings, write_ledger


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Use a time zone with DST to catch expressions that depend on the session time zone.
        .config("spark.sql.session.timeZone", "America/New_York")
        # The tests run thousands of tiny queries; these settings remove most per-query overhead.
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.sql.ui.explainMode", "simple")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """The folder that holds the sample ledgers `sf0.001`, `sf0.01` and `sf0.1`."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample ledgers",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def example(spark):
    return make_ledger(spark, **WORKED_EXAMPLE)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_ledger(tmp_path_factory.mktemp("awkward"), **edge_case_tables(seed=1))


@pytest.fixture
def tiny_segments(spark):
    """Force small groups to be split into segments, which normally happens only to huge ones."""
    with settings(spark, {MIN_SEGMENT_ROWS: 2}):
        yield
