"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from spendstar.session import build_session, temporary_settings
from tests.awkward import generate_edge_case_tables
from tests.helpers import LARGE_TABLE_CONF, write_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "3g",
            # The tables are tiny, so the optimizing (C2) JIT compiler is not worth its overhead.
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            # This zone is far from UTC and once skipped a whole day, which exposes time zone dependencies.
            "spark.sql.session.timeZone": "Pacific/Apia",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark):
    """Force the large-table code paths by disabling automatic broadcast joins and partition coalescing."""
    with temporary_settings(spark, LARGE_TABLE_CONF):
        yield


@pytest.fixture(scope="session")
def data_root():
    """The folder that holds the sample data sets sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))
