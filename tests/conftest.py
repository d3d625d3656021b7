"""Shared pytest fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from pulsemend.session import LARGE_GROUP_ROWS_CONF, build_session, temporary_settings
from tests.awkward import make_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.retainedExecutions": "10",
        },
    )
    session.sparkContext.setLogLevel("FATAL")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """Return the directory containing ``sf0.001``, ``sf0.01`` and ``sf0.1``."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["ordinary", "awkward", "empty"])
def any_data_dir(request: pytest.FixtureRequest) -> str:
    if request.param == "ordinary":
        return f"{request.getfixturevalue('data_root')}/sf0.01"
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(params=["small groups", "large groups"])
def either_path(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    """Run a test twice: with the default large-group threshold, and with a threshold of 3 rows."""
    overrides = {LARGE_GROUP_ROWS_CONF: 3} if request.param == "large groups" else {}
    with temporary_settings(spark, overrides):
        yield


@pytest.fixture
def meter(spark):
    """Return an accumulator and a function that instruments a DataFrame to count rows read."""
    rows_read = spark.sparkContext.accumulator(0)

    @F.arrow_udf("boolean")
    def count_rows(ids: pa.Array) -> pa.Array:
        rows_read.add(len(ids))
        return pa.repeat(True, len(ids))

    return rows_read, lambda df: df.filter(count_rows.asNondeterministic()("id"))
