"""Compare each query that has reference SQL against it, across datasets and session settings."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from pulsemend.cli import get_named_queries
from pulsemend.session import (
    BROADCAST_BYTES_CONF,
    LARGE_GROUP_ROWS_CONF,
    temporary_settings,
)
from tests.awkward import make_extreme_tables, make_null_tables
from tests.support import assert_same_table, run_sql, write_tables

AREAS = ("cleaning", "history", "ingest", "repair", "store", "monitoring", "steps")
QUERIES = get_named_queries()
STATEMENTS = {
    name.lower(): sql
    for area in AREAS
    for name, sql in vars(import_module(f"pulsemend.plans.{area}_sql")).items()
    if name.isupper() and name.lower() in QUERIES
}

# Spark session settings for each test dataset.
SETTINGS = {
    "ordinary": {},
    "awkward": {
        LARGE_GROUP_ROWS_CONF: 12,
        BROADCAST_BYTES_CONF: 0,
        "spark.sql.session.timeZone": "America/New_York",
    },
    "extreme": {},
    "hollow": {"spark.sql.ansi.enabled": False, "spark.sql.adaptive.enabled": False},
    "empty": {},
}


@pytest.fixture(scope="module")
def results(request, spark, data_root, awkward_dir, empty_dir, tmp_path_factory):
    """Yield (actual, expected) futures by test name; these small jobs can run concurrently."""
    data_dirs = {
        "ordinary": f"{data_root}/sf0.01",
        "awkward": awkward_dir,
        "extreme": write_tables(
            tmp_path_factory.mktemp("extreme"), **make_extreme_tables()
        ),
        "hollow": write_tables(tmp_path_factory.mktemp("hollow"), **make_null_tables()),
        "empty": empty_dir,
    }

    def run_case(name, tables):
        session = spark.newSession()
        with temporary_settings(session, SETTINGS[tables]):
            actual = QUERIES[name](session, data_dirs[tables]).toArrow()
        return actual, run_sql(STATEMENTS[name], data_dirs[tables])

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        item.name: pool.submit(run_case, **item.callspec.params)
        for item in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", SETTINGS)
@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(request, results, name, tables):
    actual, expected = results[request.node.name].result()
    assert expected.num_rows > 0 or tables not in ("ordinary", "awkward")
    assert_same_table(actual, expected)
