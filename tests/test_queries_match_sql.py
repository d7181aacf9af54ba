"""Tests that every named query with a SQL equivalent matches its reference SQL result."""

import importlib
import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from citydesk.plans.catalog import get_named_queries
from tests.odd_tables import write_edge_case_tables
from tests.support import assert_same_rows, database, get_physical_plan, write_tables

QUERIES = get_named_queries()
SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := vars(importlib.import_module(f"{query.__module__}_sql")).get(
            name.upper()
        )
    )
}

# One representative query for each lookup, vocabulary and model usage pattern.
QUERIES_WITH_SIZE_CHECKS = [
    "area_overview",
    "check_recorded_areas",
    "map_points",
    "review_predictions",
    "stream_daily_district_counts",
    "upsert_complaint_store",
]


def assert_matches_sql(spark, tables_dir, name):
    expected = database(tables_dir).execute(SQL_STATEMENTS[name])
    actual_df = QUERIES[name](spark, tables_dir)
    assert actual_df.columns == [column[0] for column in expected.description]
    assert_same_rows(actual_df, expected.fetchall())
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(actual_df)
    )


@pytest.fixture(scope="module", params=["sample tables", "odd rows", "empty tables"])
def comparisons(request, spark, tables_dir, smallest_tables_dir, tmp_path_factory):
    """Return a future for each selected query's SQL comparison, keyed by query name.

    The comparisons run concurrently because small queries spend most of their time waiting.
    """
    if request.param == "odd rows":
        tables_dir = write_edge_case_tables(
            tmp_path_factory.mktemp("odd"), smallest_tables_dir
        )
    elif request.param == "empty tables":
        tables_dir = write_tables(tmp_path_factory.mktemp("empty"))
    selected_tests = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    query_names = sorted({item.callspec.params["name"] for item in selected_tests})
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(assert_matches_sql, spark, tables_dir, name)
            for name in query_names
        }


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize("name", QUERIES_WITH_SIZE_CHECKS)
def test_large_lookup_plan_matches_reference_sql(
    spark, tables_dir, nothing_is_small, name
):
    assert_matches_sql(spark, tables_dir, name)
