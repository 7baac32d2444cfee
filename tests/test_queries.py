"""Tests that every query expressible in SQL matches its reference SQL on sample, edge-case and empty tables."""

import re
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from proofsheet.queries.registry import QUERIES
from tests.support.tables import to_multiset, run_sql


def _get_reference_sql(query):
    module_name = f"{query.__module__}_sql"
    return (
        getattr(import_module(module_name), query.__name__.upper(), None)
        if find_spec(module_name)
        else None
    )


REFERENCE_SQL = {
    name: sql for name, query in QUERIES.items() if (sql := _get_reference_sql(query))
}
FOLDER_FIXTURES = ["sample_folder", "awkward_folder", "empty_folder"]


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield a future per selected case. Cases run in a thread pool because one small query cannot use all the cores."""

    def run_query(name, folder):
        df = QUERIES[name](spark, folder)
        return (
            df.columns,
            df.collect(),
            df._jdf.queryExecution().executedPlan().toString(),
        )

    cases = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["name"], case["folder"]): pool.submit(
                run_query, case["name"], request.getfixturevalue(case["folder"])
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", FOLDER_FIXTURES)
@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_query_matches_reference_sql(request, results, name, folder):
    expected_columns, expected_rows = run_sql(
        REFERENCE_SQL[name], request.getfixturevalue(folder)
    )
    columns, rows, plan = results[name, folder].result()

    assert expected_rows or folder == "empty_folder", "an empty result proves nothing"
    assert columns == expected_columns
    assert to_multiset(rows) == to_multiset(expected_rows)
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)


@pytest.mark.parametrize("folder", ["empty_folder"])
@pytest.mark.parametrize(
    "name",
    [
        name
        for name in QUERIES
        if name not in REFERENCE_SQL and name != "approx_column_profile"
    ],
)
def test_queries_without_reference_sql_handle_empty_tables(results, name, folder):
    _, rows, _ = results[name, folder].result()
    assert rows == ([("(intercept)", 0, None)] if name == "fit_term_weights" else [])
