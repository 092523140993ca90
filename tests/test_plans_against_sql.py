"""Verify that each catalog query with a reference SQL statement returns the same rows as that statement."""

import sys
from concurrent.futures import ThreadPoolExecutor

import pytest

from clickrank.plans.catalog import QUERIES
from tests.support import connect_duckdb

REFERENCE_SQL = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None)
    )
}


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield futures for the selected queries, run concurrently because small Spark jobs leave most cores idle."""
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    data_dirs = {
        params["data"]: request.getfixturevalue(params["data"])
        for params in selected_params
    }

    def run_query(name, data):
        return QUERIES[name](spark, data_dirs[data]).toArrow()

    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (params["name"], params["data"]): pool.submit(run_query, **params)
        for params in selected_params
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", REFERENCE_SQL)
@pytest.mark.parametrize("data", ["shop_data", "awkward_data"])
def test_query_matches_reference_sql(request, results, data, name):
    conn = connect_duckdb(request.getfixturevalue(data))
    conn.register("result", results[name, data].result())
    actual = conn.sql("SELECT * FROM result ORDER BY ALL")
    expected = conn.sql(f"SELECT * FROM ({REFERENCE_SQL[name]}) ORDER BY ALL")

    assert (actual.columns, actual.types) == (expected.columns, expected.types)
    expected_rows = expected.fetchall()
    assert expected_rows
    assert actual.fetchall() == [
        tuple(
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in row
        )
        for row in expected_rows
    ]
