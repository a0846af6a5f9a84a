"""Tests for every named query on realistic, edge-case and empty tables.

Queries with an exact expected result are compared with their DuckDB reference SQL. The others are
validated with the property checks in :mod:`tests.properties`.
"""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from tests.properties import PROPERTY_CHECKS
from tests.support import assert_same_rows, connect_duckdb
from wattshed import duckdb_sql
from wattshed.catalog import QUERIES, get_query_description

DATA_DIR_FIXTURES = ("awkward_dir", "sample_dir", "empty_dir")


@pytest.fixture(scope="module")
def results(request, spark) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected tests' queries concurrently, since a single query leaves most cores idle."""

    def run_query(name: str, data_dir: str) -> pa.Table:
        return QUERIES[name](spark, data_dir).toArrow()

    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["folder"])
        for item in request.session.items
        if item.function is test_query
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (name, folder): pool.submit(run_query, name, request.getfixturevalue(folder))
        for name, folder in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
def test_query(request, results, name, folder):
    result = results[name, folder].result()
    conn = connect_duckdb(request.getfixturevalue(folder))
    if name in PROPERTY_CHECKS:
        conn.register("result", result)
        PROPERTY_CHECKS[name](conn)
    else:
        assert_same_rows(
            result, conn.sql(duckdb_sql.load_statement(name)).to_arrow_table()
        )


def test_each_query_has_description_and_exactly_one_check_type():
    for name in QUERIES:
        assert get_query_description(name)
        assert duckdb_sql.has_statement(name) != (name in PROPERTY_CHECKS), name
