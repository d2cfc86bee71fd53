"""Check that every query with a SQL equivalent matches DuckDB on typical, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from plumeledger.plans import statements
from plumeledger.plans.catalog import QUERIES
from plumeledger.sources.extracts import SCHEMAS
from tests.odd_tables import write_edge_case_tables
from tests.support import (
    large_input_session,
    assert_same_rows,
    append_raw_file,
    run_duckdb_query,
)

QUERIES_WITH_SQL = [name for name in QUERIES if name in statements.names()]
RUN_TIME_COLUMNS = ("load_timestamp", "run_date")


@pytest.fixture(scope="module")
def folders(spark, small_data, tmp_path_factory):
    empty_dir = tmp_path_factory.mktemp("empty")
    for table in SCHEMAS:
        append_raw_file(empty_dir, table, [])
    return {
        "usual": small_data,
        "odd": write_edge_case_tables(tmp_path_factory.mktemp("odd")),
        "empty": str(empty_dir),
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected cases in a thread pool and yield their futures. Edge-case tables use the large-input code paths."""

    def run_query(name, tables):
        session = large_input_session(spark) if tables == "odd" else spark.newSession()
        return QUERIES[name](session, folders[tables]).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(run_query, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["usual", "odd", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(results, folders, name, tables):
    actual = results[name, tables].result()
    comparable = actual.select(
        [column for column in actual.column_names if column not in RUN_TIME_COLUMNS]
    )
    assert_same_rows(comparable, run_duckdb_query(name, folders[tables]))


@pytest.mark.parametrize("tables", ["odd", "empty"])
@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_SQL]
)
def test_query_without_reference_sql_handles_edge_case_and_empty_tables(
    results, name, tables
):
    assert (results[name, tables].result().num_rows > 0) == (tables == "odd")
