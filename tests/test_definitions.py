"""Compare each query that has a reference SQL definition with the result of that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support.comparing import DEFINITIONS, assert_same_result, run_sql_definition
from tumbleturn.cli import discover_commands

QUERIES = {
    name: query for name, query in discover_commands().items() if name in DEFINITIONS
}


@pytest.fixture(scope="module", params=["sample", "odd"])
def league(request, spark, data_dir, odd_dir):
    """Yield the tables directory and a future for each selected query's result.

    Query planning dominates the runtime at this data size, so queries run concurrently. Each uses
    its own Spark session to isolate temporary views.
    """
    tables_dir = odd_dir if request.param == "odd" else str(data_dir / "sf0.001")
    selected_queries = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
        and item.callspec.params["league"] == request.param
    ]

    def run_query(name):
        return QUERIES[name](spark.newSession(), tables_dir).toArrow()

    with ThreadPoolExecutor(4) as pool:
        yield tables_dir, {
            name: pool.submit(run_query, name) for name in selected_queries
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql_definition(league, odd_dir, name):
    tables_dir, futures = league
    result = futures[name].result()
    assert_same_result(result, run_sql_definition(tables_dir, name))
    # The "odd" dataset covers every type of data quality issue, so each query must return rows on it.
    assert result.num_rows or tables_dir != odd_dir
