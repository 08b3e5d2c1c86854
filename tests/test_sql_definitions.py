"""Verify that every query expressible in SQL returns the same result as its SQL definition."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import assert_same_table, run_sql
from tests.conftest import LARGE_SCALE_CONF
from wakeline.catalog import get_all_queries
from wakeline.session import settings_applied
from wakeline.sql_definitions import list_sql_definitions, load_sql_definition

# These queries also return a load timestamp, which the SQL definitions cannot reproduce.
TIMESTAMPED_DEFINITIONS = {
    "checked_append": "checked_append_facts",
    "incremental_load": "incremental_load_facts",
}
DEFINITIONS = TIMESTAMPED_DEFINITIONS | {
    name: name for name in reversed(get_all_queries()) if name in list_sql_definitions()
}


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def outcomes(request, spark):
    """Yield the data directory and a future per selected query. The queries are small, so they run concurrently."""
    data_dir = request.getfixturevalue(f"{request.param}_dir")
    selected_queries = [
        test.callspec.params["name"]
        for test in request.session.items
        if test.module is request.module
        and test.callspec.params["outcomes"] == request.param
    ]

    def run_query(name):
        return get_all_queries()[name](spark, data_dir).toArrow()

    with settings_applied(
        spark, LARGE_SCALE_CONF if request.param == "awkward" else {}
    ):
        pool = ThreadPoolExecutor(6)
        yield data_dir, {
            name: pool.submit(run_query, name) for name in selected_queries
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", DEFINITIONS)
def test_query_matches_sql_definition(outcomes, name):
    data_dir, futures = outcomes
    result = futures[name].result()
    if name in TIMESTAMPED_DEFINITIONS:
        assert result["created_at"].null_count == 0
        result = result.drop_columns("created_at")
    assert_same_table(result, run_sql(load_sql_definition(DEFINITIONS[name]), data_dir))
