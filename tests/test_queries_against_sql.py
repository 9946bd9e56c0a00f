"""Check each query against its reference SQL statement, where one exists."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from hemline.queries import discover_queries
from tests.support import assert_matches_sql


def _discover_sql_cases():
    for name, query in discover_queries().items():
        sql_module = f"{query.__module__}_sql"
        statements = (
            vars(importlib.import_module(sql_module))
            if importlib.util.find_spec(sql_module)
            else {}
        )
        if name.upper() in statements:
            yield name, (query, statements[name.upper()])


CASES = dict(_discover_sql_cases())


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir"])
def comparisons(request, spark):
    """Yield a comparison future per selected query for one data directory, run concurrently for speed."""
    data_dir = request.getfixturevalue(request.param)

    def compare(query, statement):
        assert_matches_sql(query(spark, data_dir), statement, data_dir)

    dependent_tests = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    selected_names = dict.fromkeys(
        item.callspec.params["name"] for item in dependent_tests
    )
    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(compare, *CASES[name]) for name in selected_names}


@pytest.mark.parametrize("name", CASES)
def test_query_matches_sql(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize(
    "name",
    ["demand_histogram", "label_vocabulary", "plan_key_check", "profile_numeric"],
)
def test_query_matches_sql_on_empty_tables(spark, empty_dir, name):
    query, statement = CASES[name]
    assert_matches_sql(query(spark, empty_dir), statement, empty_dir)
