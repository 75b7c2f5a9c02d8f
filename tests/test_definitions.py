"""Check that every query with an SQL definition returns the same rows as that definition."""

from functools import partial

import pytest

from feltmill.catalogue import all_queries
from feltmill.definitions import list_statement_names
from tests.support.compare import assert_same_rows, collect_concurrently
from tests.support.plain_sql import run_reference_query

QUERY_NAMES = sorted(all_queries().keys() & list_statement_names())


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    return collect_concurrently(
        {name: partial(all_queries()[name], spark, data_dir) for name in selected_names}
    )


@pytest.mark.parametrize("name", QUERY_NAMES)
def test_query_matches_sql_definition(name, results, data_dir):
    expected = run_reference_query(name, data_dir)
    assert expected
    assert_same_rows(results[name].result(), expected)
