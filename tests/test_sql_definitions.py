"""Tests that every query with a SQL definition matches DuckDB's result for that SQL."""

import pytest

from gaugebook.catalog import find_queries, get_sql_definition
from tests.support.compare import assert_same_rows

QUERIES_WITH_SQL = {
    name: query for name, query in find_queries().items() if get_sql_definition(query)
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_definition(spark, data, odd_data, name):
    expected = data.sql(get_sql_definition(QUERIES_WITH_SQL[name]))
    assert (
        expected or data is not odd_data
    ), "the odd tables should exercise every query"
    assert_same_rows(QUERIES_WITH_SQL[name](spark, data.path), expected)
