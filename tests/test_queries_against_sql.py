"""Tests that every query with an exact SQL equivalent returns the same rows as that SQL."""

import pytest

from snaplake.plans import discover_queries, get_equivalent_sql
from tests.comparison import assert_matches_sql

QUERIES = discover_queries()
QUERIES_WITH_SQL_EQUIVALENT = sorted(
    name for name, query in QUERIES.items() if get_equivalent_sql(query)
)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL_EQUIVALENT)
def test_query_matches_sql_on_sample_tables(spark, small_tables, name):
    assert_matches_sql(
        QUERIES[name](spark, small_tables),
        get_equivalent_sql(QUERIES[name]),
        small_tables,
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL_EQUIVALENT)
def test_query_matches_sql_on_edge_case_tables(spark, awkward_tables, name):
    assert_matches_sql(
        QUERIES[name](spark, awkward_tables),
        get_equivalent_sql(QUERIES[name]),
        awkward_tables,
    )
