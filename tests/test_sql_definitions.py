"""Tests that every query with a reference SQL definition returns the same rows as that SQL."""

import pytest

from gridcrest.plans.catalog import QUERIES, load_sql_statements
from tests.builders import make_edge_case_tables, write_tables
from tests.support import assert_same_rows, make_query_lookup, run_sql

SQL_QUERY_NAMES = [name for name in QUERIES if name in load_sql_statements()]
TABLE_QUERY_NAMES = [
    name
    for name in SQL_QUERY_NAMES
    if name not in ("newest_complete_runs", "file_fingerprints")
]


@pytest.fixture(scope="module")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="module")
def awkward_query(request, spark, awkward_dir):
    return make_query_lookup(request, spark, awkward_dir, TABLE_QUERY_NAMES)


@pytest.mark.parametrize("name", SQL_QUERY_NAMES)
def test_query_matches_sql_on_sample_tables(query, sql, name):
    assert_same_rows(query(name), sql(name))


@pytest.mark.parametrize("name", TABLE_QUERY_NAMES)
def test_query_matches_sql_on_edge_case_tables(awkward_query, awkward_dir, name):
    assert_same_rows(awkward_query(name), run_sql(awkward_dir, name))
