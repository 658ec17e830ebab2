"""Test each query against its reference SQL on standard, edge-case and empty tables."""

import pytest

from rxlake.catalog import get_all_queries
from rxlake.specs import has_statement
from tests.helpers import (
    LARGE_DATA_CONF,
    assert_same_table,
    expected,
    run_queries,
    selected_names,
)

EXACT_QUERIES = [name for name in get_all_queries() if has_statement(name)]
INEXACT_QUERIES = [name for name in get_all_queries() if not has_statement(name)]


@pytest.fixture(scope="module")
def on_given_tables(request, spark, given_folder):
    return run_queries(spark, given_folder, selected_names(request))


@pytest.fixture(scope="module")
def on_odd_tables(request, spark, odd_folder):
    conf = {**LARGE_DATA_CONF, "spark.sql.session.timeZone": "Pacific/Kiritimati"}
    return run_queries(spark, odd_folder, selected_names(request), conf)


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, empty_folder):
    return run_queries(spark, empty_folder, selected_names(request))


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_matches_sql_on_standard_tables(name, on_given_tables, given_folder):
    assert_same_table(on_given_tables[name].result(), expected(given_folder, name))


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_matches_sql_on_edge_cases_without_broadcasts(name, on_odd_tables, odd_folder):
    expected_table = expected(odd_folder, name)
    assert len(expected_table) > 0
    assert_same_table(on_odd_tables[name].result(), expected_table)


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_matches_sql_on_empty_tables(name, on_empty_tables, empty_folder):
    assert_same_table(on_empty_tables[name].result(), expected(empty_folder, name))


@pytest.mark.parametrize("name", INEXACT_QUERIES)
def test_returns_no_prescribers_on_empty_tables(name, on_empty_tables):
    result = on_empty_tables[name].result()
    assert "npi" not in result.column_names or len(result) == 0
