"""Check that every report and job with an equivalent DuckDB query returns the same rows as that query."""

import pytest

from sightline.cli import discover_commands
from sightline.plans import equivalent_sql
from tests.support import LARGE_INPUT_SETTINGS, assert_same_rows, settings, sql

QUERIES_WITH_SQL = [
    pytest.param(query, id=name)
    for name, query in discover_commands().items()
    if equivalent_sql(query)
]

pytestmark = pytest.mark.parametrize("query", QUERIES_WITH_SQL)


def test_matches_sql_on_sample_tables(spark, data_dir, query):
    assert_same_rows(query(spark, data_dir), sql(data_dir, equivalent_sql(query)))


def test_matches_sql_on_dirty_tables_with_large_input_plans(spark, rough_dir, query):
    with settings(spark, LARGE_INPUT_SETTINGS):
        assert_same_rows(query(spark, rough_dir), sql(rough_dir, equivalent_sql(query)))


def test_matches_sql_on_empty_tables(spark, empty_dir, query):
    assert_same_rows(query(spark, empty_dir), sql(empty_dir, equivalent_sql(query)))
