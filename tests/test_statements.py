"""Tests that every deterministic query returns the same rows as its DuckDB reference statement."""

import pytest

from barwright import models, plans, reports, streaming
from barwright.statements import get_duckdb_statement
from tests.comparison import assert_same_rows, run_duckdb_statement

QUERIES = [
    getattr(package, name)
    for package in (reports, plans, streaming, models)
    for name in package.__all__
]
QUERIES_WITH_SQL = [query for query in QUERIES if get_duckdb_statement(query)]


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_matches_duckdb_on_sample_tables(spark, sample_dir, query):
    assert_same_rows(
        query(spark, sample_dir),
        run_duckdb_statement(get_duckdb_statement(query), sample_dir),
    )


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_matches_duckdb_on_edge_case_tables_with_skewed_keys_sliced(
    spark, odd_dir, tiny_slices, query
):
    expected = run_duckdb_statement(get_duckdb_statement(query), odd_dir)
    assert len(expected), "the odd tables must give every query something to do"
    assert_same_rows(query(spark, odd_dir), expected)


@pytest.mark.parametrize("query", QUERIES)
def test_handles_empty_tables(spark, empty_dir, query):
    result_df = query(spark, empty_dir)
    statement = get_duckdb_statement(query)
    if statement:
        assert_same_rows(result_df, run_duckdb_statement(statement, empty_dir))
    else:
        assert result_df.collect() == []
