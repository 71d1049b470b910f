"""Compare each query that has reference SQL against DuckDB on sample, edge-case and empty tables."""

import pytest

from tests.support import assert_matches_sql, run_duckdb
from wreckon.catalog import QUERIES
from wreckon.plain_sql import has_statement, load_statement
from wreckon.session import run_concurrently

EXACT_QUERIES = [name for name in QUERIES if has_statement(name)]


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_query_matches_reference_sql(spark, sample_dir, odd_dir, empty_dir, name):
    def assert_query_matches(data_dir: str) -> None:
        assert_matches_sql(
            QUERIES[name](spark, data_dir), data_dir, load_statement(name)
        )

    run_concurrently(spark, assert_query_matches, [sample_dir, odd_dir, empty_dir])


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_reference_sql_returns_rows_for_edge_case_tables(odd_dir, name):
    assert run_duckdb(odd_dir, load_statement(name)).fetchone() is not None
