"""Tests for corpus queries against their reference SQL implementations, run in DuckDB."""

import duckdb
import pytest

from leadloom.llm import queries, queries_sql
from leadloom.sources.tables import table_path
from tests.helpers import assert_rows_equal


@pytest.mark.parametrize("name", ["benchmark_contamination", "repeated_passages"])
def test_query_matches_sql(spark, data_dir, name):
    connection = duckdb.connect()
    for table in ("documents", "benchmark"):
        connection.read_parquet(table_path(data_dir, table)).create_view(table)
    result = connection.sql(getattr(queries_sql, name.upper()))
    expected = [dict(zip(result.columns, row)) for row in result.fetchall()]
    assert_rows_equal(getattr(queries, name)(spark, data_dir), expected)
