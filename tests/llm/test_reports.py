"""Test the exact corpus reports against equivalent DuckDB SQL queries."""

from __future__ import annotations

import duckdb
import pytest

from probewatch.llm import queries, sql
from probewatch.llm.tables import REQUIRED_COLUMNS
from probewatch.sources.datasets import table_path
from tests.comparison import assert_same_table


@pytest.mark.parametrize("name", sql.names())
def test_report_matches_duckdb_on_sample_tables(spark, data_root, name):
    data_dir = f"{data_root}/sf0.01"
    with duckdb.connect() as connection:
        for table in REQUIRED_COLUMNS:
            connection.read_parquet(table_path(data_dir, table)).create_view(table)
        expected = connection.sql(sql.load_statement(name)).to_arrow_table()
    assert_same_table(getattr(queries, name)(spark, data_dir), expected)
