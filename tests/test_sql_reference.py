"""Queries that have a SQL statement of their rule, checked against DuckDB."""

import duckdb
import pytest

from hiringlake import catalog
from hiringlake.sources.pages import FUNCTION_GROUPS_SQL


@pytest.mark.parametrize("which", ["odd", "sf0.001", "sf0.01"])
def test_function_groups_match_sql(spark, data_dir, which):
    folder = f"{data_dir}/{which}"
    con = duckdb.connect()
    con.execute(f"CREATE VIEW group_feed AS SELECT * FROM read_parquet('{folder}/group_feed.parquet')")
    expected = {tuple(r) for r in con.execute(FUNCTION_GROUPS_SQL).fetchall()}
    got = {tuple(r) for r in catalog.read_function_groups(spark, folder).collect()}
    assert got == expected
