"""Every query that has a DuckDB statement returns the same rows as that statement."""

from __future__ import annotations

import os

import pytest

from roastery import jobs
from roastery.plans import sql_statements
from tests.oracle import assert_matches

FOLDERS = [f for f in os.environ.get("SQL_TEST_FOLDERS", "sf0.001,odd").split(",") if f]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sql_statements.available())
def test_query_matches_its_sql_statement(spark, data_root, name, folder):
    path = data_root / folder
    if not path.exists():
        pytest.skip(f"no {folder} tables")
    df = getattr(jobs, name)(spark, str(path))
    assert_matches(df, path, sql_statements.statement(name))
