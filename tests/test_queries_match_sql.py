"""Each query with a plain SQL statement of its result returns the same rows as DuckDB."""

from __future__ import annotations

import os

import pytest

from seismart import expected_sql, queries
from tests.conftest import data_root
from tests.helpers import assert_same_rows, duckdb_result, spark_rows

FOLDERS = ("sf0.01", "odd")


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(expected_sql.BY_QUERY))
def test_query_matches_sql(spark, name, folder):
    tables_dir = f"{data_root()}/{folder}"
    if not os.path.isdir(tables_dir):
        pytest.skip(f"no {folder} tables")
    result = getattr(queries, name)(spark, tables_dir)
    columns = result.columns
    expected = duckdb_result(tables_dir, expected_sql.BY_QUERY[name])
    assert_same_rows(spark_rows(result, columns), _rows(expected, columns))


def _rows(df, columns):
    from tests.helpers import rows_of

    return rows_of(df, columns)
