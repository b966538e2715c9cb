"""Helpers to compare query results independent of row order."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ("feed_requests", "feed_lines", "staged_quakes", "places")


def duckdb_result(tables_dir: str, sql: str) -> dict[str, list]:
    """Column name -> values of the statement's result, as plain Python objects."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    rows = cur.fetchall()
    return {n: [r[i] for r in rows] for i, n in enumerate(names)}


def _normal(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 9)
    if isinstance(value, (list, tuple)) or hasattr(value, "tolist"):
        return tuple(_normal(v) for v in list(value))
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime().replace(tzinfo=None)
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        return _normal(value.item())
    return value


def rows_of(result: dict[str, list], columns) -> list[tuple]:
    out = []
    for rec in zip(*[result[c] for c in columns]):
        out.append(tuple(_normal(v) for v in rec))
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


def spark_rows(df, columns) -> list[tuple]:
    out = []
    for rec in df.select(*columns).collect():
        out.append(tuple(_normal(v) for v in rec))
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for a, e in zip(actual, expected):
        assert a == e, f"{a} != {e}"
