"""Compare a DataFrame with a SQL statement evaluated by DuckDB on the same files."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter

import duckdb


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 9)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, bool):
        return value
    if isinstance(value, dict):
        return tuple(map(_norm, value.values()))
    if isinstance(value, (list, tuple)):
        return tuple(map(_norm, value))
    if hasattr(value, "item"):
        return _norm(value.item())
    return value


def spark_rows(df) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in df.collect())


def duck_rows(con, sql: str) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in con.sql(sql).fetchall())


def assert_same(df, con, sql: str, columns: list[str] | None = None) -> int:
    """Assert equal multisets of rows (and column names); return the row count."""
    rel = con.sql(sql)
    if columns is not None:
        assert df.columns == columns, (df.columns, columns)
    assert [c.lower() for c in df.columns] == [c.lower() for c in rel.columns], \
        (df.columns, rel.columns)
    got, want = spark_rows(df), duck_rows(con, sql)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(f"rows differ: {sum(got.values())} vs {sum(want.values())}; "
                             f"extra {extra}; missing {missing}")
    return sum(got.values())
