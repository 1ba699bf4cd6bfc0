"""Compare a Spark result with DuckDB running a SQL statement of the same result over the same Parquet files."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pandas as pd

TABLES = ("games", "meetings", "odds", "player_stats", "payloads")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(root) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "isoformat"):
        try:
            if getattr(v, "tzinfo", None) is not None:
                v = pd.Timestamp(v).tz_convert("UTC").tz_localize(None)
        except TypeError:
            pass
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm_value(v.tolist())
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return int(v)
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm_value(v) for v in row) for row in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, [tuple(_norm_value(v) for v in row) for row in rel.fetchall()]


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def assert_same(df, root: str, sql: str) -> int:
    """Assert equal multisets of rows and equal column names; return the row count."""
    con = duck(root)
    cols, expected = rows_of_duck(con, sql)
    assert list(df.columns) == cols, (list(df.columns), cols)
    got = rows_of_spark(df)
    got_sorted = sorted(got, key=_key)
    exp_sorted = sorted(expected, key=_key)
    if got_sorted != exp_sorted:
        missing = [r for r in exp_sorted if r not in got_sorted][:5]
        extra = [r for r in got_sorted if r not in exp_sorted][:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(expected)} expected; missing {missing}; extra {extra}"
        )
    return len(got)
