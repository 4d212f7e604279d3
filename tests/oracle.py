"""Compare a Spark result with an independent DuckDB statement as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter
from pathlib import Path

import duckdb

def data_root() -> Path:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR (no default)."""
    return Path(os.environ["TEST_DATA_DIR"])


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return str(v.normalize()) if v != 0 else "0"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ", timespec="microseconds")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def connect(folder: Path) -> duckdb.DuckDBPyConnection:
    """A connection with a view for every table in ``folder``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for p in folder.glob("*.parquet"):
        con.execute(f"CREATE VIEW {p.stem} AS SELECT * FROM read_parquet('{p}')")
    return con


def duckdb_rows(sql: str, folder: Path) -> tuple[list[str], Counter]:
    con = connect(folder)
    rel = con.sql(sql)
    cols = rel.columns
    rows = Counter(tuple(norm(x) for x in r) for r in rel.fetchall())
    con.close()
    return cols, rows


def assert_same(df, sql: str, folder: Path) -> None:
    cols, expected = duckdb_rows(sql, folder)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    got = spark_rows(df)
    if got != expected:
        missing = expected - got
        extra = got - expected
        raise AssertionError(
            f"{sum(got.values())} rows vs {sum(expected.values())} expected; "
            f"missing {list(missing.items())[:5]}; extra {list(extra.items())[:5]}")
