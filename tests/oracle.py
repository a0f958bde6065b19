"""Compare a Spark result with the same question answered by DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb
import numpy as np
import pytest


def tables(name: str) -> str:
    """Folder of one copy of the tables under TEST_DATA_DIR: 'sf0.001', 'sf0.01', 'sf0.1' or 'odd'."""
    path = os.path.join(os.environ["TEST_DATA_DIR"], name)
    if not os.path.isdir(path):
        pytest.skip(f"no {name} tables under TEST_DATA_DIR")
    return path


def duck(tables_dir: str, sql: str):
    """Run ``sql`` in DuckDB with every Parquet table of the folder as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v.to_integral_value() else v
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        return _norm(float(v), digits)
    return v


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def assert_matches_sql(df, tables_dir: str, sql: str, digits: int = 9):
    """Same columns and the same multiset of rows, doubles to ``digits`` digits."""
    cols, expected = duck(tables_dir, sql)
    assert df.columns == cols, (df.columns, cols)
    got = sorted((tuple(_norm(v, digits) for v in r) for r in rows_of(df)), key=repr)
    want = sorted((tuple(_norm(v, digits) for v in r) for r in expected), key=repr)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
