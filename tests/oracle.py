"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

from railgrid.sources.feed import TABLE_NAMES


def duckdb_result(sql: str, feed_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    try:
        for name in TABLE_NAMES:
            path = os.path.join(feed_dir, f"{name}.parquet")
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
        return con.execute(sql).fetchdf()
    finally:
        con.close()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and not isinstance(v, str)):
        seq = v.tolist() if hasattr(v, "tolist") else v
        return tuple(_norm(x) for x in seq)
    if isinstance(v, pd.Timestamp):
        return v.date()
    if hasattr(v, "isoformat") and hasattr(v, "date") and callable(v.date):
        return v.date()
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return out


def _key(row):
    return tuple((x is None, type(x).__name__, repr(x)) for x in row)


def assert_same(spark_df, sql: str, feed_dir: str, ordered: bool = False) -> int:
    """Assert that ``spark_df`` and the SQL give the same rows; returns the row count."""
    expected = duckdb_result(sql, feed_dir)
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    g = rows_of(got)
    e = rows_of(expected)
    if not ordered:
        g = sorted(g, key=_key)
        e = sorted(e, key=_key)
    assert len(g) == len(e), (len(g), len(e))
    for a, b in zip(g, e):
        assert a == b, (a, b)
    return len(g)
