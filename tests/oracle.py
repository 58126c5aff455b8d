"""Compare a Spark result with DuckDB running reference SQL on the same files."""

from __future__ import annotations

import datetime
import glob
import math
import os

import duckdb
import pandas as pd

TABLES = ("card_taps", "roster", "scan_requests", "transport_codes", "rider_types", "stops",
          "holidays", "weather_obs")


def duckdb_frame(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.isdir(path):
            path += "/*.parquet"
        if glob.glob(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if v is pd.NaT:
        return None
    return v


def _rows(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((0, "") if v is None else
                 (1, round(v, 6) if isinstance(v, float) else str(v)[:10]
                  if type(v) is datetime.date or (isinstance(v, datetime.datetime) and v == datetime.datetime(v.year, v.month, v.day)) else str(v))
                 for v in row)


def _close(a, b, rel=1e-9, abs_tol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
        except (TypeError, ValueError):
            return False
    if isinstance(a, datetime.date) and isinstance(b, datetime.date) and (
            type(a) is datetime.date or type(b) is datetime.date):
        return str(a)[:10] == str(b)[:10]
    return a == b


def assert_same_rows(spark_df, expected: pd.DataFrame, rel=1e-9, abs_tol=1e-6):
    """Same column names and the same multiset of rows (floats within tolerance)."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    a, b = sorted(_rows(got), key=_key), sorted(_rows(expected), key=_key)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    for ra, rb in zip(a, b):
        assert all(_close(x, y, rel, abs_tol) for x, y in zip(ra, rb)), f"{ra} != {rb}"
