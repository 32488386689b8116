"""Helpers to compare Spark results with expected rows or DuckDB expected-result SQL."""

from __future__ import annotations

import decimal
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("fix_reports", "report_lines", "nmea_lines", "messages", "trips", "legacy_points",
          "spool_records", "send_log")


def duckdb_frame(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _normal(value):
    if value is None or value is pd.NA:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if value is pd.NaT:
        return None
    if isinstance(value, pd.Timestamp):
        if value.tzinfo is not None:
            value = value.tz_convert("UTC").tz_localize(None)
        return value.to_datetime64().astype("datetime64[us]")
    if isinstance(value, np.datetime64):
        return value.astype("datetime64[us]")
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, (np.integer,)):
        return int(value)
    if isinstance(value, (np.floating,)):
        return float(value)
    if isinstance(value, (np.bool_,)):
        return bool(value)
    return value


def _rows(frame: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for record in frame[columns].itertuples(index=False, name=None):
        out.append(tuple(_normal(v) for v in record))
    return out


def _sort_key(row):
    return tuple((v is None, str(v) if not isinstance(v, float) else f"{v:.6e}") for v in row)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, np.datetime64) or isinstance(b, np.datetime64):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9, columns=None) -> None:
    """Same multiset of rows (order ignored); floats compared with a relative tolerance."""
    columns = list(columns or expected.columns)
    assert sorted(actual.columns) == sorted(expected.columns) or set(columns) <= set(actual.columns), (
        f"columns differ: {list(actual.columns)} vs {list(expected.columns)}")
    a = sorted(_rows(actual, columns), key=_sort_key)
    b = sorted(_rows(expected, columns), key=_sort_key)
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    for x, y in zip(a, b):
        assert all(_close(p, q, rel) for p, q in zip(x, y)), f"rows differ:\n  {x}\n  {y}"


def spark_frame(df) -> pd.DataFrame:
    """Collect a Spark DataFrame to pandas with timestamps in UTC."""
    rows = df.collect()
    return pd.DataFrame([r.asDict() for r in rows], columns=df.columns)
