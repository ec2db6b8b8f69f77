"""Helpers to compare Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math
import os
from pathlib import Path

import duckdb
import pandas as pd

TABLES = ["flight_records", "csv_lines", "trip_requests", "result_lines", "airports"]


def data_root() -> Path:
    """The folder that holds the test tables."""
    return Path(os.environ["TEST_DATA_DIR"])


def duckdb_rows(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = Path(data_dir) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con.sql(sql).df()


def _norm(v):
    if v is None:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist") and getattr(v, "ndim", 0) > 0:
        return tuple(_norm(x) for x in v.tolist())
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((v is None, str(type(v)), round(v, 6) if isinstance(v, float) else v) for v in row)


def assert_same_rows(spark_df, expected: pd.DataFrame, rel: float = 1e-9, ordered: bool = False):
    got_pd = spark_df.toPandas()
    cols = list(got_pd.columns)
    assert [c.lower() for c in cols] == [c.lower() for c in expected.columns], (cols, list(expected.columns))
    expected = expected.copy()
    expected.columns = cols
    got = _rows(got_pd, cols)
    exp = _rows(expected, cols)
    assert len(got) == len(exp), f"row counts differ: spark {len(got)} vs reference {len(exp)}"
    if not ordered:
        got = sorted(got, key=_key)
        exp = sorted(exp, key=_key)
    for g, e in zip(got, exp):
        assert len(g) == len(e)
        for a, b, c in zip(g, e, cols):
            if isinstance(a, float) or isinstance(b, float):
                assert a is not None and b is not None, (c, g, e)
                assert math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9), (c, g, e)
            else:
                if hasattr(a, "__float__") and hasattr(b, "__float__") and not isinstance(a, (str, dt.date)):
                    assert math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9), (c, g, e)
                else:
                    assert a == b, (c, g, e)
