"""Test helpers: run SQL on DuckDB over parquet tables and compare results."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
import pandas as pd


def duckdb_query(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        v = dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.{digits}g}")
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def rows_of(df, columns: list[str], digits: int = 9) -> list[tuple]:
    """Normalised, sorted rows of a Spark DataFrame, a pandas frame or a row list."""
    if hasattr(df, "toPandas"):
        records = [tuple(r) for r in df.select(*columns).collect()]
    elif isinstance(df, pd.DataFrame):
        records = list(df[columns].itertuples(index=False, name=None))
    else:
        records = [tuple(r) for r in df]
    out = [tuple(_norm(x, digits) for x in rec) for rec in records]
    return sorted(out, key=repr)


def assert_same_rows(actual, expected, columns: list[str], digits: int = 9) -> None:
    a = rows_of(actual, columns, digits)
    e = rows_of(expected, columns, digits)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for i, (x, y) in enumerate(zip(a, e)):
        assert x == y, f"row {i}: {x} != {y}"
