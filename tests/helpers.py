"""Comparison helpers: run SQL on DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
from pathlib import Path

import duckdb
import pandas as pd

TABLES = (
    "follow_edges",
    "follow_lines",
    "matrix_entries",
    "matrix_lines",
    "adjacency",
    "graph_lines",
)


def duck(sf_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(sf_dir) / f"{t}.parquet"
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if hasattr(v, "tolist"):
        return tuple(v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime(v.year, v.month, v.day)
    return v


def _cell(v):
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist") and not isinstance(v, (str, bytes)) and not isinstance(v, (int, float)):
        try:
            return tuple(v.tolist() if hasattr(v, "tolist") else v)
        except TypeError:
            return v
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return _norm(v)


def rows_of(df) -> list[tuple]:
    if not isinstance(df, pd.DataFrame):
        df = pd.DataFrame([r.asDict() for r in df.collect()], columns=df.columns)
    return [tuple(_cell(v) for v in rec) for rec in df.itertuples(index=False)]


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_same_rows(got, expected, rel: float = 1e-9) -> None:
    a = sorted(rows_of(got), key=_key)
    b = sorted(rows_of(expected), key=_key)
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    for x, y in zip(a, b):
        assert len(x) == len(y)
        for u, v in zip(x, y):
            if isinstance(u, float) or isinstance(v, float):
                if u == "nan" or v == "nan":
                    assert u == v, (x, y)
                else:
                    assert u is not None and v is not None, (x, y)
                    assert math.isclose(float(u), float(v), rel_tol=rel, abs_tol=1e-9), (x, y)
            else:
                assert u == v, (x, y)
