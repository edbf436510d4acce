"""Compare Spark results with DuckDB reference SQL as multisets."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["order_feed", "order_feed_updates", "zip_geolocation", "category_translation", "events"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in filter(lambda t: os.path.exists(f"{data_dir}/{t}.parquet"), TABLES):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _cell(v):
    if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
        return "<null>"
    if isinstance(v, (bool, np.bool_)):
        return str(bool(v))
    if isinstance(v, (int, float, np.integer, np.floating)):
        return float(v)
    if hasattr(v, "isoformat"):
        s = str(pd.Timestamp(v))
        return s[:-9] if s.endswith(" 00:00:00") and len(s) == 19 else s
    return str(v)


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_cell(v) for v in rec) for rec in pdf.itertuples(index=False)]
    return sorted(rows, key=lambda r: tuple(f"{x:.6g}" if isinstance(x, float) else str(x) for x in r))


def assert_same(got: pd.DataFrame, want: pd.DataFrame) -> None:
    assert list(got.columns) == list(want.columns)
    a, b = rows_of(got), rows_of(want)
    assert len(a) == len(b), f"{len(a)} rows vs {len(b)}"
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert math.isclose(u, v, rel_tol=1e-6, abs_tol=1e-6), (x, y)
            else:
                assert u == v, (x, y)
