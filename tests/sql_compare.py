"""Helpers to compare a job with the DuckDB statement of its result."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ("meter_readings", "processed_readings", "stored_readings", "sensor_messages", "fleet_store")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")
    return con


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((x is None, round(x, 6) if isinstance(x, float) else x) if not isinstance(x, str) else (x is None, x) for x in row)


def rows(pdf: pd.DataFrame) -> list[tuple]:
    out = [tuple(_norm(x) for x in r) for r in pdf.itertuples(index=False)]
    return sorted(out, key=lambda r: tuple((x is None, str(round(x, 6)) if isinstance(x, float) else str(x)) for x in r))


def assert_same(got: pd.DataFrame, want: pd.DataFrame, name: str = "") -> None:
    assert list(got.columns) == list(want.columns), f"{name}: columns {list(got.columns)} != {list(want.columns)}"
    g, w = rows(got), rows(want)
    assert len(g) == len(w), f"{name}: {len(g)} rows != {len(w)} rows"
    for a, b in zip(g, w):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=1e-6, abs_tol=1e-6), f"{name}: {a} != {b}"
            else:
                assert x == y, f"{name}: {a} != {b}"
