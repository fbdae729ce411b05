"""Compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb

INPUT_TABLES = ["trip_records", "taxi_zones", "landing_files", "loaded_files", "deletion_requests"]


def duckdb_over(data_dir: str):
    con = duckdb.connect()
    for t in INPUT_TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, Decimal):
        return v.normalize() if v != 0 else Decimal(0)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def spark_rows(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def duck_rows(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(got, want, columns):
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    gs, ws = sorted(got, key=_key), sorted(want, key=_key)
    for g, w in zip(gs, ws):
        for name, a, b in zip(columns, g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6), f"{name}: {a} != {b} in {g} vs {w}"
            else:
                assert a == b, f"{name}: {a!r} != {b!r} in {g} vs {w}"
