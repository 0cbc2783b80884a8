"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["movies", "ratings", "upload_lines", "user_factors", "item_factors"]


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "isoformat") and not isinstance(v, str):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    return v


def sort_key(row):
    return [(0, 0) if v is None else (1, round(v, 6)) if isinstance(v, float) else (2, str(v)) for v in row]


def assert_same(spark_df, sql: str, folder: str, tol: float = 1e-6) -> int:
    cols = spark_df.columns
    left = sorted((tuple(norm(r[c]) for c in cols) for r in spark_df.collect()), key=sort_key)
    rel = duck(folder).sql(sql)
    assert [c.lower() for c in rel.columns] == [c.lower() for c in cols]
    right = sorted((tuple(norm(v) for v in r) for r in rel.fetchall()), key=sort_key)
    assert len(left) == len(right), f"{len(left)} rows against {len(right)}"
    for x, y in zip(left, right):
        for u, v in zip(x, y):
            if isinstance(u, float) or isinstance(v, float):
                assert (u is None) == (v is None), (x, y)
                if u is not None:
                    assert abs(u - v) <= tol * max(1.0, abs(v)), (x, y)
            else:
                assert u == v, (x, y)
    return len(left)
