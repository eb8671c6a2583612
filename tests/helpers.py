"""Comparison helpers for tests."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("feed_actions", "message_actions", "experiments")


def duck(base: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = f"{base}/{t}.parquet"
        # A table written by Spark is a folder of part files.
        source = f"{path}/*.parquet" if os.path.isdir(path) else path
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{source}'")
    return con.sql(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float)):
        if math.isnan(v):
            return None
        return round(float(v), 6) + 0.0
    if hasattr(v, "isoformat"):
        return pd.Timestamp(v).isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(df: pd.DataFrame, columns) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in df[list(columns)].itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same_rows(got: pd.DataFrame, expected: pd.DataFrame, tol: float = 1e-6) -> None:
    cols = list(got.columns)
    assert sorted(cols) == sorted(expected.columns), (cols, list(expected.columns))
    g, e = rows_of(got, cols), rows_of(expected, cols)
    assert len(g) == len(e), f"{len(g)} rows against {len(e)}"
    for a, b in zip(g, e):
        for x, y, c in zip(a, b, cols):
            if isinstance(x, float) and isinstance(y, (float, int)):
                assert abs(x - y) <= tol * max(1.0, abs(y)), (c, a, b)
            else:
                assert x == y, (c, a, b)


def expected_profiles(base: str) -> pd.DataFrame:
    """Every distinct (user, age band, gender label, OS), worked out in pandas."""
    feed, sent = (pd.read_parquet(f"{base}/{t}_actions.parquet", columns=["user_id", "age", "gender", "os"]) for t in ("feed", "message"))
    rows = pd.concat([feed, sent[~sent.user_id.isin(feed.user_id)]])
    rows["age"] = [("old" if a >= 60 else "adult") if a >= 20 else "young" for a in rows.age.fillna(0)]
    rows["gender"] = ["female" if g == 0 else "male" for g in rows.gender.fillna(1)]
    return rows.drop_duplicates()[["user_id", "age", "gender", "os"]]
