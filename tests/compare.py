"""Order-insensitive comparison of a Spark result with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["units", "unit_truth", "measure_catalog", "feed_messages", "purchase_requests", "model_outputs",
          "lineitem", "orders", "events"]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = f"{base_dir}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, places)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, bool):
        return bool(v)
    return v


def rows_of(records, cols, places):
    rows = [tuple(_norm(r[c], 15) for c in cols) for r in records]
    return sorted(rows, key=lambda row: repr(tuple(_norm(v, places) for v in row)))


def _close(a, b, tol):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    return a == b


def compare(spark_df, con, sql, places=6, tol=1e-9):
    """Same rows as the SQL, whatever the order; doubles agree to ``tol``."""
    cols = spark_df.columns
    got = rows_of([r.asDict(recursive=True) for r in spark_df.collect()], cols, places)
    rel_ = con.execute(sql)
    names = [d[0] for d in rel_.description]
    want = rows_of([dict(zip(names, r)) for r in rel_.fetchall()], cols, places)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if not _close(g, w, tol)]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"
