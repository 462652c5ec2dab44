"""Brute-force, row-by-row versions of the order-dependent jobs, written from their
definitions in plain Python, for tests on small tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb


def _clean(d):
    for k, v in d.items():
        if isinstance(v, float) and math.isnan(v):
            d[k] = None
        elif isinstance(v, dt.datetime) and v.tzinfo is not None:
            d[k] = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return d

FEATURES = ["temp_c", "pressure_kpa", "vibration_mm_s", "torque_nm", "humidity_pct", "cycle_ms", "material",
            "shift", "coated"]
NUMERIC = FEATURES[:6]
CATEGORICAL = ["material", "shift"]


def catalog(base_dir):
    con = duckdb.connect()
    rows = con.execute(f"SELECT feature, pos, kind, price FROM '{base_dir}/measure_catalog.parquet' ORDER BY pos"
                       ).fetchall()
    return [(r[0], r[1], r[2], r[3]) for r in rows]


def unit_stream(base_dir):
    """{line_id: [row dict, ...]} in stream order; NaN as None."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    q = f"""
    SELECT * FROM (SELECT DISTINCT ON (unit_id, loaded_at) * FROM '{base_dir}/units.parquet')
    WHERE defect_class IS NOT NULL ORDER BY line_id, loaded_at, unit_id"""
    rel = con.execute(q)
    names = [d[0] for d in rel.description]
    lines = {}
    for r in rel.fetchall():
        d = _clean(dict(zip(names, r)))
        lines.setdefault(d["line_id"], []).append(d)
    return lines


def truth(base_dir):
    con = duckdb.connect()
    rel = con.execute(f"SELECT * FROM '{base_dir}/unit_truth.parquet'")
    names = [d[0] for d in rel.description]
    out = {}
    for r in rel.fetchall():
        d = _clean(dict(zip(names, r)))
        out[d["unit_id"]] = d
    return out


def scaled(rows, key_prefix=""):
    """Observed values scaled with running bounds (this row included); coated as 0/1."""
    lo, hi = {}, {}
    out = []
    for r in rows:
        s = {}
        for f in NUMERIC:
            v = r[key_prefix + f]
            if v is not None:
                lo[f] = min(lo.get(f, v), v)
                hi[f] = max(hi.get(f, v), v)
        for f in FEATURES:
            v = r[key_prefix + f]
            if v is None:
                s[f] = None
            elif f in NUMERIC:
                s[f] = 0.0 if hi[f] == lo[f] else (v - lo[f]) / (hi[f] - lo[f])
            elif f == "coated":
                s[f] = 1.0 if v else 0.0
            else:
                s[f] = v
        out.append((s, dict(lo), dict(hi)))
    return out


def window_merits(window, prices):
    """Merits over a list of (label, values) rows, recomputed from scratch."""
    out = {}
    for f in FEATURES:
        per = {}
        for label, vals in window:
            if vals[f] is not None:
                per.setdefault(label, []).append(vals[f])
        if not per:
            continue
        classes = sorted(per)
        aed = 0.0
        if f in CATEGORICAL:
            for i in range(len(classes)):
                for j in range(i + 1, len(classes)):
                    a, b = per[classes[i]], per[classes[j]]
                    vals = set(a) | set(b)
                    aed += sum(abs(a.count(v) / len(a) - b.count(v) / len(b)) for v in vals) / len(vals)
        else:
            means = [sum(per[c]) / len(per[c]) for c in classes]
            aed = math.sqrt(sum((means[i] - means[j]) ** 2 for i in range(len(means))
                                for j in range(i + 1, len(means))))
        p = prices.get(f)
        p = 1.0 if p is None else p
        out[f] = aed / p if p > 0 else aed
    return out
