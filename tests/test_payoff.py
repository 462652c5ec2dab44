"""The classifier that learns row by row, and the comparison of delivered, enriched and audited units."""

import datetime as dt
import random

import numpy as np
import pytest

from fillwise.operators.nearest_mean import nearest_mean
from fillwise.plans.feedback_jobs import acquire_row_feedback_job
from fillwise.plans.payoff_jobs import acquisition_payoff_job
from tests import brute


def predictions(rows, classes):
    """One row at a time: rows are (label, values), None when missing."""
    out, present, filled = [], {}, {c: [] for c in classes}
    for label, values in rows:
        x = np.array([v if v is not None else np.mean(present[i]) if present.get(i) else 0.0 for i, v in enumerate(values)])
        distance = [(round(float(((x - np.mean(filled[c], axis=0)) ** 2).sum()), 12), c) for c in classes if filled[c]]
        out.append(min(distance)[1] if distance else None)
        filled[label].append(x)
        for i, v in enumerate(values):
            if v is not None:
                present.setdefault(i, []).append(v)
    return out


@pytest.mark.parametrize("block_rows", [1, 7, 1000])
def test_nearest_mean_matches_a_plain_loop(spark, block_rows):
    draw = random.Random(block_rows)
    rows = {k: [(draw.choice("abc"), [draw.choice([None, 0.0, 0.5, 1.0, 2.0]) for _ in range(3)]) for _ in range(n)]
            for k, n in (("x", 50), ("y", 7), ("z", 1))}
    table = spark.createDataFrame([(k, t, label, *v) for k, part in rows.items() for t, (label, v) in enumerate(part)],
                                  "k string, t long, label string, u double, v double, w double")
    got = {(r.k, r.t): r.predicted for r in nearest_mean(table, ["k"], "t", ["u", "v", "w"], "label", ["a", "b", "c"], block_rows).collect()}
    assert got == {(k, t): p for k, part in rows.items() for t, p in enumerate(predictions(part, ["a", "b", "c"]))}


def test_payoff_matches_plain_loops(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    log = {(r.unit_id, r.loaded_at): r for r in acquire_row_feedback_job(spark, base).collect()}
    truth, price = brute.truth(base), {f: 1.0 if p is None else p for f, _, _, p in brute.catalog(base)}
    weeks = {}
    for stream in brute.unit_stream(base).values():
        versions = {"observed": [], "enriched": [], "audited": []}
        for row, (values, low, high) in zip(stream, brute.scaled(stream)):
            audit, own = truth.get(row["unit_id"]) or dict.fromkeys(brute.FEATURES), log[row["unit_id"], row["loaded_at"]]

            def scaled(f):
                v = audit[f]
                if v is None or f not in brute.NUMERIC:
                    return v if v is None or f != "coated" else float(v)
                return None if f not in low else 0.0 if high[f] == low[f] else (v - low[f]) / (high[f] - low[f])

            gaps = [f for f in brute.FEATURES if values[f] is None]
            filled = {"observed": [], "enriched": own.candidates if own.approved else [], "audited": gaps}
            cost = {"observed": 0.0, "enriched": own.total_cost if own.approved else 0.0, "audited": sum(price[f] for f in gaps if audit[f] is not None)}
            for name, done in versions.items():
                done.append((row, {f: scaled(f) if f in filled[name] else v for f, v in values.items()}, cost[name]))
        for name, rows in versions.items():
            levels = [(f, v) for f in ("material", "shift") for v in sorted({x[f] for _, x, _ in rows if x[f] is not None})]
            vectors = [(r["defect_class"], [x[f] for f in brute.FEATURES if f not in ("material", "shift")]
                        + [None if x[f] is None else float(x[f] == v) for f, v in levels]) for r, x, _ in rows]
            for (r, _, spent), p in zip(rows, predictions(vectors, sorted({r["defect_class"] for r, _, _ in rows}))):
                day = r["observed_at"].date()
                week = weeks.setdefault((name, day - dt.timedelta(days=day.weekday())), [0, 0, 0.0])
                week[0] += p is not None
                week[1] += p == r["defect_class"]
                week[2] += spent
    got = {(r.version, r.week_start): (r.n, r.correct, r.spent) for r in acquisition_payoff_job(spark, base).collect()}
    assert got.keys() == weeks.keys()
    assert all(got[k] == pytest.approx(tuple(weeks[k])) for k in weeks)
