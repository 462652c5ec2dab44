"""Reviews of purchases, policies and gaps against plain loops and reference SQL."""

import datetime as dt
import random

import pytest

from fillwise.catalog import Feature
from fillwise.plans import review_jobs

from .compare import compare, duck

FEATS = [Feature("width", 0, "numeric", 2.0), Feature("colour", 1, "categorical", None), Feature("coated", 2, "boolean", 0.0)]
CELLS = "width double, colour string, coated boolean"


def test_purchases_are_sorted_by_what_became_of_them(spark):
    draw = random.Random(4)
    start = dt.datetime(2026, 1, 5)

    def cells(share):
        return tuple(v if draw.random() < share else None for v in (1.5, "red", True))

    truth = {u: cells(0.8) for u in range(35)}  # units 35 to 39 were never audited
    stream = [(u, start + dt.timedelta(hours=n), 1 + n % 2, *cells(0.3)) for n, u in enumerate(draw.choices(range(40), k=200))]
    log = [(r[0], r[1], r[2], [f.name for f, v in zip(FEATS, r[3:]) if v is None], draw.random() < 0.6) for r in stream]
    wanted = {}
    for unit, at, line, names, approved in log:
        for i, f in enumerate(FEATS):
            if not approved or f.name not in names:
                continue
            had = [r[1] for r in stream if r[0] == unit and r[3 + i] is not None]
            paid = [p[1] for p in log if p[0] == unit and p[4] and f.name in p[3]]
            outcome = (0 if truth.get(unit, (None,) * 3)[i] is None else 1 if min(had + paid) < at else 2 if max(had + [at]) > at else 3)
            wanted.setdefault((line, f.name), [0] * 4)[outcome] += 1
    got = review_jobs.wasted_purchases(
        spark.createDataFrame(log, "unit_id long, loaded_at timestamp, line_id long, candidates array<string>, approved boolean"),
        spark.createDataFrame(stream, f"unit_id long, loaded_at timestamp, line_id long, {CELLS}"),
        spark.createDataFrame([(u, *v) for u, v in truth.items()], f"unit_id long, {CELLS}"), FEATS).collect()
    assert {(r.line_id, r.feature): [r.n_empty, r.n_known, r.n_free_later, r.n_useful] for r in got} == wanted
    price = {f.name: f.cost for f in FEATS}
    assert all(r.spent == r.bought * price[r.feature] and r.wasted == (r.bought - r.n_useful) * price[r.feature] for r in got)
    assert all(sum(wanted[r.line_id, r.feature]) == r.bought for r in got)


def most_for(offers, money):
    """The best fractional choice: offers in order of gain per unit of cost."""
    total = 0.0
    for gain, cost in sorted((o for o in offers if o[0] > 0), key=lambda o: -o[0] / o[1] if o[1] else float("-inf")):
        share = min(1.0, money / cost) if cost else 1.0
        total, money = total + share * gain, money - share * cost
    return total


def test_best_gains_equal_a_sorted_choice(spark):
    draw = random.Random(6)
    offers = {a: [(draw.choice([-0.2, 0.5, draw.random(), draw.random() / 1000]), draw.choice([0.0, 1.0, 2.0, 5 * draw.random()])) for _ in range(300)] for a in (1, 2)}
    money = {(a, p): m for a in (1, 2) for p, m in (("none", 0.0), ("some", 40.0), ("more", 171.3), ("all", 1e6))}
    got = review_jobs.best_gains(spark.createDataFrame([(a, *o) for a, v in offers.items() for o in v], "account_id long, gain double, cost double"),
                                 spark.createDataFrame([(*k, m) for k, m in money.items()], "account_id long, policy string, spent double"), ["account_id"])
    assert {(r.account_id, r.policy): r.best_gain for r in got.collect()} == pytest.approx({k: most_for(offers[k[0]], m) for k, m in money.items()})


def test_policies_never_beat_hindsight(spark, data_dir):
    got = review_jobs.budget_hindsight_job(spark, f"{data_dir}/sf0.001").collect()
    assert {r.policy for r in got} == {"simple", "ipf"} and len(got) == len({(r.account_id, r.policy) for r in got})
    assert all(r.best_gain >= max(r.gain, 0) and (r.captured is None) == (r.best_gain == 0) for r in got)


def test_quality_by_missing_feature(spark, sf):
    compare(review_jobs.quality_by_missing_feature_job(spark, sf), duck(sf), review_jobs.QUALITY_BY_MISSING_FEATURE_SQL)
