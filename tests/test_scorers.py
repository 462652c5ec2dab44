import pytest

from fillwise.operators import scorers, sliding
from fillwise.plans import acquire_jobs as A


@pytest.fixture(scope="module")
def small(data_dir):
    return f"{data_dir}/sf0.001"


def test_random_scorer_matches_random_merits(spark, small):
    feats = A.features(spark, small)
    stream = A.staged_stream(spark, small)
    wide = {(r["unit_id"], r["loaded_at"]): r for r in scorers.random_scorer(42)(stream, feats).collect()}
    long = A.random_merits_job(spark, small).collect()
    assert long
    for r in long:
        assert wide[(r["unit_id"], r["loaded_at"])][sliding.merit_col(next(f for f in feats if f.name == r["feature"]))] \
            == pytest.approx(r["merit"])
    n_scored = sum(1 for w in wide.values() for f in feats if w[sliding.merit_col(f)] is not None)
    assert n_scored == len(long)
    other = scorers.random_scorer(7)(stream, feats).collect()
    assert any(o[sliding.merit_col(feats[0])] != wide[(o["unit_id"], o["loaded_at"])][sliding.merit_col(feats[0])]
               for o in other if o[sliding.merit_col(feats[0])] is not None)


def test_aed_scorer_equals_default_merits(spark, small):
    feats = A.features(spark, small)
    rows_default, _ = A.rows_with_merits(spark, small)
    rows_plugged, _ = A.rows_with_merits(spark, small, scorers.aed_scorer())
    a = {(r["unit_id"], r["loaded_at"]): r for r in rows_default.collect()}
    b = {(r["unit_id"], r["loaded_at"]): r for r in rows_plugged.collect()}
    assert a.keys() == b.keys()
    for k in a:
        for f in feats:
            x, y = a[k][sliding.merit_col(f)], b[k][sliding.merit_col(f)]
            assert (x is None and y is None) or x == pytest.approx(y)


def test_price_scorer_buys_cheapest_first(spark, small):
    feats = A.features(spark, small)
    cheapest = min(feats, key=lambda f: f.cost)
    rows, _ = A.rows_with_merits(spark, small, scorers.price_scorer())
    r = rows.where(f"{cheapest.name} IS NULL").limit(1).collect()[0]
    assert r[sliding.merit_col(cheapest)] == max(r[sliding.merit_col(f)] for f in feats)
