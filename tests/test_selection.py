"""Candidate choice and offers against a brute-force Python version on rows the test builds."""

import random

import pytest
from pyspark.sql import types as T

from fillwise.catalog import Feature
from fillwise.operators import selection

FEATS = [Feature(n, i, "numeric", p) for i, (n, p) in enumerate([("a", 1.0), ("b", 2.0), ("c", 0.5), ("d", 1.0),
                                                                   ("e", None)])]


def brute(row, strategy, k):
    merits = {f.name: row[f"m_{f.name}"] for f in FEATS if row[f"m_{f.name}"] is not None}
    missing = [f for f in FEATS if row[f.name] is None]
    known = [f.name for f in FEATS if row[f.name] is not None]
    order = sorted([f for f in FEATS if f.name in merits], key=lambda f: (-round(merits[f.name], 12), f.pos))
    miss_names = {f.name for f in missing}
    if strategy == "k-best":
        cand = [f.name for f in order if f.name in miss_names][:k]
    elif strategy == "k-global-best":
        cand = [f.name for f in order[:k] if f.name in miss_names]
    else:
        s = [merits[n] for n in known if n in merits]
        cand = []
        for f in order:
            if f.name not in miss_names or len(cand) >= k:
                continue
            mean = sum(s) / len(s) if s else 0.0
            if merits[f.name] > mean:
                cand.append(f.name)
                s.append(merits[f.name])

    def q(names):
        v = [merits[n] for n in names if n in merits]
        return sum(v) / len(v) if v else 0.0
    return cand, q(known), q(known + cand), sum(1.0 if f.price is None else f.price for f in FEATS if f.name in cand)


def make_rows(n, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        r = {"id": i}
        for f in FEATS:
            r[f.name] = None if rng.random() < 0.4 else rng.random()
            r[f"m_{f.name}"] = None if rng.random() < 0.2 else rng.choice([0.0, 0.25, 0.5, 0.5, rng.random()])
        rows.append(r)
    # G3 from the hand-derived cases: merits a..e, b c d missing, k = 3
    rows.append({"id": n, "a": 1.0, "b": None, "c": None, "d": None, "e": 1.0,
                 "m_a": 0.875, "m_b": 0.75, "m_c": 0.5, "m_d": 0.25, "m_e": 0.125})
    return rows


SCHEMA = T.StructType([T.StructField("id", T.LongType())]
                      + [T.StructField(f.name, T.DoubleType()) for f in FEATS]
                      + [T.StructField(f"m_{f.name}", T.DoubleType()) for f in FEATS])


@pytest.mark.parametrize("strategy", ["k-best", "k-global-best", "k-max-mean"])
@pytest.mark.parametrize("k", [1, 2, 3, 7])
def test_offers_match_brute_force(spark, strategy, k):
    rows = make_rows(300, k)
    df = spark.createDataFrame([tuple(r[c] for c in SCHEMA.names) for r in rows], SCHEMA)
    got = {r["id"]: r for r in selection.make_offers(df, FEATS, strategy, k).collect()}
    arr = {r["id"]: r["c"] for r in df.select("id", selection.candidates(FEATS, df.schema, strategy, k).alias("c"))
           .collect()}
    for r in rows:
        cand, before, after, cost = brute(r, strategy, k)
        g = got[r["id"]]
        assert list(arr[r["id"]]) == cand
        if cand:
            assert list(g["candidates"]) == cand
            assert g["quality_before"] == pytest.approx(before)
            assert g["quality_after"] == pytest.approx(after)
            assert g["total_cost"] == pytest.approx(cost)
        else:
            assert g["candidates"] is None and not g["has_offer"]


def test_hand_derived_g3(spark):
    row = make_rows(0, 0)[0]
    df = spark.createDataFrame([tuple(row[c] for c in SCHEMA.names)], SCHEMA)
    want = {"k-best": (["b", "c", "d"], 0.0), "k-global-best": (["b", "c"], 0.0625), "k-max-mean": (["b"], 0.083333)}
    feats = [Feature(f.name, f.pos, f.kind, 1.0) for f in FEATS]
    for strategy, (cand, gain) in want.items():
        r = selection.make_offers(df, feats, strategy, 3).collect()[0]
        assert list(r["candidates"]) == cand
        assert r["gain"] == pytest.approx(gain, abs=1e-6)


def test_unknown_strategy_fails_early():
    with pytest.raises(ValueError):
        selection.check_strategy("k-worst", 2)
