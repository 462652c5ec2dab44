"""Order-dependent jobs against brute-force Python on the smallest tables."""

import math

import pytest

from fillwise.plans import acquire_jobs as A
from fillwise.plans import feedback_jobs as FB
from tests import brute


@pytest.fixture(scope="module")
def small(data_dir):
    return f"{data_dir}/sf0.001"


def test_sliding_merits_match_brute_force(spark, small):
    prices = {f: p for f, _, _, p in brute.catalog(small)}
    want = {}
    for line, rows in brute.unit_stream(small).items():
        sc = brute.scaled(rows)
        window = []
        for r, (vals, _, _) in zip(rows, sc):
            want[(r["unit_id"], r["loaded_at"])] = brute.window_merits(window[-200:], prices)
            window.append((r["defect_class"], vals))
    got = {(r["unit_id"], r["loaded_at"]): r["merits"] for r in A.sliding_feature_merits_job(spark, small).collect()}
    assert set(got) == set(want)
    for k, w in want.items():
        g = got[k]
        assert set(g) == set(w), k
        for f in w:
            assert g[f] == pytest.approx(w[f], rel=1e-9, abs=1e-9), (k, f)


def test_sliding_merits_do_not_depend_on_block_size(spark, small):
    from fillwise.operators import sliding
    feats = A.features(spark, small)
    stream = A.staged_stream(spark, small)
    sc = sliding.scale_observed(stream, feats, block_rows=50)
    a = {r["seq"] * 10**7 + r["line_id"] % 10**7: r for r in sliding.sliding_merits(sc, feats, 200, 200).collect()}
    b = {r["seq"] * 10**7 + r["line_id"] % 10**7: r for r in sliding.sliding_merits(sc, feats, 200, 5000).collect()}
    assert a.keys() == b.keys()
    for k in a:
        for f in feats:
            x, y = a[k][f"m_{f.name}"], b[k][f"m_{f.name}"]
            assert (x is None) == (y is None)
            if x is not None:
                assert x == pytest.approx(y, rel=1e-9, abs=1e-12)


def information_gain(rows, prices):
    """Merits of window rows (label, values by feature), from the definition."""
    def entropy(labels):
        return -sum(labels.count(c) / len(labels) * math.log2(labels.count(c) / len(labels)) for c in set(labels))

    out = {}
    for f, price in prices.items():
        present = [(label, values[f]) for label, values in rows if values[f] is not None]
        if f in brute.NUMERIC:
            present = [(label, min(max(math.floor(10 * round(v, 12)), 0), 9)) for label, v in present]
        if present:
            groups = [[label for label, w in present if w == v] for v in {v for _, v in present}]
            gain = entropy([label for label, _ in present]) - sum(len(g) / len(present) * entropy(g) for g in groups)
            out[f] = max(round(gain / price if price > 0 else gain, 12), 0.0)
    return out


def beats_the_mean(missing, known, merits, pos, k):
    quality, out = [merits[f] for f in known if f in merits], []
    for f in sorted([f for f in missing if f in merits], key=lambda f: (-merits[f], pos[f])):
        if len(out) < k and merits[f] > (round(sum(quality) / len(quality), 12) if quality else 0.0):
            out.append(f)
            quality.append(merits[f])
    return out


def brute_row_feedback(base_dir, k=2, b=1.0, window=200, penalty=16.0, score=brute.window_merits, pick=None, digits=15):
    import numpy as np
    cat = brute.catalog(base_dir)
    prices = {f: p for f, _, _, p in cat}
    pos = {f: i for f, i, _, _ in cat}
    cost = {f: (1.0 if p is None else p) for f, p in prices.items()}
    tr = brute.truth(base_dir)
    out = {}
    for line, rows in brute.unit_stream(base_dir).items():
        obs = brute.scaled(rows)
        win, merits = [], {}
        spent, gains, costs, thr = 0.0, [], [], 0.2
        for t, (r, (vals, lo, hi)) in enumerate(zip(rows, obs)):
            missing = [f for f in brute.FEATURES if vals[f] is None]
            if missing:
                merits = score(win[-window:], prices)
            cand = sorted([f for f in missing if f in merits], key=lambda f: (-round(merits[f], 12), pos[f]))[:k]
            if pick:
                cand = pick(missing, [f for f in brute.FEATURES if vals[f] is not None], merits, pos, k)
            approved = False
            gain = total = None
            if cand:
                known = [f for f in brute.FEATURES if vals[f] is not None]

                def q(names):
                    v = [merits[n] for n in names if n in merits]
                    return round(sum(v) / len(v), digits) if v else 0.0
                gain = q(known + cand) - q(known)
                total = sum(cost[c] for c in cand)
                gains = (gains + [gain])[-window:]
                if len(gains) >= 2:
                    cut = float(np.percentile(gains, (1 - thr) * 100))
                    if round(gain, 12) >= round(cut, 12):
                        approved = True
                        spent += total
                        costs = (costs + [total])[-window:]
            if approved:
                tv = tr.get(r["unit_id"])
                for c in cand:
                    v = None if tv is None else tv[c]
                    if v is not None and c in brute.NUMERIC:
                        v = 0.0 if hi[c] == lo[c] else (v - lo[c]) / (hi[c] - lo[c])
                    elif v is not None and c == "coated":
                        v = 1.0 if v else 0.0
                    vals = dict(vals)
                    vals[c] = v
            win.append((r["defect_class"], vals))
            received = b * (t + 1)
            if costs and received != 0:
                avg = sum(costs) / len(costs)
                pre = b / avg if avg > 0 else 0.0
                used = spent / received
                basic = pre / used if used > 0 else pre
                thr = basic / (int(np.floor(penalty * (used - 1))) + 2) if used > 1 else basic
                thr = max(0.0, min(1.0, thr))
            out[(r["unit_id"], r["loaded_at"])] = (t, cand or None, approved, spent, received, thr)
    return out


@pytest.mark.parametrize("job, options", [
    (FB.acquire_row_feedback_job, {}),
    (FB.acquire_by_information_gain_job, {"score": information_gain, "pick": beats_the_mean, "digits": 12})], ids=["aed", "information_gain"])
def test_row_feedback_matches_brute_force(spark, small, job, options):
    want = brute_row_feedback(small, **options)
    got = {(r["unit_id"], r["loaded_at"]): r for r in job(spark, small).collect()}
    assert set(got) == set(want)
    for key, (t, cand, approved, spent, received, thr) in want.items():
        g = got[key]
        assert g["seq"] == t
        assert (list(g["candidates"]) if g["candidates"] is not None else None) == cand, key
        assert g["approved"] == approved, key
        assert g["spent"] == pytest.approx(spent)
        assert g["received"] == pytest.approx(received)
        assert g["threshold"] == pytest.approx(thr)


def brute_block_feedback(base_dir, k=2, b=1.0, window=200, block=1000):
    cat = brute.catalog(base_dir)
    prices = {f: p for f, _, _, p in cat}
    pos = {f: i for f, i, _, _ in cat}
    cost = {f: (1.0 if p is None else p) for f, p in prices.items()}
    tr = brute.truth(base_dir)
    out = {}
    for line, rows in brute.unit_stream(base_dir).items():
        obs = brute.scaled(rows)
        win, merits, spent = [], {}, 0.0
        for t, (r, (vals, lo, hi)) in enumerate(zip(rows, obs)):
            if t % block == 0:
                merits = brute.window_merits(win[-window:], prices)
            missing = [f for f in brute.FEATURES if vals[f] is None]
            cand = sorted([f for f in missing if f in merits], key=lambda f: (-round(merits[f], 12), pos[f]))[:k]
            approved = False
            if cand:
                total = sum(cost[c] for c in cand)
                if spent + total <= b * t:
                    approved = True
                    spent += total
                    tv = tr.get(r["unit_id"])
                    vals = dict(vals)
                    for c in cand:
                        v = None if tv is None else tv[c]
                        if v is not None and c in brute.NUMERIC:
                            v = 0.0 if hi[c] == lo[c] else (v - lo[c]) / (hi[c] - lo[c])
                        elif v is not None and c == "coated":
                            v = 1.0 if v else 0.0
                        vals[c] = v
            win.append((r["defect_class"], vals))
            out[(r["unit_id"], r["loaded_at"])] = (t, cand or None, approved, spent)
    return out


def test_block_feedback_matches_brute_force(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    want = brute_block_feedback(base)
    got = {(r["unit_id"], r["loaded_at"]): r for r in FB.acquire_block_feedback_job(spark, base).collect()}
    assert set(got) == set(want)
    for key, (t, cand, approved, spent) in want.items():
        g = got[key]
        assert g["seq"] == t
        assert (list(g["candidates"]) if g["candidates"] is not None else None) == cand, key
        assert g["approved"] == approved, key
        assert g["spent"] == pytest.approx(spent)


def test_no_feedback_matches_brute_force(spark, small):
    cat = brute.catalog(small)
    prices = {f: p for f, _, _, p in cat}
    pos = {f: i for f, i, _, _ in cat}
    cost = {f: (1.0 if p is None else p) for f, p in prices.items()}
    want = {}
    for line, rows in brute.unit_stream(small).items():
        sc = brute.scaled(rows)
        window, merits, spent = [], {}, 0.0
        for t, (r, (vals, _, _)) in enumerate(zip(rows, sc)):
            missing = [f for f in brute.FEATURES if vals[f] is None]
            if missing:
                merits = brute.window_merits(window[-200:], prices)
            cand = sorted([f for f in missing if f in merits], key=lambda f: (-round(merits[f], 12), pos[f]))[:2]
            approved = False
            if cand and spent + sum(cost[c] for c in cand) <= t:
                approved = True
                spent += sum(cost[c] for c in cand)
            window.append((r["defect_class"], vals))
            want[(r["unit_id"], r["loaded_at"])] = (cand or None, approved, spent)
    got = {(r["unit_id"], r["loaded_at"]): r for r in A.acquire_no_feedback_job(spark, small).collect()}
    assert set(got) == set(want)
    for key, (cand, approved, spent) in want.items():
        g = got[key]
        assert (list(g["candidates"]) if g["candidates"] is not None else None) == cand, key
        assert g["approved"] == approved and g["spent"] == pytest.approx(spent), key
        assert g["n_acquired"] == (len(cand) if approved else 0)


def test_enriched_rows_change_only_bought_cells(spark, small):
    enriched = {(r["unit_id"], r["loaded_at"]): r for r in A.apply_acquisitions_job(spark, small).collect()}
    truth = brute.truth(small)
    for line, rows in brute.unit_stream(small).items():
        for r in rows:
            e = enriched[(r["unit_id"], r["loaded_at"])]
            for f in brute.FEATURES:
                if f in (e["bought"] or []):
                    t = truth.get(r["unit_id"])
                    assert r[f] is None and e[f] == (None if t is None else t[f])
                else:
                    assert e[f] == r[f]
            assert e["n_acquired"] == len(e["bought"])


def test_row_feedback_does_not_depend_on_chunk_size(spark, small):
    from fillwise.sources.tables import read_named
    feats = A.features(spark, small)
    stream = A.staged_stream(spark, small)
    truth = read_named(spark, small, "unit_truth")
    a = {(r["unit_id"], r["loaded_at"]): r for r in FB.run_feedback(stream, truth, feats, "row", chunk_rows=97).collect()}
    b = {(r["unit_id"], r["loaded_at"]): r for r in FB.run_feedback(stream, truth, feats, "row").collect()}
    assert a.keys() == b.keys()
    for k in a:
        for c in ("candidates", "approved", "spent", "threshold"):
            assert a[k][c] == b[k][c], (k, c)
