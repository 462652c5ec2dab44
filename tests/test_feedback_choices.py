"""Feedback runs with a user's scorer and with other selection strategies."""

import pytest
from fillwise.plans.acquire_jobs import features, staged_stream
from fillwise.plans.feedback_jobs import run_feedback
from fillwise.sources.tables import read_named


def test_row_feedback_with_own_scorer_and_each_strategy(spark, data_dir):
    small = f"{data_dir}/sf0.001"
    feats = features(spark, small)
    stream, truth = staged_stream(spark, small), read_named(spark, small, "unit_truth")
    units = {(r["unit_id"], r["loaded_at"]): r for r in stream.collect()}
    order = [f.name for f in sorted(feats, key=lambda f: f.pos)]

    def by_position(features, rows):
        return {f.name: 1.0 / (1 + f.pos) for f in features}

    def wanted(strategy, unit):
        missing = [n for n in order if unit[n] is None]
        if strategy == "k-best":
            return missing[:2]
        if strategy == "k-global-best":
            return [n for n in order[:2] if n in missing]
        worth = {f.name: 1.0 / (1 + f.pos) for f in feats}
        held, chosen = [worth[n] for n in order if n not in missing], []
        for name in missing:
            if len(chosen) < 2 and worth[name] > (sum(held) / len(held) if held else 0.0):
                chosen.append(name)
                held.append(worth[name])
        return chosen

    for strategy in ("k-best", "k-global-best", "k-max-mean"):
        log = run_feedback(stream, truth, feats, "row", strategy=strategy, scorer=by_position).collect()
        assert len(log) == len(units)
        for r in log:
            assert (r["candidates"] or []) == wanted(strategy, units[r["unit_id"], r["loaded_at"]])
