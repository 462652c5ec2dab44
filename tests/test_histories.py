"""Running metrics, run histories, merit profiles and test-then-train predictions on small rows."""

import json
import random

import numpy as np
from pyspark.sql import functions as F

from fillwise.catalog import features_from_catalog
from fillwise.plans.feedback_jobs import history, merit_profile, spend_by_week
from fillwise.plans.model_jobs import prequential_predict
from fillwise.sources.tables import read_named

CLASSES = ["ok", "scratch", "dent", "OK", None]


def scored_rows(rows: int):
    draw = random.Random(3)
    return [(line, seq, 100 * line + seq, draw.choice(CLASSES), draw.choice(CLASSES)) for line in (1, 2) for seq in range(rows)]


def test_history_counts_the_units_seen_up_to_each_step(spark, data_dir):
    features = features_from_catalog(read_named(spark, f"{data_dir}/sf0.001", "measure_catalog"))
    units = [5, 3, 5, 9, 1, 3, 7, 8, 2, 6, 4, 5]  # some units are loaded again
    stream = spark.createDataFrame([(1, u, s) for s, u in enumerate(units)], "line_id long, unit_id long, seq long")
    log = spark.createDataFrame([(1, s, float(s), s + 1.0, s % 3, json.dumps({features[0].name: 0.5})) for s in range(len(units))],
                                "line_id long, seq long, spent double, received double, n_acquired int, merits string")
    right = {u: u % 2 == 0 for u in range(1, 9)}  # unit 9 was never scored
    outputs = spark.createDataFrame([(1, u, "ok", "ok" if r else "dent") for u, r in right.items()],
                                    "line_id long, unit_id long, actual string, predicted string")
    found = {r["step"]: r for r in history(log, stream, outputs, features, every=2).collect()}
    assert sorted(found) == [0, 2, 4, 6, 8, 10]
    for step, row in found.items():
        seen = {u for u in units[:step + 1] if u in right}
        assert row["accuracy"] == sum(right[u] for u in seen) / len(seen)
        assert (row["budget_spent"], row["budget_received"], row["features_acquired"]) == (step, step + 1, step % 3)
        assert row["merits"] == {f.name: 0.5 if f is features[0] else 0.0 for f in features}


def test_merit_profile_equals_numpy(spark):
    draw = random.Random(5)
    merits = [{"width": draw.random(), "flat": 0.25, "idle": 0.0} for _ in range(51)]
    found = {r["feature"]: r for r in merit_profile(spark.createDataFrame([(m,) for m in merits], "merits map<string,double>")).collect()}
    assert sorted(found) == ["flat", "width"]
    width = np.array([m["width"] for m in merits])
    row = found["width"]
    assert (row["samples"], row["min"], row["median"], row["max"]) == (51, width.min(), np.median(width), width.max())
    assert row["hist"] == np.histogram(width, bins=10)[0].tolist()
    assert found["flat"]["hist"] == [51] + [0] * 9


def test_predictions_do_not_depend_on_later_rows(spark, sf):
    truth = read_named(spark, sf, "unit_truth")
    features = features_from_catalog(read_named(spark, sf, "measure_catalog"))
    category = next(f.name for f in features if f.kind == "categorical")
    blocks = 4

    def predictions(table):
        return {r["unit_id"]: r for r in prequential_predict(table, features, n_blocks=blocks).collect()}

    first = predictions(truth)
    assert len(first) == truth.count()
    assert all((r["predicted"] is None) == (r["block"] == 0) for r in first.values())
    steady = [r["unit_id"] for r in truth.where("observed_at < '2026-02-16'").select("unit_id").collect()]
    asked = [first[u] for u in steady if first[u]["block"] > 0]
    assert np.mean([r["actual"] == r["predicted"] for r in asked]) >= 0.8

    last = spark.createDataFrame([(u,) for u, r in first.items() if r["block"] == blocks - 1], "unit_id long").withColumn("late", F.lit(True))
    changed = (truth.join(last, "unit_id", "left")
               .withColumn(category, F.when(F.col("late"), F.lit("a new level")).otherwise(F.col(category))).drop("late"))
    again = predictions(changed)
    assert all(again[u] == r for u, r in first.items() if r["block"] < blocks - 1)


def test_spending_counts_in_the_week_of_measurement(spark):
    days = ["2026-01-11 23:59:59", "2026-01-12 00:00:00", "2026-01-14 10:00:00", "2026-01-05 00:00:00"]  # Sunday, Monday, Wednesday, a late Monday
    stream = spark.createDataFrame([(1, s, d) for s, d in enumerate(days)], "line_id long, seq long, d string").selectExpr(
        "line_id", "seq", "to_timestamp(d) AS observed_at")
    log = spark.createDataFrame([(1, 0, ["a", "b"], 3.0, True, 2), (1, 1, ["a"], 2.0, False, 0), (1, 2, None, None, False, 0), (1, 3, ["a"], 2.0, True, 1)],
                                "line_id long, seq long, candidates array<string>, total_cost double, approved boolean, n_acquired int")
    found = {str(r.week_start): tuple(r)[2:] for r in spend_by_week(log, stream, b=2.0).collect()}
    assert found == {"2026-01-05": (2, 2, 2, 3, 5.0, 4.0, 1.25, {"a": 2, "b": 1}), "2026-01-12": (2, 1, 0, 0, 0.0, 4.0, 0.0, {})}
