import random

import pytest

from fillwise.plans import budget_jobs as B
from fillwise.plans import metrics_jobs as M
from tests.compare import compare, duck

CASES = [
    (B, "simple_budget_gate", B.SIMPLE_BUDGET_GATE_SQL),
    (B, "lane_budget_gate", B.LANE_BUDGET_GATE_SQL),
    (B, "percentile_gate", B.PERCENTILE_GATE_SQL),
    (B, "ipf_budget_gate", B.IPF_BUDGET_GATE_SQL),
    (B, "threshold_from_spending_log", B.THRESHOLD_FROM_SPENDING_LOG_SQL),
    (B, "budget_ledger_daily", B.BUDGET_LEDGER_DAILY_SQL),
    (B, "budget_usage_summary", B.BUDGET_USAGE_SUMMARY_SQL),
    (M, "running_accuracy_kappa", M.RUNNING_ACCURACY_KAPPA_SQL),
    (M, "final_kappa_by_line", M.FINAL_KAPPA_BY_LINE_SQL),
    (M, "windowed_accuracy_kappa", M.WINDOWED_ACCURACY_KAPPA_SQL),
    (M, "metrics_by_model_version", M.METRICS_BY_MODEL_VERSION_SQL),
]


@pytest.mark.parametrize("mod,name,sql", CASES, ids=[c[1] for c in CASES])
def test_matches_reference_sql(spark, sf, mod, name, sql):
    df = getattr(mod, name + "_job")(spark, sf)
    compare(df, duck(sf), sql)


def test_simple_gate_never_overspends(spark, sf):
    d = B.simple_budget_gate_job(spark, sf)
    assert d.where("spent > received").count() == 0


def test_grouped_median_equals_numpy(spark):
    import numpy as np
    from fillwise.operators.quantiles import grouped_median
    draw = np.random.default_rng(4)
    groups = {"one": [3.0], "two": [1.0, 2.0], "same": [5.0] * 9, "wide": [*draw.normal(0, 1e6, 400), 1e-9, 2e-9, 1e15], "odd": draw.random(301),
              "ties": draw.integers(0, 3, 200).astype(float)}
    rows = [(k, float(v)) for k, values in groups.items() for v in values] + [("one", None), ("none", None)]
    got = {r.k: r.median for r in grouped_median(spark.createDataFrame(rows, "k string, v double"), ["k"], "v", bins=5).collect()}
    assert got == {k: np.median(v) for k, v in groups.items()}
