"""Small hand-derived cases for the formulas and their edges, on rows the tests build."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from fillwise.catalog import Feature


def test_running_scale_g6(spark):
    from fillwise.operators import prep
    feats = [Feature("x", 0, "numeric", 1.0)]
    data = [(10.0, 10.0), (20.0, 20.0), (None, 40.0), (15.0, 15.0), (0.0, 0.0)]
    df = spark.createDataFrame([(i, i, 1, i, "ok", o, t) for i, (o, t) in enumerate(data)],
                               "unit_id long, loaded_at long, line_id long, seq long, defect_class string,"
                               " obs_x double, true_x double")
    got = {r["seq"]: (r["obs_x"], r["true_x"]) for r in prep.running_minmax(df, feats, block_rows=2).collect()}
    assert got == {0: (0.0, 0.0), 1: (1.0, 1.0), 2: (None, 3.0), 3: (0.5, 0.5), 4: (0.0, 0.0)}


def test_prefix_scan_independent_of_block_size(spark):
    from fillwise.operators.sequence import running
    df = spark.range(0, 997).select(F.lit(1).alias("k"), F.col("id").alias("seq"),
                                    F.when(F.col("id") % 7 == 3, None).otherwise(F.sin("id")).alias("x"))
    specs = [("lo", "min", F.col("x")), ("hi", "max", F.col("x")), ("s", "sum", F.col("x")),
             ("n", "count", F.col("x"))]
    a = {r["seq"]: r for r in running(df, ["k"], "seq", specs, inclusive=False, block_rows=13).collect()}
    b = {r["seq"]: r for r in running(df, ["k"], "seq", specs, inclusive=False, block_rows=100000).collect()}
    for s in a:
        assert a[s]["lo"] == b[s]["lo"] and a[s]["hi"] == b[s]["hi"] and a[s]["n"] == b[s]["n"]
        assert (a[s]["s"] is None and b[s]["s"] is None) or a[s]["s"] == pytest.approx(b[s]["s"])
