"""Whole rows move between tasks once for each step that needs them together."""

from __future__ import annotations

from pyspark.sql import functions as F

from fillwise.operators.sequence import running, with_sequence


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def _rows(spark):
    return spark.createDataFrame([(k, t, float((t * 7 + (k or 0)) % 11) if t % 3 else None) for k in (1, 2, None) for t in range(25)],
                                 "k long, seq long, x double")


def test_running_needs_no_join_and_carries_over_blocks(spark):
    specs = [("lo", "min", F.col("x")), ("total", "sum", F.col("x")), ("rows", "count", F.lit(1))]
    for inclusive in (True, False):
        out = running(_rows(spark), ["k"], "seq", specs, inclusive, block_rows=4)
        assert "Join" not in _plan(out)
        got = {(r.k, r.seq): (r.lo, r.total, r.rows) for r in out.collect()}
        assert len(got) == 75
        for k in (1, 2, None):
            rows = sorted((r for r in _rows(spark).collect() if r.k == k), key=lambda r: r.seq)
            for i, row in enumerate(rows):
                seen = rows[:i + inclusive]
                x = [r.x for r in seen if r.x is not None]
                assert got[k, row.seq] == (min(x, default=None), sum(x) if x else None, len(seen))


def test_copies_are_dropped_where_rows_are_numbered(spark):
    loads = spark.createDataFrame([(1, t, u, "x" * 9) for t in range(40) for u in (1, 2) for _ in range(1 + t % 2)], "k long, t long, u long, text string")
    out = with_sequence(loads, ["k"], ["t", "u"], bucket_seconds=5, distinct_on=["t", "u"])
    assert [(r.seq, r.t, r.u) for r in out.orderBy("seq").collect()] == [(2 * t + u - 1, t, u) for t in range(40) for u in (1, 2)]
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = with_sequence(loads, ["k"], ["t", "u"], bucket_seconds=5, distinct_on=["t", "u"])._jdf.queryExecution().executedPlan()
        moves = [line for line in plan.toString().splitlines() if "Exchange hashpartitioning(k" in line and "REPARTITION" in line]
        assert len(moves) == 1
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
