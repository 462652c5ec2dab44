"""Scans over keys of many chunks: one pass for all of them, the longest keys first."""

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fillwise.operators.keyed_scan import STATE_COL, _chunks, keyed_scan

SCHEMA = T.StructType([T.StructField("k", T.LongType()), T.StructField("t", T.LongType()), T.StructField("total", T.LongType()),
                       T.StructField("task", T.LongType())])


def adding(key, rows, state):
    """Running total of ``x``, and the task that the row was in."""
    total = rows["x"].cumsum() + (state or {"total": 0})["total"]
    return rows[["k", "t"]].assign(total=total, task=TaskContext.get().partitionId()), {"total": int(total.iloc[-1])}


def keys_of_length(spark, lengths: dict):
    rows = spark.createDataFrame(list(lengths.items()), "k long, n long")
    return rows, rows.select("k", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("t")).withColumn("x", F.col("t") + F.col("k"))


def test_number_of_jobs_does_not_grow_with_the_chunks_of_a_key(spark):
    _, rows = keys_of_length(spark, {1: 60, 2: 3})
    jobs = []
    for chunk_rows in (100, 5):
        spark.sparkContext.setJobGroup(f"scan-{chunk_rows}", "")
        out = keyed_scan(rows, ["k"], "t", adding, SCHEMA, chunk_rows=chunk_rows)
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"scan-{chunk_rows}")))
        assert {(r["k"], r["t"]): r["total"] for r in out.collect()} == {
            (k, t): sum(range(t + 1)) + k * (t + 1) for k, n in ((1, 60), (2, 3)) for t in range(n)}
    spark.sparkContext.setJobGroup("", "")
    assert jobs[0] == jobs[1]


def test_longest_keys_have_the_first_tasks(spark):
    lengths, rows = keys_of_length(spark, {k: 10 + k for k in range(40)})
    out = keyed_scan(rows, ["k"], "t", adding, SCHEMA, lengths=lengths)
    tasks = {r["k"]: r["task"] for r in out.select("k", "task").distinct().collect()}
    assert len(tasks) == 40 and out.count() == sum(10 + k for k in range(40))
    assert [tasks[k] for k in (39, 38, 37)] == [0, 1, 2]


def test_given_states_reach_their_keys_and_integers_stay_exact(spark):
    big = (1 << 60) + 1
    rows = spark.createDataFrame([(big, 0, 5), (2, 0, 7), (2, 1, 1)], "k long, t long, x long")
    start = spark.createDataFrame([(big, '{"total": 100}')], f"k long, {STATE_COL} string")
    out = keyed_scan(rows, ["k"], "t", adding, SCHEMA, start=start, with_state=True).collect()
    assert {(r["k"], r["t"], r["total"], r[STATE_COL]) for r in out} == {
        (big, 0, 105, '{"total": 105}'), (2, 0, 7, None), (2, 1, 8, '{"total": 8}')}


def test_chunks_go_on_in_the_next_batch():
    batches = [pa.record_batch({"k": k, "t": t}) for k, t in (([1, 1, 1], [0, 1, 2]), ([1, None], [3, 0]), ([None, 2], [1, 0]))]
    found = [(place, rows.column("t").to_pylist()) for place, rows in _chunks(iter(batches), ["k"], "t", 2)]
    assert found == [(((1,), 0), [0, 1]), (((1,), 1), [2, 3]), (((None,), 0), [0, 1]), (((2,), 0), [0])]
