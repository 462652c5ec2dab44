"""Streams whose result depends on the order of rows, whatever order the files arrive in.

A step function walks each key's rows in order and carries a small state. Rows that
land late belong in the middle of what was already decided. So every landed row is stored
once, the state of each key is kept at the end of every chunk of rows, and a micro-batch
that brings a late row goes back to the last state before it and decides the rows from
there on again. In a stream that arrives in order, nothing is repeated.

The output folder holds four tables, each with one part per micro-batch, which a repeated
micro-batch overwrites: ``rows`` (each distinct row once), ``decisions`` (what the step
returned), ``states`` and ``runs`` (from which row on a micro-batch decided each key). A later
run of a key replaces earlier decisions from its first row on; ``read_ordered`` leaves those out.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.keyed_scan import DEFAULT_CHUNK_ROWS, STATE_COL, Step, keyed_scan
from ..operators.sequence import with_sequence
from ..session import ship_package
from ..sinks.stage import stage
from ..sinks.storage import exists
from .runner import run_batches


def _order(schema: T.StructType, order_cols: list[str]) -> Column:
    """The order columns (times and integers) as one comparable array of integers."""
    times = (T.TimestampType, T.TimestampNTZType)
    return F.array(*[F.unix_micros(F.col(c).cast("timestamp")) if isinstance(schema[c].dataType, times) else F.col(c).cast("long")
                     for c in order_cols])


def _numbered(step: Step, seq_col: str) -> Step:
    """The step with its rows' positions in the whole key, which go on from the state."""
    def run(key, rows: pd.DataFrame, state):
        state = state or {"next": 0, "inner": None}
        end = state["next"] + len(rows)
        rows[seq_col] = range(state["next"], end)
        out, inner = step(key, rows, state["inner"])
        out["_seq"] = rows[seq_col].to_numpy()
        return out, {"next": end, "last": [int(x) for x in rows["_order"].iloc[-1]], "inner": inner}
    return run


class OrderedRun:
    """One ordered stream: ``keys`` are decided apart, each in the order of ``order_cols``, which tell its rows apart."""

    def __init__(self, out: str, keys: list[str], order_cols: list[str], step: Step, out_schema: T.StructType,
                 seq_col: str = "seq", chunk_rows: int = DEFAULT_CHUNK_ROWS):
        self.out, self.keys, self.order_cols = out, keys, order_cols
        self.step, self.out_schema, self.chunk_rows = _numbered(step, seq_col), out_schema, chunk_rows

    def _before(self, spark: SparkSession, table: str, batch_id: int) -> DataFrame | None:
        """What the micro-batches before ``batch_id`` wrote to a table."""
        path = f"{self.out}/{table}"
        return spark.read.parquet(path).where(F.col("batch") < batch_id) if exists(spark, path) else None

    def _write(self, rows: DataFrame, table: str, batch_id: int) -> DataFrame:
        path = f"{self.out}/{table}/batch={batch_id}"
        rows.write.mode("overwrite").parquet(path)
        return rows.sparkSession.read.schema(rows.schema).parquet(path)

    def _land(self, batch: DataFrame, stored: DataFrame | None, batch_id: int) -> DataFrame:
        """Store the rows of a micro-batch that did not land before."""
        unique = [*self.keys, *self.order_cols]
        rows = batch.dropDuplicates(unique).withColumn("_order", _order(batch.schema, self.order_cols))
        if stored is not None:
            rows, first = stage(rows, "landed"), self.order_cols[0]
            earliest = rows.agg(F.min(first)).first()[0]  # files that hold only earlier rows are skipped
            rows = rows.join(stored.where(F.col(first) >= F.lit(earliest)).select(*unique), unique, "left_anti")
        return self._write(rows, "rows", batch_id)

    def _starts(self, fresh: DataFrame, batch_id: int) -> DataFrame:
        """For every key with new rows, its last valid state before the first of them (nulls: from the beginning)."""
        spark = fresh.sparkSession
        first = fresh.groupBy(*self.keys).agg(F.min("_order").alias("_first"))
        states, runs = self._before(spark, "states", batch_id), self._before(spark, "runs", batch_id)
        if states is None:
            return first.select(*self.keys, F.lit(None).cast("long").alias("_seq"), F.lit(None).cast("array<long>").alias("_last"),
                                F.lit(None).cast("string").alias(STATE_COL))
        place = [*self.keys, "batch", "_seq"]
        best = (_valid(states.select(*place, "_last"), runs, self.keys).join(first, self.keys).where(F.col("_last") < F.col("_first"))
                .groupBy(*self.keys).agg(F.max_by(F.struct("batch", "_seq"), "_seq").alias("_best")).select(*self.keys, "_best.*"))
        return first.select(*self.keys).join(states.join(best, place).select(*self.keys, "_seq", "_last", STATE_COL), self.keys, "left")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        stored = self._before(spark, "rows", batch_id)
        fresh = self._land(batch, stored, batch_id)
        if fresh.isEmpty():
            return
        starts = stage(self._starts(fresh, batch_id), "starts")
        rows = fresh
        if stored is not None:
            known = starts.agg(F.min("_last").alias("at"), F.max(F.col("_last").isNull()).alias("whole")).first()
            if not known["whole"]:
                stored = stored.where(_order(stored.schema, self.order_cols[:1])[0] >= known["at"][0])
            rows = fresh.unionByName(stored.drop("batch"))
            rows = (rows.join(starts.select(*self.keys, "_last"), self.keys)
                    .where(F.col("_last").isNull() | (F.col("_order") > F.col("_last"))).drop("_last"))
        rows = with_sequence(rows, self.keys, self.order_cols, "_pos")
        schema = T.StructType([*self.out_schema.fields, T.StructField("_seq", T.LongType())])
        decided = keyed_scan(rows, self.keys, "_pos", self.step, schema, "ordered", self.chunk_rows,
                             start=starts.where(F.col(STATE_COL).isNotNull()).select(*self.keys, STATE_COL), with_state=True,
                             lengths=fresh.groupBy(*self.keys).agg(F.count(F.lit(1)).alias("n")))
        self._write(decided.drop(STATE_COL), "decisions", batch_id)
        last = F.from_json(F.get_json_object(STATE_COL, "$.last"), "array<long>")
        self._write(decided.where(F.col(STATE_COL).isNotNull()).select(*self.keys, "_seq", last.alias("_last"), STATE_COL), "states", batch_id)
        self._write(starts.select(*self.keys, F.coalesce(F.col("_seq") + 1, F.lit(0)).alias("_from")), "runs", batch_id)


def _valid(rows: DataFrame, runs: DataFrame, keys: list[str]) -> DataFrame:
    """Rows (keys, batch, _seq) that no later run decided again."""
    later = Window.partitionBy(*keys).orderBy(F.desc("batch")).rowsBetween(Window.unboundedPreceding, -1)
    until = runs.select(*keys, "batch", F.min("_from").over(later).alias("_until"))
    return rows.join(until, [*keys, "batch"]).where(F.col("_until").isNull() | (F.col("_seq") < F.col("_until"))).drop("_until")


def run_ordered(stream: DataFrame, keys: list[str], order_cols: list[str], step: Step, out_schema: T.StructType, out: str,
                checkpoint: str, seq_col: str = "seq", chunk_rows: int = DEFAULT_CHUNK_ROWS, available_now: bool = True):
    """Run ``step`` over each key's rows in ``order_cols`` order, and keep the decisions below ``out`` right as rows land.

    ``out_schema`` must hold the keys, and the step must return one row per row. Keys and order columns are not null;
    order columns are times or integers, and rows that are equal in keys and order columns are copies. A state
    is kept every ``chunk_rows`` rows of a key and at the end of each micro-batch.
    """
    ship_package(stream.sparkSession)
    return run_batches(stream, OrderedRun(out, keys, order_cols, step, out_schema, seq_col, chunk_rows), checkpoint, available_now)


def read_ordered(spark: SparkSession, out: str, keys: list[str], out_schema: T.StructType) -> DataFrame:
    """The present decisions below ``out``: one row for each row that landed."""
    if not exists(spark, f"{out}/runs"):
        return spark.createDataFrame([], out_schema)
    decided = spark.read.parquet(f"{out}/decisions")
    return _valid(decided, spark.read.parquet(f"{out}/runs"), keys).select(*out_schema.names)
