"""Keyed sequential scans with bounded memory.

Some policies are inherently sequential within a key: a budget gate's decision
at row t depends on what was spent before it. Such a policy is written once as a
*step function* over a sorted pandas chunk of one key's rows and a small JSON
state, and run here:

* in batch by ``keyed_scan``: Spark deals the keys to tasks and sorts each task's
  rows, and a task hands every key to the step in chunks of ``chunk_rows``
  consecutive positions, each with the state left by the one before. A task holds
  one chunk at a time, however long a key is, and no key waits for another;
* on streams by ``fillwise.streaming.ordered``, where each micro-batch is such a scan
  that starts from stored states.

Keys run in parallel; one key's rows run in order, as the policy demands. So the longest
key bounds the time of a scan, and ``lengths`` lets the longest ones start first.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from itertools import groupby

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from ..session import ship_package, work_dir

Step = Callable[[tuple, pd.DataFrame, dict | None], tuple[pd.DataFrame, dict]]
STATE_COL = "_state"
DEFAULT_CHUNK_ROWS = 200_000
TASKS_PER_CORE = 4
#: Position of the row that brings the state a key begins with.
START = -1


def _chunks(batches: Iterator[pa.RecordBatch], keys: list[str], order_col: str, chunk_rows: int) -> Iterator[tuple[tuple, pa.Table]]:
    """((key, chunk number), rows) of sorted batches."""
    place, parts = None, []
    for batch in batches:
        numbers = [t // chunk_rows for t in batch.column(order_col).to_pylist()]
        at = 0
        for here, run in groupby(zip(zip(*[batch.column(k).to_pylist() for k in keys]), numbers)):
            if here != place:
                if parts:
                    yield place, pa.Table.from_batches(parts)
                place, parts = here, []
            n = sum(1 for _ in run)
            parts.append(batch.slice(at, n))
            at += n
    if parts:
        yield place, pa.Table.from_batches(parts)


def _scan_task(keys: list[str], order_col: str, step: Step, returned: pa.Schema, chunk_rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, state = None, None
        for (key, number), table in _chunks(batches, keys, order_col, chunk_rows):
            if key != last:
                last, state = key, None
            if number < 0:
                state = table.column(STATE_COL)[0].as_py()
                continue
            rows = table.to_pandas()
            out, new_state = step(tuple(rows.iloc[0][k] for k in keys), rows, json.loads(state) if state else None)
            if len(out) == 0:
                raise ValueError("a scan step must emit at least one row per non-empty chunk")
            state = json.dumps(new_state)
            out = out.reset_index(drop=True)
            out[STATE_COL] = [None] * (len(out) - 1) + [state]
            yield from pa.Table.from_pandas(out, returned, preserve_index=False).to_batches()
    return run


def _dealt(rows: DataFrame, keys: list[str], lengths: DataFrame | None) -> DataFrame:
    """The rows with all of a key in one task. The longest keys have tasks of their own, which come first."""
    spark = rows.sparkSession
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), TASKS_PER_CORE * spark.sparkContext.defaultParallelism)
    if lengths is None:
        return rows.repartition(tasks, *keys)
    own = tasks // 2
    longest = lengths.orderBy(F.desc("n")).limit(own)
    longest = longest.select(*keys, (F.row_number().over(Window.orderBy(F.desc("n"))) - 1).alias("_task"))
    shared = F.lit(own) + F.pmod(F.hash(*keys), F.lit(tasks - own))
    return rows.join(F.broadcast(longest), keys, "left").repartitionById(tasks, F.coalesce("_task", shared)).drop("_task")


def keyed_scan(df: DataFrame, keys: list[str], order_col: str, step: Step, out_schema: T.StructType,
               name: str = "keyed_scan", chunk_rows: int = DEFAULT_CHUNK_ROWS, start: DataFrame | None = None,
               with_state: bool = False, lengths: DataFrame | None = None) -> DataFrame:
    """Run ``step`` over each key's rows in ``order_col`` order (a dense 0-based position).

    Returns the rows the step emitted, in a table written below the checkpoint root. ``start`` has
    the state (``STATE_COL``) that a key begins with, where it has one. ``with_state`` adds that
    column: on the last row of each chunk of a key, the state after it. ``lengths`` has about how many rows ``n`` each
    key has; worth giving when the step is slow and the counts are cheap to get.
    """
    spark = df.sparkSession
    ship_package(spark)
    full = T.StructType([*out_schema.fields, T.StructField(STATE_COL, T.StringType(), True)])
    rows = df
    if start is not None:
        first = start.select(*keys, F.lit(START).cast(df.schema[order_col].dataType).alias(order_col), STATE_COL)
        rows = df.unionByName(first, allowMissingColumns=True)
    dealt = _dealt(rows, keys, lengths).sortWithinPartitions(*keys, order_col)
    path = work_dir(spark, name)
    dealt.mapInArrow(_scan_task(keys, order_col, step, to_arrow_schema(full), chunk_rows), full).write.mode("overwrite").parquet(path)
    result = spark.read.schema(full).parquet(path)
    return result if with_state else result.select(*out_schema.names)
