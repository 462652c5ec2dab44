"""Streams equal their batch jobs, across micro-batches, repeats, a restart and any order of files."""

import os
import random
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import types as T
from fillwise.streaming.ordered import OrderedRun, read_ordered


@pytest.fixture(scope="module")
def small(data_dir):
    return f"{data_dir}/sf0.001"


def split_files(src, order, parts, repeat_from_first=0):
    """Write the table as ``parts`` files in ``order``; the later files also carry copies
    of the first rows (repeats arriving in a later micro-batch)."""
    t = pq.read_table(src).sort_by([(c, "ascending") for c in order])
    n = t.num_rows
    folder = tempfile.mkdtemp(prefix="stream-src-")
    files = []
    for i in range(parts):
        lo, hi = i * n // parts, (i + 1) * n // parts
        piece = t.slice(lo, hi - lo)
        if i == parts - 1 and repeat_from_first:
            import pyarrow as pa
            piece = pa.concat_tables([t.slice(0, repeat_from_first), piece])
        files.append((f"part-{i:03d}.parquet", piece))
    return folder, files


def land(folder, files):
    for name, piece in files:
        pq.write_table(piece, os.path.join(folder, name))


def rows(df, key):
    return {tuple(r[k] for k in key): r.asDict() for r in df.collect()}


def shuffled(files):
    """The last file first, then the first ones: most rows land late."""
    return [files[i] for i in (2, 0, 3, 1)]


def run_in_two_goes(spark, run, folder, files):
    out = tempfile.mkdtemp(prefix="stream-out-")
    ck = tempfile.mkdtemp(prefix="stream-ck-")
    land(folder, files[:2])
    run(folder, out, ck)
    land(folder, files[2:])
    run(folder, out, ck)
    return out


def same(got, want, cols):
    assert got.keys() == want.keys()
    for k in want:
        for c in cols:
            a, b = got[k][c], want[k][c]
            if isinstance(b, float):
                assert a == pytest.approx(b, rel=1e-9, abs=1e-9), (k, c)
            else:
                assert a == b, (k, c)


def test_any_dealing_of_rows_in_small_chunks(spark):
    """Rows dealt at random over micro-batches, with repeats, states every 7 rows and a repeated micro-batch."""
    draw = random.Random(5)
    made = [(k, 10 * t + k, float(draw.randint(-9, 9))) for k in range(3) for t in range(40 * (k + 1))]
    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("at", T.LongType()), T.StructField("total", T.DoubleType()),
                           T.StructField("seq", T.LongType())])

    def step(key, part, state):
        total = []
        for v in part["v"]:
            state = (state or 0.0) / 2 + v  # depends on the order
            total.append(state)
        return part[["k", "at", "seq"]].assign(total=total), state

    out = tempfile.mkdtemp(prefix="stream-out-")
    run = OrderedRun(out, ["k"], ["at"], step, schema, chunk_rows=7)
    late = draw.sample(made, len(made))
    parts = [late[i::6] + late[:5] for i in range(6)] + [late[:9]]
    for batch_id, part in enumerate(parts):
        for _ in range(1 + (batch_id == 3)):
            run(spark.createDataFrame(part, "k long, at long, v double"), batch_id)
    want, seen = {}, {}
    for k, at, v in sorted(made):
        total, seq = seen.get(k, (0.0, 0))
        want[k, at] = (total / 2 + v, seq)
        seen[k] = (total / 2 + v, seq + 1)
    got = read_ordered(spark, out, ["k"], schema).collect()
    assert len(got) == len(want) and {(r.k, r.at): (r.total, r.seq) for r in got} == want
