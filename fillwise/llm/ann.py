"""Exact nearest neighbours by inner product, over lists of nearby vectors.

Centroids come from balanced cuts of a sample, and every vector is stored in the list of its
nearest centroid. A query first reads the few lists that look best. The k-th best score found
there is a floor: no vector of a list can score more than the query's product with the centroid
plus the length of the query times the list's radius, so lists that stay below the floor are left
out and all others are read. The result is that of comparing all pairs, whatever the data;
how many lists are left out depends on how well the vectors form groups.

Queries go to the stored vectors in passes of bounded size, and vectors are dealt by list and a hash
of their id, so a list full of equal vectors is shared among tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sinks.stage import stage
from .ranks import unit_hash
from .workers import prepare_workers

#: Rows that the centroids are fitted on, and vectors in a list while the index has fewer than LISTS lists.
SAMPLE_ROWS = 20_000
LIST_ROWS = 200
LISTS = 2_000
#: Lists that give a query its first floor.
FIRST_LISTS = 8
#: Numbers in the queries of one pass, and scores held at a time.
PASS_VALUES, SCORES = 4_000_000, 2_000_000
#: Rounding errors of a product, relative to the lengths of both vectors, stay far below this.
SLACK = 1e-11
FOUND = "query_id long, vec_id long, score double"


def balanced_centroids(points: np.ndarray, lists: int) -> np.ndarray:
    """Cut the points in halves along their widest direction until there are ``lists`` parts; return the means."""
    if lists <= 1 or len(points) <= 1:
        return points.mean(axis=0, keepdims=True)
    centred = points - points.mean(axis=0)
    axis = centred[np.argmax((centred**2).sum(axis=1))]
    for _ in range(5):
        axis = centred.T @ (centred @ axis)
        axis = axis / max(np.linalg.norm(axis), 1e-30)
    order = np.argsort(centred @ axis, kind="stable")
    cut = len(points) * (lists // 2) // lists
    return np.vstack([balanced_centroids(points[order[:cut]], lists // 2), balanced_centroids(points[order[cut:]], lists - lists // 2)])


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(float) if len(column) else np.empty((0, 1))


def _in_lists(vectors: DataFrame, centroids: np.ndarray, parts: int) -> DataFrame:
    """(id, list, gap, vector), stored by list; ``gap`` is the distance to the centroid."""
    shared = vectors.sparkSession.sparkContext.broadcast(centroids)

    def run(batches):
        norms = (shared.value**2).sum(axis=1)
        for batch in batches:
            x = _matrix(batch.column("vector"))
            near = (norms - 2 * x @ shared.value.T).argmin(axis=1) if len(x) else np.empty(0, int)
            gap = np.linalg.norm(x - shared.value[near], axis=1) if len(x) else np.empty(0)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(near.astype(np.int32)), pa.array(gap), batch.column("vector")],
                                             ["id", "list", "gap", "vector"])

    kind = vectors.schema["vector"].dataType.simpleString()
    rows = vectors.mapInArrow(run, f"id long, list int, gap double, vector {kind}")
    return stage(rows.repartitionByRange(parts, "list", unit_hash("id")).sortWithinPartitions("list"), "vector-lists")


@dataclass
class Asked:
    """Queries of one pass: a list is read by those it is ``near`` to or, without ``near``, by all that it may hold a result for."""

    ids: np.ndarray
    vectors: np.ndarray
    floor: np.ndarray
    slack: np.ndarray
    centroids: np.ndarray
    radii: np.ndarray
    near: np.ndarray | None

    def readers(self, number: int, floor: np.ndarray) -> np.ndarray:
        if self.near is not None:
            return np.flatnonzero((self.near == number).any(axis=1))
        most = self.vectors @ self.centroids[number] + np.linalg.norm(self.vectors, axis=1) * self.radii[number]
        return np.flatnonzero(~(most < floor - self.slack))


def _best(asked: Asked, rows: np.ndarray, floor: np.ndarray, v: np.ndarray, y: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Query row, id and exact score of the ``k`` best vectors for each of ``rows`` that reach its floor, which rises. ``v`` is sorted."""
    x = asked.vectors[rows]
    scores = x @ y.T
    scores[asked.ids[rows][:, None] == v] = -np.inf
    first = np.flatnonzero(np.concatenate([[True], v[1:] != v[:-1]]))
    if len(first) >= k:
        each = np.maximum.reduceat(scores, first, axis=1) if len(first) < len(v) else scores
        floor[rows] = np.maximum(floor[rows], np.partition(each, len(first) - k, axis=1)[:, len(first) - k])
    q, i = np.nonzero((scores >= (floor - asked.slack)[rows][:, None]) & (scores > -np.inf))
    exact = np.zeros(len(q))
    for a, b in zip(x.T, y.T):  # always in this order, so that equal vectors score equally
        exact += a[q] * b[i]
    if len(first) < len(v):  # the best of the rows that repeat an id
        order = np.lexsort((-exact, v[i], q))
        q, i, exact = q[order], i[order], exact[order]
        new = np.ones(len(q), bool)
        new[1:] = (q[1:] != q[:-1]) | (v[i[1:]] != v[i[:-1]])
        q, i, exact = q[new], i[new], exact[new]
    order = np.lexsort((v[i], -exact, q))
    q, i, exact = q[order], i[order], exact[order]
    keep = np.arange(len(q)) - np.searchsorted(q, q) < k
    return rows[q[keep]], v[i[keep]], exact[keep]


def _compared(lists: DataFrame, asked: Asked, k: int) -> DataFrame:
    """The ``k`` best of what each query reads: query_id, rank, vec_id and score, stored."""
    shared = lists.sparkSession.sparkContext.broadcast(asked)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = shared.value
        floor = asked.floor.copy()
        for batch in batches:
            number, v, y = batch.column("list").to_numpy(), batch.column("id").to_numpy(), _matrix(batch.column("vector"))
            order = np.lexsort((v, number))
            number, v, y = number[order], v[order], y[order]
            cuts = [*np.flatnonzero(np.diff(number, prepend=-1)), len(number)]
            for a, b in zip(cuts, cuts[1:]):
                rows = asked.readers(number[a], floor)
                step = max(SCORES // (b - a), 1)
                for c in range(0, len(rows), step):
                    q, ids, scores = _best(asked, rows[c:c + step], floor, v[a:b], y[a:b], k)
                    yield pa.RecordBatch.from_arrays([pa.array(asked.ids[q]), pa.array(ids), pa.array(scores)], ["query_id", "vec_id", "score"])

    found = lists.select("list", "id", "vector").mapInArrow(run, FOUND).groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    out = stage(found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"), "neighbours")
    shared.unpersist()
    return out


def nearest_by_inner_product(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each row of ``queries``.

    Both tables have vec_id and embedding; a query's own vec_id is not among its results.
    Returns query_id, rank from 1, vec_id and score, the exact inner product in double
    precision, with ties in order of vec_id. Vectors that are null, empty or zero, hold
    a null or non-finite component, or differ in length from most others take no part,
    nor do rows without vec_id. Of rows that repeat a vec_id the result has the best one, and of
    queries that do, the smallest vector is used. An empty table gives an empty result, and other columns are ignored.

    The centroids are fitted on up to ``SAMPLE_ROWS`` vectors chosen by a hash of their ids; the lists hold all vectors.
    """
    spark = vectors.sparkSession
    prepare_workers(spark)
    usable = F.expr("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('infinity')) AND exists(vector, x -> x <> 0)")

    def numbers(table: DataFrame) -> DataFrame:
        kind = table.schema["embedding"].dataType.simpleString()
        return (table.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast(kind if kind == "array<float>" else "array<double>").alias("vector"))
                .where(usable).withColumnRenamed("vec_id", "id"))

    stored, asked = numbers(vectors), numbers(queries)
    usual = stored.groupBy(F.size("vector").alias("n")).agg(F.count(F.lit(1)).alias("rows")).orderBy(F.desc("rows"), "n").first()
    nothing = spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    if usual is None:
        return nothing
    stored, asked = (t.where(F.size("vector") == usual["n"]) for t in (stored, asked))
    sample = _matrix(stored.orderBy(unit_hash("id"), "id").limit(SAMPLE_ROWS).select("vector").toArrow().column("vector").combine_chunks())
    centroids = balanced_centroids(sample, min(LISTS, usual["rows"] // LIST_ROWS + 1))
    lists = _in_lists(stored, centroids, max(2 * spark.sparkContext.defaultParallelism, usual["rows"] // 50_000))
    radii = np.zeros(len(centroids))
    for number, radius in lists.groupBy("list").agg(F.max("gap")).collect():
        radii[number] = radius

    asked = stage(asked.groupBy("id").agg(F.min("vector").alias("vector")), "queries")
    passes = asked.count() * usual["n"] // PASS_VALUES + 1
    out = nothing
    for number in range(passes):
        part = asked.where(F.pmod(F.xxhash64("id"), F.lit(passes)) == number).toArrow()
        if not part.num_rows:
            continue
        ids, x = part.column("id").to_numpy(), _matrix(part.column("vector").combine_chunks())
        slack = SLACK * np.linalg.norm(x, axis=1) * (np.linalg.norm(centroids, axis=1) + radii).max()
        near = np.vstack([np.argsort(-x[a:a + 1000] @ centroids.T, axis=1)[:, :FIRST_LISTS] for a in range(0, len(x), 1000)])
        first = Asked(ids, x, np.full(len(x), -np.inf), slack, centroids, radii, near)
        known = _compared(lists, first, k).where(F.col("rank") == k).select("query_id", "score").toArrow()
        floors = dict(zip(known.column("query_id").to_pylist(), known.column("score").to_pylist()))
        floor = np.array([floors.get(i, -np.inf) for i in ids.tolist()])
        out = out.union(_compared(lists, replace(first, floor=floor, near=None), k))
    return out


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest_by_inner_product(vectors, vectors.where("vec_id % 20 = 0"))
