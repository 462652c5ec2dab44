"""A hash tree over a dataset: one root for all rows, and a proof for each row that it belongs there.

Every row is a leaf. The leaves of a source, in ascending doc_id, are hashed in runs of
three until one node remains, and so are the nodes of all sources. Trees are worked on in
blocks of 2,187 neighbouring nodes: upwards, each block is reduced to one node of the next
table, until one is left; downwards, each block meets the nodes outside it that its proofs
need. No task holds more than one block, however large a source is.
"""

from __future__ import annotations

from collections.abc import Iterable
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sinks.stage import stage
from .positions import with_position
from .workers import prepare_workers

RUN = 3
#: Levels of a block. It holds ``RUN ** LEVELS`` nodes, which one task works on at a time.
LEVELS = 7
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

PATH = "path array<string>, shape array<int>, subroot string, root string"


def row_digest(values: Iterable[Column]) -> Column:
    """SHA-256 over values in a row, each as its bytes after their count and a colon; a null is ``-``."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts]), 256)


def digest(parts: Iterable[str]) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def reduce_block(rows: pd.DataFrame, height: int) -> list[list[str]]:
    """The nodes of a block level by level. A block that is a whole tree ends at its root, others rise ``height`` levels."""
    levels, whole = [rows["node"].tolist()], rows["total"].iloc[0] <= RUN ** height
    while len(levels[-1]) > 1 if whole else len(levels) <= height:
        last = levels[-1]
        levels.append([digest(last[i:i + RUN]) for i in range(0, len(last), RUN)])
    return levels


def siblings_of(levels: list[list[str]], place: int) -> tuple[list[str], list[int]]:
    """The siblings of a node up to the top of its block, and the number of those to its left at each level and in all."""
    path, shape = [], []
    for nodes in levels[:-1]:
        start = place // RUN * RUN
        run = nodes[start:start + RUN]
        path += run[:place - start] + run[place - start + 1:]
        shape += [place - start, len(run) - 1]
        place //= RUN
    return path, shape


def fold(node: str, path: list[str], shape: list[int]) -> str:
    """The root that follows from a node and its siblings."""
    at = 0
    for left, all_ in zip(shape[::2], shape[1::2]):
        node = digest([*path[at:at + left], node, *path[at + left:at + all_]])
        at += all_
    return node


def _parents(nodes: DataFrame, height: int) -> DataFrame:
    """One row per block: its top node, as a node of the next table."""
    def reduce(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("position")
        first, size = rows.iloc[0], RUN ** height
        return pd.DataFrame({"tree": [first["tree"]], "position": [first["position"] // size], "total": [-(-first["total"] // size)],
                             "node": reduce_block(rows, height)[-1]})

    return (nodes.select("tree", "position", "total", "node").groupBy("tree", F.expr(f"position DIV {RUN ** height}"))
            .applyInPandas(reduce, "tree string, position long, total long, node string"))


def _rise(nodes: DataFrame, height: int) -> list[DataFrame]:
    """Tables of nodes, from ``nodes`` up to one node per tree; the number of tables grows with the logarithm of the largest tree."""
    tables = [nodes]
    while not tables[-1].where("total > 1").isEmpty():
        tables.append(stage(_parents(tables[-1], height), "nodes"))
    return tables


def _with_outer(nodes: DataFrame, outer: DataFrame, height: int, work, schema: str) -> DataFrame:
    """Bring each block of ``nodes`` together with its row of ``outer`` (tree, position and the columns of ``PATH``)."""
    return (nodes.groupBy("tree", F.expr(f"position DIV {RUN ** height}").alias("block"))
            .cogroup(outer.groupBy("tree", F.col("position").alias("block"))).applyInPandas(work, schema))


def _descend(nodes: DataFrame, outer: DataFrame, height: int, top: bool) -> DataFrame:
    """The siblings of every node of a table up to the root; below the table of sources (``top``) they start new subroots."""
    def join(rows: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        rows, above = rows.sort_values("position"), above.iloc[0]
        levels = reduce_block(rows, height)
        own = [siblings_of(levels, i) for i in range(len(rows))]
        return pd.DataFrame({
            "tree": rows["tree"], "position": rows["position"], "path": [[*p, *above["path"]] for p, _ in own],
            "shape": [[*s, *above["shape"]] for _, s in own], "subroot": rows["node"] if top else above["subroot"], "root": above["root"]})

    return _with_outer(nodes, outer, height, join, f"tree string, position long, {PATH}")


def dataset_manifest(docs: DataFrame, received: dict[str, Column] | None = None, height: int = LEVELS) -> DataFrame:
    """Hash every row of ``docs`` into one tree, and check the rows as they were ``received`` against its root.

    ``docs`` has the columns doc_id, source, lang, n_chars and text. ``received`` gives the present value of columns
    that may have changed since; a row is verified if its received values and the siblings of its leaf lead to the root.
    Returns per row doc_id, leaf, subroot (of its source), root, proof_sha256 (over the siblings, from the leaf
    to the root), folded_root and verified.

    Null values have a digest of their own, a null source is a source before all others, and null doc_ids
    stand first in theirs. Repeated rows are leaves of their own; rows of one doc_id stand in the order of their
    leaves. ``height`` only changes how the work is cut. Texts of any length are hashed whole. Other columns are left out; an empty table has no rows and no root.
    """
    prepare_workers(docs.sparkSession)
    present = [(received or {}).get(c, F.col(c)) for c in COLUMNS]
    leaves = stage(docs.select(
        F.coalesce(F.concat(F.lit("s"), F.col("source")), F.lit("")).alias("tree"), F.col("doc_id").cast("long").alias("doc_id"),
        row_digest(F.col(c) for c in COLUMNS).alias("node"), row_digest(present).alias("held")), "leaves")
    in_source = _rise(stage(with_position(leaves, "tree", ["doc_id", "node"]), "nodes"), height)
    subroots = in_source[-1].select(F.lit("").alias("tree"), F.col("tree").alias("source"), "node")
    over_sources = _rise(stage(with_position(subroots, "tree", ["source"]), "nodes"), height)

    outer = over_sources[-1].select("tree", "position", F.array().cast("array<string>").alias("path"), F.array().cast("array<int>").alias("shape"),
                                    F.col("node").alias("subroot"), F.col("node").alias("root"))
    for nodes in reversed(over_sources[:-1]):
        outer = stage(_descend(nodes, outer, height, True), "paths")
    outer = over_sources[0].select("position", "source").join(outer.drop("tree"), "position").select(
        F.col("source").alias("tree"), F.lit(0).cast("long").alias("position"), "path", "shape", "subroot", "root")
    for nodes in reversed(in_source[1:-1]):
        outer = stage(_descend(nodes, outer, height, False), "paths")

    def prove(rows: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        rows, above = rows.sort_values("position"), above.iloc[0]
        levels = reduce_block(rows, height)
        outer_path, outer_shape = list(above["path"]), list(above["shape"])
        proofs, folded = [], []
        for i, held in enumerate(rows["held"]):
            path, shape = siblings_of(levels, i)
            path += outer_path
            proofs.append(digest(path))
            folded.append(fold(held, path, shape + outer_shape))
        return pd.DataFrame({"doc_id": rows["doc_id"], "leaf": rows["node"], "subroot": above["subroot"], "root": above["root"],
                             "proof_sha256": proofs, "folded_root": folded, "verified": [f == above["root"] for f in folded]})

    rows = in_source[0].withColumn("doc_id", F.col("doc_id").cast("string"))  # pandas has no integers beside nulls
    proved = _with_outer(rows, outer, height, prove, "doc_id string, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean")
    return proved.withColumn("doc_id", F.col("doc_id").cast("long"))
