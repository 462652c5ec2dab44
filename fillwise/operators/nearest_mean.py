"""A classifier that learns from every row: the class whose mean of all earlier rows is nearest.

Its state is a sum per class, and sums can be taken apart. Each key is cut into blocks of
rows; the sums of the blocks are added up over the small table of blocks, and every block
then predicts its rows from the sums before it. So all blocks are worked on at once, and
each row is still predicted from exactly the rows before it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import ship_package
from ..sinks.stage import stage

BLOCK_ROWS = 5_000


def _carried(blocks: DataFrame, keys: list[str]) -> DataFrame:
    """For each block (keys, _blk, sums) the element-wise total of ``sums`` over the key's earlier blocks."""
    earlier = Window.partitionBy(*keys, "_at").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    parts = (blocks.select(*keys, "_blk", F.posexplode("sums").alias("_at", "_x"))
             .withColumn("_x", F.coalesce(F.sum("_x").over(earlier), F.lit(0.0))))
    return (parts.groupBy(*keys, "_blk").agg(F.sort_array(F.collect_list(F.struct("_at", "_x"))).alias("_s"))
            .select(*keys, "_blk", F.transform("_s", lambda s: s["_x"]).alias("sums")))


def _before(values: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Running sums of the rows before each row, from ``start`` on."""
    return np.cumsum(np.vstack([start, values[:-1]]), axis=0)


def _filled(rows: pd.DataFrame, columns: list[str], carried: np.ndarray) -> np.ndarray:
    """Values with each gap replaced by the mean of the present values before it, 0 if there are none."""
    x = rows[columns].to_numpy(dtype=float, na_value=np.nan)
    present, d = ~np.isnan(x), len(columns)
    count = _before(present.astype(float), carried[d:])
    mean = _before(np.where(present, x, 0.0), carried[:d]) / np.maximum(count, 1)
    return np.where(present, x, mean)


def nearest_mean(rows: DataFrame, keys: list[str], order_col: str, columns: list[str], label: str, classes: list[str],
                 block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add ``predicted``: for each row of a key, the class whose mean over the key's earlier rows is nearest.

    ``columns`` are doubles, where null and NaN are missing; a gap takes the mean of the earlier present values of its
    column, 0 if there are none. ``order_col`` is a dense position from 0. Squared distances are rounded to 12
    decimals and ties go to the first of ``classes``. A row before which no class was seen has no prediction.
    """
    ship_package(rows.sparkSession)
    rows = stage(rows.withColumn("_blk", F.floor(F.col(order_col) / F.lit(block_rows))), "vectors")
    width = len(columns) + 1
    by_block = [*keys, "_blk"]

    present = [F.when(F.isnan(c), None).otherwise(F.col(c)) for c in columns]
    sums = [F.coalesce(F.sum(x), F.lit(0.0)) for x in present] + [F.count(x).cast("double") for x in present]
    columns_before = stage(_carried(rows.groupBy(*by_block).agg(F.array(*sums).alias("sums")), keys), "column_sums")

    def learn(part: pd.DataFrame, before: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(order_col)
        x = _filled(part, columns, np.array(before["sums"].iloc[0]))
        of_class = [x[part[label].to_numpy() == c] for c in classes]
        out = part[by_block].iloc[:1].copy()
        out["sums"] = [np.concatenate([np.append(s.sum(axis=0), len(s)) for s in of_class])]
        return out

    fields = [rows.schema[k] for k in by_block]
    learned = T.StructType([*fields, T.StructField("sums", T.ArrayType(T.DoubleType()))])
    classes_before = _carried(stage(rows.select(*by_block, order_col, label, *columns).groupBy(*by_block)
                                    .cogroup(columns_before.groupBy(*by_block)).applyInPandas(learn, learned), "class_sums"), keys)

    def predict(part: pd.DataFrame, before: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(order_col)
        x = _filled(part, columns, np.array(before["sums"].iloc[0]))
        start = np.array(before["class_sums"].iloc[0]).reshape(len(classes), width)
        distance = np.full((len(part), len(classes)), np.inf)
        for i, c in enumerate(classes):
            own = (part[label].to_numpy() == c)[:, None]
            totals = _before(np.hstack([x * own, own]), start[i])
            seen = totals[:, -1] > 0
            distance[seen, i] = np.round(((x[seen] - totals[seen, :-1] / totals[seen, -1:]) ** 2).sum(axis=1), 12)
        out = part[[*keys, order_col]].copy()
        out["predicted"] = [classes[i] if np.isfinite(d[i]) else None for d, i in zip(distance, distance.argmin(axis=1))]
        return out

    before = columns_before.join(classes_before.withColumnRenamed("sums", "class_sums"), by_block)
    answer = T.StructType([*[rows.schema[k] for k in [*keys, order_col]], T.StructField("predicted", T.StringType())])
    answers = (rows.select(*by_block, order_col, label, *columns).groupBy(*by_block).cogroup(before.groupBy(*by_block))
               .applyInPandas(predict, answer))
    return rows.drop("_blk").join(answers, [*keys, order_col])
