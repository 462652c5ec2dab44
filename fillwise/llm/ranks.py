"""Global row numbers without one task that holds all rows of a key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Expected rows of one piece, which one task numbers.
PIECE_ROWS = 10_000


def unit_hash(*columns: Column | str, seed: int = 0) -> Column:
    """A seeded, repeatable, uniform draw from [0, 1) for the values of ``columns``."""
    return F.pmod(F.xxhash64(F.lit(seed), *columns), F.lit(1 << 53)) / F.lit(float(1 << 53))


def with_rank(rows: DataFrame, keys: list[str], position: str, ties: list[str], name: str, total: str) -> DataFrame:
    """Number the rows of each key from 0 in the order of ``position`` and then ``ties``.

    ``position`` is a column of about uniform values in [0, 1]. Rows are cut by it into
    pieces of about ``PIECE_ROWS``; pieces are counted, a running sum over the small
    table of counts gives each piece its first number, and rows are numbered inside
    their piece. ``total`` gets the number of rows of the key. Null keys are a key.
    """
    pieces = rows.count() // PIECE_ROWS + 1
    rows = rows.withColumn("_piece", F.floor(F.col(position) * pieces).cast("int"))
    counts = rows.groupBy(*keys, "_piece").agg(F.count(F.lit(1)).alias("_n"))
    whole = Window.partitionBy(*keys)
    so_far = whole.orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], F.col("_piece").alias("_p"),
                           F.coalesce(F.sum("_n").over(so_far), F.lit(0)).alias("_before"), F.sum("_n").over(whole).alias(total))
    same = F.col("_piece") == F.col("_p")
    for i, k in enumerate(keys):
        same &= F.col(k).eqNullSafe(F.col(f"_k{i}"))
    inside = Window.partitionBy(*keys, "_piece").orderBy(position, *ties)
    return (rows.join(counts, same)
            .withColumn(name, F.col("_before") + F.row_number().over(inside) - 1)
            .drop("_piece", "_p", "_before", *[f"_k{i}" for i in range(len(keys))]))
