"""Exact row numbers in the order of any columns, without one task that holds all rows of a key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sinks.stage import stage
from .joins import join_checked


def with_position(rows: DataFrame, key: str, order: list[str], name: str = "position", total: str = "total") -> DataFrame:
    """Number the rows of each ``key`` (a string, not null) from 0 in ascending ``order``, and add its row count as ``total``.

    Rows are sorted over the whole cluster by key and order, so a large key spreads over many tasks, and
    stored. The few stretches of each key are then counted, and running sums give each its first number.
    ``rows`` should be a stored table, for Spark reads it twice. Nulls come first; equal rows get different numbers.
    """
    by = [key, *[c for c in order if c != key]]
    placed = stage(rows.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("_at", F.monotonically_increasing_id()), "placed")
    placed = placed.withColumn("_part", F.shiftright("_at", 33))
    whole = Window.partitionBy(key)
    stretches = placed.groupBy(key, "_part").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n")).select(
        F.struct(key, "_part").alias("_stretch"), "_first",
        F.coalesce(F.sum("_n").over(whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        F.sum("_n").over(whole).alias(total))
    return (join_checked(placed.withColumn("_stretch", F.struct(key, "_part")), stretches, "_stretch", "inner", "100")
            .withColumn(name, F.col("_before") + F.col("_at") - F.col("_first"))
            .select(*[c for c in rows.columns if c not in (name, total)], name, total))
