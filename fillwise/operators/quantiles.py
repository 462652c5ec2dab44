"""Exact medians of groups of any size, by counting instead of sorting."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sinks.stage import stage

BINS = 1_000


def grouped_median(rows: DataFrame, keys: list[str], column: str, bins: int = BINS) -> DataFrame:
    """``keys`` and the ``median`` of the present values of ``column`` (a finite number) in each group.

    The one or two middle values are found by rank: each pass counts the values between two bounds in
    equal ``bins`` and keeps the bin that holds the rank, until its values are all equal. So no task holds a
    group, and the counts have ``bins`` rows per group and rank at most. A group without values is left out.
    """
    values = stage(rows.select(*keys, F.col(column).cast("double").alias("_x")).where("_x IS NOT NULL"), "values")
    ends = values.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.min("_x").alias("_low"), F.max("_x").alias("_high"))
    # _side tells the two middle ranks apart; _skip counts the values below _low.
    open_ = stage(ends.select(*keys, F.posexplode(F.array(F.expr("(_n - 1) DIV 2"), F.expr("_n DIV 2"))).alias("_side", "_rank"),
                              F.lit(0).cast("long").alias("_skip"), "_low", "_high"), "ranks")
    found = None
    while True:
        done = open_.where("_low = _high").select(*keys, "_side", F.col("_low").alias("_x"))
        found = done if found is None else found.unionByName(done)
        open_ = open_.where("_low < _high")
        if open_.isEmpty():
            break
        place = F.least(F.floor((F.col("_x") - F.col("_low")) / (F.col("_high") - F.col("_low")) * bins), F.lit(bins - 1))
        inside = (values.join(open_, keys).where("_x BETWEEN _low AND _high")
                  .groupBy(*keys, "_side", "_rank", "_skip", place.alias("_bin"))
                  .agg(F.count(F.lit(1)).alias("_n"), F.min("_x").alias("_low"), F.max("_x").alias("_high")))
        below = Window.partitionBy(*keys, "_side").orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
        counted = inside.withColumn("_skip", F.col("_skip") + F.coalesce(F.sum("_n").over(below), F.lit(0)))
        open_ = stage(counted.where("_rank >= _skip AND _rank < _skip + _n").select(*keys, "_side", "_rank", "_skip", "_low", "_high"), "ranks")
    return found.groupBy(*keys).agg((F.sum("_x") / 2).alias("median"))
