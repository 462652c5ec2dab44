"""Feature merits that follow a growing table: each load day's units are read once.

A merit needs, per line and class, only how many values a feature has, their sum, and how often each
text occurs. These counts are kept per load day below a folder and add up over days. Copies of a load
share its time, so they fall on one day and are counted once. Writing a day again replaces its counts,
so a repeated or interrupted night does no harm, and days can come in any order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..catalog import Feature
from ..functions.columns import utc_day
from ..operators import scoring
from ..sources.tables import LABEL

STATS = "line_id long, feature string, defect_class string, value string, n long, total double, load_day date"
GROUP = ["line_id", "load_day"]


def day_statistics(units: DataFrame, features: list[Feature]) -> DataFrame:
    """Counts and sums per line, load day, feature and class; texts are counted value by value."""
    cells = [F.struct(F.lit(f.name).alias("feature"), (F.col(f.name) if f.kind == "categorical" else F.lit(None)).cast("string").alias("value"),
                      (F.lit(None) if f.kind == "categorical" else F.col(f.name)).cast("double").alias("number")) for f in features]
    return (scoring.clean_labelled(units).select("line_id", F.col(LABEL).alias("defect_class"), utc_day("loaded_at").alias("load_day"),
                                                 F.explode(F.array(*cells)).alias("c"))
            .groupBy("line_id", "load_day", "defect_class", "c.feature", "c.value")
            .agg(F.count(F.coalesce("c.value", F.col("c.number").cast("string"))).alias("n"), F.sum("c.number").alias("total")))


def add_days(store: str, units: DataFrame, features: list[Feature], days: list[dt.date] | None = None) -> None:
    """Count the units of the given load days (all, if none are given) into ``store``, replacing earlier counts of those days."""
    if days is not None:
        ends = [F.to_timestamp(F.lit(f"{d} 00:00:00+00:00")) for d in (min(days), max(days) + dt.timedelta(days=1))]
        units = units.where((F.col("loaded_at") >= ends[0]) & (F.col("loaded_at") < ends[1]) & utc_day("loaded_at").isin(days))
    (day_statistics(units, features).repartition("load_day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("load_day").parquet(store))


def merits_after(spark: SparkSession, store: str, features: list[Feature], days: list[dt.date] | None = None) -> DataFrame:
    """The merits of every line after each of the given load days (all, if none are given) on which it loaded a labelled unit.

    They cover all units loaded up to the end of the day. Returns line_id, load_day, feature, n (present values),
    aed and merit, for features with a present value so far.
    """
    stats = spark.read.schema(STATS).parquet(store)
    if days is None:
        days = [r[0] for r in stats.select("load_day").distinct().collect()]  # one per day
    if not days:
        return spark.createDataFrame([], "line_id long, load_day date, feature string, n long, aed double, merit double")
    days = sorted(days)
    loaded = stats.where(F.col("load_day").isin(days)).select(*GROUP).distinct()

    wanted = F.array(*[F.lit(d) for d in days])
    key = ["line_id", "feature", "defect_class", "value"]
    # Counts enter at the first wanted day that includes them, and are carried to all later ones.
    entered = (stats.where((F.col("load_day") <= F.lit(days[-1])) & (F.col("n") > 0))
               .withColumn("load_day", F.element_at(F.filter(wanted, lambda d: d >= F.col("load_day")), 1))
               .groupBy(*key, "load_day").agg(F.sum("n").alias("n"), F.sum("total").alias("total")))
    steps = entered.groupBy(*key).agg(F.map_from_entries(F.collect_list(F.struct("load_day", F.struct("n", "total")))).alias("_by_day"))
    so_far = Window.partitionBy(*key).orderBy("load_day").rowsBetween(Window.unboundedPreceding, 0)
    totals = (steps.withColumn("load_day", F.explode(wanted)).withColumn("_step", F.col("_by_day")[F.col("load_day")])
              .select(*key, "load_day", F.sum("_step.n").over(so_far).alias("n"), F.sum("_step.total").over(so_far).alias("total"))
              .where("n > 0").join(loaded, GROUP))

    texts = [f.name for f in features if f.kind == "categorical"]
    numbers = totals.where(~F.col("feature").isin(texts)).withColumn("mean", F.col("total") / F.col("n"))
    of_class = Window.partitionBy(*GROUP, "feature", "defect_class")
    shares = totals.where(F.col("feature").isin(texts)).withColumn("share", F.col("n") / F.sum("n").over(of_class))
    aed = scoring.numeric_aed(numbers, GROUP).unionByName(scoring.categorical_aed(shares, GROUP))
    present = totals.groupBy(*GROUP, "feature").agg(F.sum("n").alias("n"))
    return (aed.join(present, [*GROUP, "feature"]).join(F.broadcast(scoring.catalog_frame(spark, features)), "feature")
            .select(*GROUP, "feature", "n", F.round("aed", 9).alias("aed"), F.round(scoring.merit_of(F.col("aed"), F.col("price")), 9).alias("merit")))
