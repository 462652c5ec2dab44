"""Does buying values pay? A classifier on the same units as delivered, as enriched and as fully audited."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..catalog import Feature
from ..functions.columns import utc_day
from ..operators import metrics, prep
from ..operators.encoding import levels_of
from ..operators.nearest_mean import nearest_mean
from ..sinks.stage import stage
from ..sources.tables import LABEL, read_named
from .acquire_jobs import features, staged_stream
from .feedback_jobs import run_feedback

ROW = ["line_id", "seq"]


def unit_versions(paired: DataFrame, log: DataFrame, feats: list[Feature]) -> DataFrame:
    """Every unit row three times: observed, enriched (with the log's purchases) and audited (all gaps filled
    that can be), with the values as its line scales them and what the added ones cost."""
    audited_cost = sum((F.when(F.col(f"obs_{f.name}").isNull() & F.col(f"true_{f.name}").isNotNull(), F.lit(f.cost)).otherwise(0.0)
                        for f in feats), F.lit(0.0))
    rows = (prep.running_minmax(paired, feats, keep_categorical=True).join(paired.select(*ROW, audited_cost.alias("_audited")), ROW)
            .join(log.select(*ROW, "candidates", "approved", "total_cost"), ROW))

    def version(name: str, spent: Column, value) -> Column:
        return F.struct(F.lit(name).alias("version"), spent.cast("double").alias("spent"), *[value(f).alias(f.name) for f in feats])

    def bought(f: Feature) -> Column:
        return F.when(F.col("approved") & F.array_contains("candidates", f.name), F.col(f"true_{f.name}")).otherwise(F.col(f"obs_{f.name}"))

    versions = F.array(
        version("observed", F.lit(0.0), lambda f: F.col(f"obs_{f.name}")),
        version("enriched", F.when(F.col("approved"), F.col("total_cost")).otherwise(0.0), bought),
        version("audited", F.col("_audited"), lambda f: F.coalesce(f"obs_{f.name}", f"true_{f.name}")))
    return rows.select(*ROW, LABEL, F.explode(versions).alias("v")).select(*ROW, LABEL, "v.*")


def acquisition_payoff_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly quality of a classifier on each version of the units, and what the version cost.

    Each line and version has a classifier of its own, which learns from every row after it has predicted it.
    """
    feats, stream = features(spark, base_dir), staged_stream(spark, base_dir)
    truth = read_named(spark, base_dir, "unit_truth")
    log = run_feedback(stream, truth, feats, "row", merits_every=0)
    rows = stage(unit_versions(stage(prep.pair_with_truth(stream, truth, feats), "paired"), log, feats), "unit_versions")
    texts = [f.name for f in feats if f.kind == "categorical"]
    levels = levels_of(rows, texts)
    columns = [f.name for f in feats if f.kind != "categorical"]
    indicators = {f"{c}_{i}": (F.col(c) == F.lit(v)).cast("double") for c in texts for i, v in enumerate(levels[c])}  # null when missing
    vectors = rows.select("version", *ROW, LABEL, "spent", *columns, *[x.alias(name) for name, x in indicators.items()])
    classes = sorted(r[0] for r in stream.select(LABEL).distinct().collect())
    weeks = stream.select(*ROW, F.trunc(utc_day("observed_at"), "week").alias("week_start"))
    predicted = stage(nearest_mean(vectors, ["version", "line_id"], "seq", [*columns, *indicators], LABEL, classes)
                      .select("version", *ROW, LABEL, "predicted", "spent").join(weeks, ROW), "predicted")
    by_week = ["version", "week_start"]
    quality = metrics.grouped_metrics(predicted, by_week, actual=LABEL)
    return quality.join(predicted.groupBy(*by_week).agg(F.sum("spent").alias("spent")), by_week)
