"""Reviews after the fact: money spent for nothing, budget policies against hindsight, and gaps that hurt the classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..catalog import Feature
from ..functions.columns import nan_to_null
from ..operators import budget
from ..operators.metrics import grouped_metrics
from ..sinks.stage import stage
from ..sources.tables import read_named
from .acquire_jobs import features, staged_stream
from .budget_jobs import B, requests
from .feedback_jobs import run_feedback
from .metrics_jobs import _grouped_metrics_sql


def wasted_purchases(log: DataFrame, stream: DataFrame, truth: DataFrame, feats: list[Feature]) -> DataFrame:
    """Purchases of a run per line and feature, by what became of them.

    A bought value is *empty* when the audit has none, else *known* when an earlier row of the unit had it
    delivered or bought, else *free later* when a later row delivers it, else useful. What was delivered takes
    one aggregate per unit, so rows of a unit are never compared in pairs.
    """
    names = F.array(*[F.lit(f.name) for f in feats])

    def delivered(f: Feature):
        at = F.when(F.col(f.name).isNotNull(), F.col("loaded_at"))
        return F.struct(F.min(at).alias("first"), F.max(at).alias("last"))

    seen = stream.groupBy("unit_id").agg(F.map_from_arrays(names, F.array(*[delivered(f) for f in feats])).alias("seen"))
    present = nan_to_null(truth).dropDuplicates(["unit_id"]).select(
        "unit_id", F.array_compact(F.array(*[F.when(F.col(f.name).isNotNull(), F.lit(f.name)) for f in feats])).alias("present"))
    bought = log.where("approved").select("line_id", "unit_id", "loaded_at", F.explode("candidates").alias("feature"))
    first_bought = F.min("loaded_at").over(Window.partitionBy("unit_id", "feature"))
    cell = F.col("seen")[F.col("feature")]
    outcome = (F.when(~F.coalesce(F.array_contains("present", F.col("feature")), F.lit(False)), "empty")
               .when(F.least(cell["first"], "first_bought") < F.col("loaded_at"), "known")
               .when(cell["last"] > F.col("loaded_at"), "free_later").otherwise("useful"))
    prices = log.sparkSession.createDataFrame([(f.name, f.cost) for f in feats], "feature string, price double")
    return (bought.withColumn("first_bought", first_bought).join(seen, "unit_id").join(present, "unit_id", "left")
            .groupBy("line_id", "feature").agg(
                F.count(F.lit(1)).alias("bought"), *[F.count_if(outcome == o).alias(f"n_{o}") for o in ("empty", "known", "free_later", "useful")])
            .join(F.broadcast(prices), "feature")
            .select("line_id", "feature", "bought", "n_empty", "n_known", "n_free_later", "n_useful",
                    (F.col("bought") * F.col("price")).alias("spent"), ((F.col("bought") - F.col("n_useful")) * F.col("price")).alias("wasted")))


def wasted_purchases_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Money that the row-by-row run spent on values that were empty, known already or free later."""
    stream, truth, feats = staged_stream(spark, base_dir), read_named(spark, base_dir, "unit_truth"), features(spark, base_dir)
    return wasted_purchases(run_feedback(stream, truth, feats, "row", merits_every=0), stream, truth, feats)


#: Offers whose gain per unit of cost agrees to about a thousandth share a grade.
GRADES = 1000


def best_gains(offers: DataFrame, budgets: DataFrame, keys: list[str]) -> DataFrame:
    """The greatest gain that each budget (keys..., policy, spent) could have bought from the ``offers`` (keys..., gain, cost) of its key.

    Any fraction of an offer may be bought, so the best choice takes offers by gain per unit of cost. Sums per
    grade of that ratio show which grade the budget ends in; only its offers are put in order, however many a key has.
    """
    ratio = F.col("gain") / F.col("cost")
    graded = offers.where("gain > 0").withColumn("grade", F.when(F.col("cost") > 0, F.floor(F.log(ratio) * GRADES)).otherwise(F.lit((1 << 62))))
    by_grade = Window.partitionBy(*keys).orderBy(F.desc("grade")).rowsBetween(Window.unboundedPreceding, -1)
    grades = graded.groupBy(*keys, "grade").agg(F.sum("gain").alias("grade_gain"), F.sum("cost").alias("grade_cost"))
    grades = grades.withColumn("before", F.coalesce(F.sum("grade_cost").over(by_grade), F.lit(0.0))).join(budgets, keys)
    whole = F.col("before") + F.col("grade_cost") <= F.col("spent")
    full = grades.where(whole).select(*keys, "policy", F.col("grade_gain").alias("part"))
    last = grades.where(~whole & (F.col("before") < F.col("spent"))).select(*keys, "policy", "grade", "before", "spent")
    inside = Window.partitionBy(*keys, "policy").orderBy(F.desc(ratio), "cost").rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("spent") - F.col("before") - F.coalesce(F.sum("cost").over(inside), F.lit(0.0))
    split = (graded.join(last, [*keys, "grade"]).withColumn("left", left)
             .select(*keys, "policy", (F.col("gain") * F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col("left") / F.col("cost")))).alias("part")))
    return full.unionByName(split).groupBy(*keys, "policy").agg(F.sum("part").alias("best_gain"))


def budget_hindsight_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the simple gate and the incremental percentile filter gained per account, against the most that the same money could buy."""
    stream = requests(spark, base_dir, staged=True)
    offers = stream.select("request_id", "is_offer", F.col("quality_gain").alias("gain"), "cost")
    parts = []
    for name, decided in (("simple", budget.simple_budget_gate(stream, B)), ("ipf", budget.ipf_budget_gate(stream, B, 200, 16.0))):
        def total(column: str):
            return F.coalesce(F.sum(F.when(F.col("approved"), F.col(column))), F.lit(0.0)).alias(column)

        parts.append(decided.select("request_id", "account_id", "approved").join(offers, "request_id").groupBy("account_id")
                     .agg(F.count_if("is_offer").alias("offers"), total("cost"), total("gain")).withColumn("policy", F.lit(name)))
    bought = stage(parts[0].unionByName(parts[1]).withColumnRenamed("cost", "spent"), "bought-by-policy")
    best = best_gains(stream.where("is_offer").select("account_id", F.col("quality_gain").alias("gain"), "cost"),
                      bought.select("account_id", "policy", "spent"), ["account_id"])
    gain = F.round("gain", 6)
    most = F.greatest(F.round(F.coalesce("best_gain", F.lit(0.0)), 6), gain, F.lit(0.0))
    return (bought.join(best, ["account_id", "policy"], "left").select("account_id", "policy", "offers", "spent", gain.alias("gain"), most.alias("best_gain"))
            .withColumn("captured", F.when(F.col("best_gain") > 0, F.col("gain") / F.col("best_gain"))))


def quality_by_missing_feature(outputs: DataFrame, units: DataFrame, feats: list[Feature]) -> DataFrame:
    """Accuracy and kappa over the units that first arrived with, and without, each measurement."""
    flags = F.struct(*[F.col(f.name).isNull().alias(f.name) for f in feats])
    first = nan_to_null(units.select("unit_id", "loaded_at", *[f.name for f in feats])).groupBy("unit_id").agg(F.min_by(flags, "loaded_at").alias("missing"))
    cells = F.explode(F.array(*[F.struct(F.lit(f.name).alias("feature"), F.col("missing")[f.name].alias("is_missing")) for f in feats]))
    rows = outputs.select("unit_id", "actual", "predicted").join(first, "unit_id").select("actual", "predicted", cells.alias("c")).select("actual", "predicted", "c.*")
    group = ["feature", "is_missing"]
    return (grouped_metrics(rows, group).join(rows.groupBy(*group).agg(F.count(F.lit(1)).alias("n_rows")), group)
            .select(*group, "n_rows", "n", "correct", "accuracy", "kappa"))


def quality_by_missing_feature_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which gaps hurt the deployed classifier: its quality on units with and without each measurement."""
    return quality_by_missing_feature(read_named(spark, base_dir, "model_outputs"), read_named(spark, base_dir, "units"), features(spark, base_dir))


# Reference SQL (DuckDB): one branch per measurement.

_FIRST_DELIVERY = "SELECT DISTINCT ON (unit_id) * FROM units ORDER BY unit_id, loaded_at"
_BY_MISSING = " UNION ALL ".join(
    f"SELECT actual, predicted, '{name}' AS feature, {name} IS NULL{f' OR isnan({name})' if real else ''} AS is_missing "
    f"FROM model_outputs JOIN ({_FIRST_DELIVERY}) USING (unit_id)"
    for name, real in (("temp_c", True), ("pressure_kpa", True), ("vibration_mm_s", True), ("torque_nm", True), ("humidity_pct", True),
                       ("cycle_ms", False), ("material", False), ("shift", False), ("coated", False)))

QUALITY_BY_MISSING_FEATURE_SQL = f"""
WITH x AS (SELECT feature, is_missing, count(*) AS n_rows FROM ({_BY_MISSING}) GROUP BY ALL)
SELECT feature, is_missing, n_rows, n, correct, accuracy, kappa
FROM ({_grouped_metrics_sql('feature, is_missing', _BY_MISSING)}) JOIN x USING (feature, is_missing)"""
