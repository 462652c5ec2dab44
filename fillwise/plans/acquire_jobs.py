"""Scoring along the stream, choosing, pricing and buying missing values under a budget.

The jobs share one staged unit stream per run. Merits along the stream come
from the previous 200 rows of the line (``sliding``); the merits in force at a
row are those of the latest row with a missing feature (``merits_as_of``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..catalog import Feature, features_from_catalog
from ..functions.columns import uniform
from ..operators import budget, selection, sliding
from ..operators.prep import KEYS
from ..sinks.stage import stage
from ..sources.tables import LABEL, read_named, unit_stream
from ..session import work_dir

B = 1.0
K = 2
STRATEGY = "k-best"
SEED = 42


def features(spark: SparkSession, base_dir: str) -> list[Feature]:
    return features_from_catalog(read_named(spark, base_dir, "measure_catalog"))


def staged_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    return stage(unit_stream(read_named(spark, base_dir, "units").drop("note")), "unit_stream")


def observed_merits(stream: DataFrame, feats: list[Feature]) -> DataFrame:
    """Sliding-window merits of every stream row over observed values."""
    return sliding.sliding_merits(sliding.scale_observed(stream, feats), feats)


def sliding_feature_merits_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per stream row, the merits over the line's previous 200 rows as a feature -> merit map."""
    feats = features(spark, base_dir)
    m = sliding.sliding_merits(sliding.scale_observed(staged_stream(spark, base_dir), feats), feats)
    return m.select(*KEYS, sliding.merits_map(feats).alias("merits"))


def rows_with_merits(spark: SparkSession, base_dir: str, scorer=None,
                     stream: DataFrame | None = None) -> tuple[DataFrame, list[Feature]]:
    """Stream rows with their feature values and the merits in force (``m_<feature>``).

    The default scorer is sliding-window AED with merits as of the latest incomplete
    row (and ``as_of_seq``); any scorer from ``fillwise.operators.scorers`` can be given.
    """
    feats = features(spark, base_dir)
    stream = stream if stream is not None else staged_stream(spark, base_dir)
    if scorer is None:
        merits = sliding.merits_as_of(stream, observed_merits(stream, feats), feats)
    else:
        merits = scorer(stream, feats).drop("as_of_seq")
    rows = stream.join(merits.drop("unit_id", "loaded_at"), ["line_id", "seq"])
    return rows, feats


def merits_as_of_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The merits in force at every row, and the row they were computed at."""
    rows, feats = rows_with_merits(spark, base_dir)
    return rows.select(*KEYS, "as_of_seq", sliding.merits_map(feats).alias("merits"))


def random_merits_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """A seeded uniform merit for each missing feature of each stream row."""
    feats = features(spark, base_dir)
    stream = unit_stream(read_named(spark, base_dir, "units"))
    missing = selection.missing_features(feats, stream.schema)
    return (stream.select(*KEYS, F.explode(missing).alias("feature"))
            .withColumn("merit", uniform(SEED, "unit_id", "loaded_at", "feature")))


def _incomplete(rows: DataFrame, feats: list[Feature]) -> DataFrame:
    return rows.where(F.size(selection.missing_features(feats, rows.schema)) > 0)


def _select_job(strategy: str):
    def job(spark: SparkSession, base_dir: str) -> DataFrame:
        rows, feats = rows_with_merits(spark, base_dir)
        return selection.with_candidates(_incomplete(rows, feats), feats, strategy, K).select(*KEYS, "candidates")
    job.__doc__ = f"Purchase candidates of every incomplete row by the {strategy} strategy (k = {K})."
    return job


select_k_best_job = _select_job("k-best")
select_k_global_best_job = _select_job("k-global-best")
select_k_max_mean_job = _select_job("k-max-mean")


def row_quality_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Known features, those with a merit, and the mean merit of the known features."""
    rows, feats = rows_with_merits(spark, base_dir)
    known = selection.known_features(feats, rows.schema)
    n_scored = sum((F.when(F.array_contains(known, f.name) & F.col(sliding.merit_col(f)).isNotNull(), 1)
                    .otherwise(0) for f in feats), F.lit(0))
    return rows.select(*KEYS, F.size(known).cast("int").alias("n_known"), n_scored.cast("int").alias("n_scored"),
                       selection.quality(feats, known).alias("quality"))


def make_offers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Offers of every row with candidates (k-best, k = 2): total price and expected gain."""
    rows, feats = rows_with_merits(spark, base_dir)
    o = selection.make_offers(rows, feats, STRATEGY, K)
    return o.where("has_offer").select(*KEYS, "candidates", "total_cost", "quality_before", "quality_after", "gain")


DECISION_COLS = ["unit_id", "loaded_at", "line_id", "seq", "candidates", "total_cost", "gain", "approved",
                 "n_acquired", "spent", "received"]


def decide_no_feedback(rows: DataFrame, feats: list[Feature], strategy: str = STRATEGY, k: int = K,
                       b: float = B) -> DataFrame:
    """Offers from merits over observed values, decided per line by the simple gate."""
    selection.check_strategy(strategy, k)
    offers = selection.make_offers(rows, feats, strategy, k)
    gate_in = offers.select("line_id", "seq", "unit_id", "loaded_at", F.col("has_offer").alias("is_offer"),
                            "candidates", "total_cost", "gain", F.col("total_cost").alias("cost"))
    # The offer columns ride through the gate, so the offers are computed once.
    d = budget.run_gate(gate_in, ["line_id"], "seq", budget.SimpleBudget(b),
                        ["unit_id", "loaded_at", "line_id", "candidates", "total_cost", "gain"])
    n_acq = F.when(F.col("approved"), F.size("candidates")).otherwise(F.lit(0)).cast("int")
    return d.select("unit_id", "loaded_at", "line_id", "seq", "candidates", "total_cost", "gain", "approved",
                    n_acq.alias("n_acquired"), "spent", "received")


def apply_acquisitions(stream: DataFrame, decisions: DataFrame, truth: DataFrame, feats: list[Feature]) -> DataFrame:
    """Enriched rows: approved candidates take their audited value (even NULL), all or none."""
    t = truth.select("unit_id", *[F.col(f.name).alias(f"_t_{f.name}") for f in feats])
    paid = decisions.where("approved").select("line_id", "seq", "unit_id", F.col("candidates").alias("bought")).join(t, "unit_id", "left")
    # Only bought values travel to the stream's rows.
    paid = paid.select("line_id", "seq", "bought", *[F.when(F.array_contains("bought", f.name), F.col(f"_t_{f.name}")).alias(f"_t_{f.name}")
                                                     for f in feats])
    d = stream.join(paid, ["line_id", "seq"], "left").withColumn("bought", F.coalesce("bought", F.array().cast("array<string>")))
    cols = []
    for f in feats:
        take = F.array_contains("bought", f.name) & F.col(f.name).isNull()
        cols.append(F.when(take, F.col(f"_t_{f.name}")).otherwise(F.col(f.name)).alias(f.name))
    return d.select(*KEYS, *cols, "bought", F.size("bought").cast("int").alias("n_acquired"), LABEL)


def acquire_no_feedback(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                        strategy: str = STRATEGY, k: int = K, b: float = B, scorer=None,
                        stream: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Decision log and enriched rows, both written below ``out_dir``.

    Strategy and parameters are checked before any work.
    """
    selection.check_strategy(strategy, k)
    if b < 0:
        raise ValueError("budget per row must not be negative")
    out_dir = out_dir or work_dir(spark, "acquire_no_feedback")
    stream = stream if stream is not None else staged_stream(spark, base_dir)
    rows, feats = rows_with_merits(spark, base_dir, scorer, stream)
    decisions = decide_no_feedback(rows, feats, strategy, k, b)
    decisions.write.mode("overwrite").parquet(f"{out_dir}/decisions")
    decisions = spark.read.parquet(f"{out_dir}/decisions")
    truth = read_named(spark, base_dir, "unit_truth")
    enriched = apply_acquisitions(stream, decisions, truth, feats)
    enriched.write.mode("overwrite").parquet(f"{out_dir}/enriched")
    return decisions, spark.read.parquet(f"{out_dir}/enriched")


def acquire_no_feedback_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decision log of buying values per line without feedback into the merits."""
    decisions, _ = acquire_no_feedback(spark, base_dir)
    return decisions


def apply_acquisitions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units enriched with the audited values of every approved purchase."""
    _, enriched = acquire_no_feedback(spark, base_dir)
    return enriched


def acquisitions_by_feature_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per line and feature: times offered, times bought, spend and share of missing cells bought."""
    stream = staged_stream(spark, base_dir)
    decisions, _ = acquire_no_feedback(spark, base_dir, stream=stream)
    feats = features(spark, base_dir)
    missing = (stream.select("line_id", F.explode(selection.missing_features(feats, stream.schema)).alias("feature"))
               .groupBy("line_id", "feature").agg(F.count(F.lit(1)).alias("_missing")))
    offered = (decisions.where(F.col("candidates").isNotNull())
               .select("line_id", "approved", F.explode("candidates").alias("feature"))
               .groupBy("line_id", "feature")
               .agg(F.count(F.lit(1)).alias("offered"), F.count_if("approved").alias("bought")))
    names = F.array(*[F.struct(F.lit(f.name).alias("feature"), F.lit(f.cost).alias("price")) for f in feats])
    grid = stream.select("line_id").distinct().select("line_id", F.explode(names).alias("c")).select(
        "line_id", "c.feature", "c.price")
    d = grid.join(offered, ["line_id", "feature"], "left").join(missing, ["line_id", "feature"], "left")
    bought = F.coalesce("bought", F.lit(0))
    return d.select("line_id", "feature", F.coalesce("offered", F.lit(0)).alias("offered"), bought.alias("bought"),
                    (bought * F.col("price")).alias("spent"),
                    F.when(F.coalesce("_missing", F.lit(0)) == 0, F.lit(0.0))
                    .otherwise(bought / F.col("_missing")).alias("bought_share"))


def custom_scorer_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Offers of every incomplete row when a user's scorer replaces AED: here the cost-only
    scorer (merit = 1 / (1 + price)), plugged into the same selection and pricing."""
    from ..operators.scorers import price_scorer
    rows, feats = rows_with_merits(spark, base_dir, price_scorer())
    o = selection.make_offers(rows, feats, STRATEGY, K)
    return o.where("has_offer").select(*KEYS, "candidates", "total_cost", "quality_before", "quality_after", "gain")
