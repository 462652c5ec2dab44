"""Acquisition runs with feedback: block-refreshed merits, or the row-by-row run.

Both walk each line in order with a keyed scan (lines in parallel, bounded state
per line); the parallel parts (ordering, pairing with the audited values) are ordinary Spark plans before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..catalog import Feature
from ..functions.columns import utc_day
from ..operators import prep
from ..operators.budget import IPFBudget, SimpleBudget
from ..operators.feedback import FeedbackAcquirer, ScoringWindow, WindowScorer, scaled_feedback_step
from ..operators.information_gain import InformationGain
from ..operators.keyed_scan import DEFAULT_CHUNK_ROWS, keyed_scan
from ..operators.metrics import running_metrics
from ..operators.quantiles import grouped_median
from ..operators.sequence import running, with_sequence
from ..sinks.stage import stage
from ..sources.tables import read_named
from ..session import work_dir
from .acquire_jobs import apply_acquisitions, features, staged_stream

B = 1.0
K = 2
WINDOW = 200
PENALTY = 16.0
BLOCK_ROWS = 1000

FEEDBACK_SCHEMA = T.StructType([
    T.StructField("unit_id", T.LongType()), T.StructField("loaded_at", T.TimestampType()),
    T.StructField("line_id", T.LongType()), T.StructField("seq", T.LongType()),
    T.StructField("candidates", T.ArrayType(T.StringType())), T.StructField("total_cost", T.DoubleType()),
    T.StructField("gain", T.DoubleType()), T.StructField("approved", T.BooleanType()),
    T.StructField("n_acquired", T.IntegerType()), T.StructField("spent", T.DoubleType()),
    T.StructField("received", T.DoubleType()), T.StructField("threshold", T.DoubleType()),
    T.StructField("merits", T.StringType())])

DECISION_COLS = ["unit_id", "loaded_at", "line_id", "seq", "candidates", "total_cost", "gain", "approved",
                 "n_acquired", "spent", "received"]


def run_feedback(stream: DataFrame, truth: DataFrame, feats: list[Feature], mode: str, k: int = K,
                 b: float = B, window: int = WINDOW, penalty: float = PENALTY, block_rows: int = BLOCK_ROWS,
                 chunk_rows: int = DEFAULT_CHUNK_ROWS, strategy: str = "k-best",
                 scorer: str | WindowScorer | type[ScoringWindow] = "aed", digits: int | None = None,
                 merits_every: int = 1) -> DataFrame:
    """Decision log of a feedback run (with the merits in force as JSON, at every ``merits_every``-th row; 0: nowhere).

    Any selection strategy can be used, and in place of AED a function of the scoring window or a scorer with statistics
    of its own.
    """
    policy = IPFBudget(b, window, penalty) if mode == "row" else SimpleBudget(b)
    step = FeedbackAcquirer(feats, policy, mode=mode, k=k, window=window, block_rows=block_rows, strategy=strategy,
                            scorer=scorer, digits=digits, merits_every=merits_every)
    return keyed_scan(prep.pair_with_truth(stream, truth, feats).drop("has_truth"), ["line_id"], "seq", scaled_feedback_step(feats, step),
                      FEEDBACK_SCHEMA, name=f"acquire_{mode}", chunk_rows=chunk_rows,
                      lengths=stream.groupBy("line_id").agg(F.count(F.lit(1)).alias("n")))


def acquire_with_feedback(spark: SparkSession, base_dir: str, mode: str, out_dir: str | None = None,
                          stream: DataFrame | None = None, **options) -> tuple[DataFrame, DataFrame]:
    """Decision log and enriched rows of a feedback run, written below ``out_dir``. ``options`` go to ``run_feedback``."""
    out_dir = out_dir or work_dir(spark, f"acquire_{mode}_feedback")
    feats = features(spark, base_dir)
    stream = stream if stream is not None else staged_stream(spark, base_dir)
    truth = read_named(spark, base_dir, "unit_truth")
    log = run_feedback(stream, truth, feats, mode, **options)
    log.write.mode("overwrite").parquet(f"{out_dir}/decisions")
    log = spark.read.parquet(f"{out_dir}/decisions")
    enriched = apply_acquisitions(stream, log, truth, feats)
    enriched.write.mode("overwrite").parquet(f"{out_dir}/enriched")
    return log, spark.read.parquet(f"{out_dir}/enriched")


def acquire_block_feedback_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Buying values per line with merits refreshed every 1,000 rows from what was bought."""
    log, _ = acquire_with_feedback(spark, base_dir, "block", merits_every=0)
    return log.select(*DECISION_COLS)


def acquire_row_feedback_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The row-by-row acquisition run per line: purchases feed the next row's merits and
    the incremental percentile filter's threshold."""
    log, _ = acquire_with_feedback(spark, base_dir, "row", merits_every=0)
    return log.select(*DECISION_COLS, "threshold")


def acquire_by_information_gain_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The row-by-row run with another scorer: buy the values that tell most about the defect class per unit of price."""
    log, _ = acquire_with_feedback(spark, base_dir, "row", strategy="k-max-mean", scorer=InformationGain, digits=12,
                                   merits_every=0)
    return log.select(*DECISION_COLS, "threshold")


def spend_by_week(log: DataFrame, stream: DataFrame, b: float = B) -> DataFrame:
    """Per line and week of measurement (from Monday, UTC): rows, offers, purchases, spending and the share of the budget used.

    ``bought_by_feature`` counts purchases by feature, those of empty values too. A late row counts in the week it was measured.
    """
    week = ["line_id", "week_start"]
    rows = log.join(stream.select("line_id", "seq", F.trunc(utc_day("observed_at"), "week").alias("week_start")), ["line_id", "seq"])
    paid = F.when(F.col("approved"), F.col("total_cost"))
    totals = rows.groupBy(*week).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count("candidates").alias("offers"), F.count_if("approved").alias("approved"),
        F.sum("n_acquired").alias("bought"), F.coalesce(F.sum(paid), F.lit(0.0)).alias("spent"))
    by_feature = (rows.where("approved").select(*week, F.explode("candidates").alias("feature")).groupBy(*week, "feature").agg(F.count(F.lit(1)).alias("n"))
                  .groupBy(*week).agg(F.map_from_entries(F.collect_list(F.struct("feature", "n"))).alias("bought_by_feature")))
    earned = F.lit(float(b)) * F.col("n_rows")
    return totals.join(by_feature, week, "left").select(
        *week, "n_rows", "offers", "approved", "bought", "spent", earned.alias("earned"), (F.col("spent") / earned).alias("budget_used"),
        F.coalesce("bought_by_feature", F.create_map().cast("map<string,bigint>")).alias("bought_by_feature"))


def acquisition_spend_by_week_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly spending and purchases of the row-by-row run, to see them follow the drift in defect cause."""
    stream = staged_stream(spark, base_dir)
    return spend_by_week(run_feedback(stream, read_named(spark, base_dir, "unit_truth"), features(spark, base_dir), "row", merits_every=0), stream)


def history(log: DataFrame, stream: DataFrame, outputs: DataFrame, feats: list[Feature],
            every: int = 10) -> DataFrame:
    """Samples of a run every ``every`` rows with budget totals, purchases, merits and
    the classifier's accuracy and kappa over the units seen so far."""
    merit_type = T.MapType(T.StringType(), T.DoubleType())
    m = F.from_json("merits", merit_type)
    full = F.map_from_arrays(F.array(*[F.lit(f.name) for f in feats]),
                             F.array(*[F.coalesce(m[f.name], F.lit(0.0)) for f in feats]))
    samples = (log.where(F.pmod("seq", F.lit(every)) == 0)
               .select("line_id", F.col("seq").alias("step"), F.col("spent").alias("budget_spent"),
                       F.col("received").alias("budget_received"), F.col("n_acquired").alias("features_acquired"),
                       full.alias("merits")))
    first = stream.groupBy("line_id", "unit_id").agg(F.min("seq").alias("first_seq"))
    scored = with_sequence(outputs.join(first, ["line_id", "unit_id"]), ["line_id"], ["first_seq", "unit_id"], "_o")
    run = stage(running_metrics(scored, seq_col="_o", ids=("unit_id", "first_seq")), "history_metrics")
    marks = run.select("line_id", (2 * F.col("first_seq")).alias("pos"),  # before the step of the same row
                       F.struct("first_seq", "unit_id", "accuracy", "kappa").alias("_m"))
    steps = samples.select("line_id", (2 * F.col("step") + 1).alias("pos"), F.lit(None).cast(marks.schema["_m"].dataType)
                           .alias("_m"))
    both = marks.unionByName(steps)
    asof = running(both, ["line_id"], "pos", [("_last", "max", F.col("_m"))], inclusive=True)
    at = asof.where(F.col("_m").isNull()).select("line_id", F.expr("pos DIV 2").alias("step"), "_last")
    return (samples.join(at, ["line_id", "step"])
            .select("line_id", "step", "budget_spent", "budget_received", "features_acquired", "merits",
                    F.coalesce(F.col("_last.accuracy"), F.lit(0.0)).alias("accuracy"),
                    F.coalesce(F.col("_last.kappa"), F.lit(0.0)).alias("kappa")))


def acquisition_history_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every tenth row of the row-feedback run per line, written as a history table."""
    out_dir = work_dir(spark, "acquisition_history")
    stream = staged_stream(spark, base_dir)
    log, _ = acquire_with_feedback(spark, base_dir, "row", out_dir, stream, merits_every=10)
    feats = features(spark, base_dir)
    h = history(log, stream, read_named(spark, base_dir, "model_outputs"), feats)
    h.write.mode("overwrite").parquet(f"{out_dir}/history")
    return spark.read.parquet(f"{out_dir}/history")


def merit_profile(hist: DataFrame, min_merit: float = 0.001, bins: int = 10) -> DataFrame:
    """Per feature whose merit ever exceeds ``min_merit``: samples, min, median, max and an
    equal-width histogram from min to max."""
    long = hist.select(F.explode("merits").alias("feature", "merit"))
    stats = (long.groupBy("feature")
             .agg(F.count(F.lit(1)).alias("samples"), F.min("merit").alias("min"),
                  F.max("merit").alias("max"))
             .where(F.col("max") > min_merit))
    stats = stats.join(grouped_median(long, ["feature"], "merit"), "feature")
    width = (F.col("max") - F.col("min")) / F.lit(float(bins))
    b = F.when(F.col("max") == F.col("min"), F.lit(0)).otherwise(
        F.least(F.floor((F.col("merit") - F.col("min")) / width), F.lit(bins - 1))).cast("int")
    counts = (long.join(stats.select("feature", "min", "max"), "feature")
              .groupBy("feature", b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
              .groupBy("feature").agg(F.map_from_entries(F.collect_list(F.struct("bin", "n"))).alias("_h")))
    hist_arr = F.transform(F.sequence(F.lit(0), F.lit(bins - 1)), lambda i: F.coalesce(F.col("_h")[i], F.lit(0)))
    return (stats.join(counts, "feature")
            .select("feature", "samples", "min", "median", "max", hist_arr.cast("array<bigint>").alias("hist")))


def merit_profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distribution of each informative feature's merit over the row-feedback run's history."""
    return merit_profile(acquisition_history_job(spark, base_dir))
