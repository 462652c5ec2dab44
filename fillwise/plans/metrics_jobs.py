"""Jobs that measure the deployed classifier: running, final, daily and per model version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import utc_day
from ..operators import metrics
from ..sources.tables import read_named, scored_stream


def running_accuracy_kappa_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running accuracy and kappa along each line in scoring order."""
    return metrics.running_metrics(scored_stream(read_named(spark, base_dir, "model_outputs"))).drop("seq")


def final_kappa_by_line_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy and kappa over each line's counted rows, and kappa to three places."""
    m = metrics.grouped_metrics(read_named(spark, base_dir, "model_outputs"), ["line_id"])
    return m.select("line_id", F.round("kappa", 3).alias("kappa_3"), "n", "correct", "accuracy", "kappa")


def windowed_accuracy_kappa_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy and kappa per line and UTC day of scoring."""
    d = read_named(spark, base_dir, "model_outputs").withColumn("score_day", utc_day("scored_at"))
    return metrics.grouped_metrics(d, ["line_id", "score_day"])


def metrics_by_model_version_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy and kappa of each model version over all lines, with its unanswered rows."""
    d = read_named(spark, base_dir, "model_outputs")
    m = metrics.grouped_metrics(d, ["model_version"])
    extra = d.groupBy("model_version").agg(F.count(F.lit(1)).alias("n_rows"),
                                           F.count_if(F.col("predicted").isNull()).alias("no_answer"))
    return m.join(extra, "model_version").select("model_version", "n_rows", "no_answer", "n", "correct",
                                                 "accuracy", "kappa")


# Reference SQL (DuckDB): kappa from per-class counts.

def _grouped_metrics_sql(group: str, source: str = "SELECT * FROM model_outputs") -> str:
    return f"""
WITH src AS ({source}),
c AS (SELECT * FROM src WHERE actual IS NOT NULL AND predicted IS NOT NULL),
groups AS (SELECT DISTINCT {group} FROM src),
tot AS (SELECT {group}, count(*) AS n, count(*) FILTER (WHERE actual = predicted) AS correct FROM c GROUP BY ALL),
a AS (SELECT {group}, actual AS cls, count(*) AS na FROM c GROUP BY ALL),
p AS (SELECT {group}, predicted AS cls, count(*) AS np FROM c GROUP BY ALL),
e AS (SELECT {group}, sum(na * np) AS e FROM a JOIN p USING ({group}, cls) GROUP BY ALL),
m AS (
  SELECT {group}, coalesce(n, 0) AS n, coalesce(correct, 0) AS correct, coalesce(e, 0) AS e
  FROM groups LEFT JOIN tot USING ({group}) LEFT JOIN e USING ({group})
)
SELECT *, CASE WHEN n = 0 THEN 0.0 ELSE correct / n END AS accuracy,
       CASE WHEN 1.0 * n * n - e = 0 THEN 0.0 ELSE (1.0 * n * correct - e) / (1.0 * n * n - e) END AS kappa
FROM m"""


FINAL_KAPPA_BY_LINE_SQL = f"""
SELECT line_id, round(kappa, 3) AS kappa_3, n, correct, accuracy, kappa FROM ({_grouped_metrics_sql('line_id')})"""

WINDOWED_ACCURACY_KAPPA_SQL = f"""
SELECT line_id, score_day, n, correct, accuracy, kappa FROM ({_grouped_metrics_sql(
    'line_id, score_day', "SELECT *, CAST(scored_at AT TIME ZONE 'UTC' AS DATE) AS score_day FROM model_outputs")})"""

METRICS_BY_MODEL_VERSION_SQL = f"""
WITH x AS (SELECT model_version, count(*) AS n_rows, count(*) FILTER (WHERE predicted IS NULL) AS no_answer
           FROM model_outputs GROUP BY ALL)
SELECT model_version, n_rows, no_answer, n, correct, accuracy, kappa
FROM ({_grouped_metrics_sql('model_version')}) JOIN x USING (model_version)"""

RUNNING_ACCURACY_KAPPA_SQL = """
WITH o AS (SELECT *, actual IS NOT NULL AND predicted IS NOT NULL AS counted,
                  row_number() OVER (PARTITION BY line_id ORDER BY scored_at, unit_id) AS seq
           FROM model_outputs),
classes AS (SELECT actual AS cls FROM o WHERE counted UNION SELECT predicted FROM o WHERE counted),
pc AS (
  SELECT o.line_id, o.seq, k.cls,
         sum(CASE WHEN o.counted AND o.actual = k.cls THEN 1 ELSE 0 END) OVER w AS na,
         sum(CASE WHEN o.counted AND o.predicted = k.cls THEN 1 ELSE 0 END) OVER w AS np
  FROM o, classes k
  WINDOW w AS (PARTITION BY o.line_id, k.cls ORDER BY o.seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
e AS (SELECT line_id, seq, sum(na * np) AS e FROM pc GROUP BY ALL),
r AS (
  SELECT o.unit_id, o.line_id, o.seq,
         sum(CASE WHEN counted THEN 1 ELSE 0 END) OVER w AS n,
         sum(CASE WHEN counted AND actual = predicted THEN 1 ELSE 0 END) OVER w AS correct
  FROM o WINDOW w AS (PARTITION BY line_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT r.unit_id, r.line_id, CAST(r.n AS BIGINT) AS n, CAST(r.correct AS BIGINT) AS correct,
       CASE WHEN r.n = 0 THEN 0.0 ELSE r.correct / r.n END AS accuracy,
       CASE WHEN 1.0 * r.n * r.n - coalesce(e.e, 0) = 0 THEN 0.0
            ELSE (1.0 * r.n * r.correct - coalesce(e.e, 0)) / (1.0 * r.n * r.n - coalesce(e.e, 0)) END AS kappa
FROM r LEFT JOIN e USING (line_id, seq)"""
