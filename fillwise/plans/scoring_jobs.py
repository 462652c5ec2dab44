"""Jobs that score features over whole tables, lines, days and weeks.

Each job takes a Spark session and the folder holding the tables, and returns a
DataFrame. They are single declarative plans: partial aggregates per group and
class, then small joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..catalog import COST_STRATEGIES, Feature, feature_catalog, feature_costs, features_from_catalog
from ..functions.columns import utc_day
from ..operators import scoring
from ..session import work_dir
from ..sinks.merit_store import add_days, merits_after
from ..sources import schemas
from ..sources.tables import read_named, table_path


def _inputs(spark: SparkSession, base_dir: str):
    units = read_named(spark, base_dir, "units")
    catalog = read_named(spark, base_dir, "measure_catalog")
    return units, catalog, features_from_catalog(catalog)


def class_means_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count and mean of every numeric measurement (and coated as 0/1) per defect class."""
    units, _, feats = _inputs(spark, base_dir)
    return scoring.class_means(scoring.clean_labelled(units), feats, [])


def class_frequencies_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of every stored category value per defect class and categorical measurement."""
    units, _, feats = _inputs(spark, base_dir)
    return scoring.class_frequencies(scoring.clean_labelled(units), feats, [])


def numeric_aed_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole-table class separation of numeric measurements."""
    units, _, feats = _inputs(spark, base_dir)
    return scoring.numeric_aed(scoring.class_means(scoring.clean_labelled(units), feats, []), [])


def categorical_aed_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole-table class separation of categorical measurements."""
    units, _, feats = _inputs(spark, base_dir)
    return scoring.categorical_aed(scoring.class_frequencies(scoring.clean_labelled(units), feats, []), [])


def feature_merits_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """All measurements ranked by class separation per unit of price over the whole table."""
    units, _, feats = _inputs(spark, base_dir)
    m = scoring.feature_merits(scoring.clean_labelled(units), feats, [])
    return m.select("feature", "kind", "aed", "price", "merit")


def _ranked(m: DataFrame, group_cols: list[str]) -> DataFrame:
    w = Window.partitionBy(*group_cols).orderBy(F.col("merit").desc(), F.col("pos").asc())
    return m.withColumn("merit_rank", F.row_number().over(w).cast("int"))


def feature_merits_by_line_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per line, measurements ranked by class separation per unit of price."""
    units, _, feats = _inputs(spark, base_dir)
    m = scoring.feature_merits(scoring.clean_labelled(units), feats, ["line_id"])
    return _ranked(m, ["line_id"]).select("line_id", "feature", "aed", "merit", "merit_rank")


def approx_feature_merits_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-line merits from one pass of per-class sums and value counts.

    The per-class statistics are exact, so the merits are exact as well; the plan is
    the same two-level aggregate as the exact job, without the ranking window.
    """
    units, _, feats = _inputs(spark, base_dir)
    m = scoring.feature_merits(scoring.clean_labelled(units), feats, ["line_id"])
    return m.select("line_id", "feature", "merit")


def nightly_feature_merits_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every line's merits after each day on which it loaded units, from counts that are kept per load day.

    A nightly run calls ``add_days`` and ``merits_after`` with the new day and a lasting folder.
    """
    units, _, feats = _inputs(spark, base_dir)
    store = work_dir(spark, "merit_statistics")
    add_days(store, units, feats)
    return merits_after(spark, store, feats)


def block_feature_merits_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merits per line and UTC day of measurement, to follow drift of class separation."""
    units, _, feats = _inputs(spark, base_dir)
    df = scoring.clean_labelled(units).withColumn("obs_day", utc_day("observed_at"))
    m = scoring.feature_merits(df, feats, ["line_id", "obs_day"])
    return m.select("line_id", "obs_day", "feature", "aed", "merit")


def merit_drift_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The top feature by merit per Monday-starting week over all lines, and when it changes."""
    units, _, feats = _inputs(spark, base_dir)
    df = scoring.clean_labelled(units).withColumn("week_start", F.date_trunc("week", utc_day("observed_at")).cast("date"))
    m = scoring.feature_merits(df, feats, ["week_start"])
    top = (_ranked(m, ["week_start"]).where(F.col("merit_rank") == 1)
           .select("week_start", F.col("feature").alias("top_feature"), F.col("merit").alias("top_merit")))
    w = Window.partitionBy().orderBy("week_start")
    prev = F.lag("top_feature").over(w)
    return top.select("week_start", "top_feature", "top_merit", prev.alias("previous_top"),
                      F.when(prev.isNull(), F.lit(False))
                      .otherwise(F.col("top_feature") != prev).alias("changed"))


def merits_by_cost_strategy_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole-table merits under the equal, increasing and decreasing cost strategies."""
    units, catalog, feats = _inputs(spark, base_dir)
    aed = scoring.feature_merits(scoring.clean_labelled(units), feats, []).select("feature", "pos", "aed")
    costs = feature_costs(catalog)
    m = (aed.join(F.broadcast(costs), "feature")
         .withColumn("merit", scoring.merit_of(F.col("aed"), F.col("cost"))))
    return _ranked(m, ["strategy"]).select("strategy", "feature", "cost", "aed", "merit", "merit_rank")


def feature_catalog_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The features of the units schema with their kind and price."""
    path = table_path(base_dir, "units")
    schema = spark.read.parquet(path).schema
    catalog = read_named(spark, base_dir, "measure_catalog")
    return feature_catalog(spark, schema, catalog)


def feature_costs_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Costs of every feature under the three cost strategies (base cost 1)."""
    catalog = read_named(spark, base_dir, "measure_catalog")
    return feature_costs(catalog, COST_STRATEGIES, 1.0)


def category_levels_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct stored values of each categorical measurement with counts and code-point ordinal."""
    truth = read_named(spark, base_dir, "unit_truth")
    feats = features_from_catalog(read_named(spark, base_dir, "measure_catalog"))
    cats = scoring.categorical_features(feats)
    cells = F.explode(F.array(*[F.struct(F.lit(f.name).alias("feature"), F.col(f.name).alias("value"))
                                for f in cats]))
    counts = (truth.select(cells.alias("c")).select("c.feature", "c.value").where(F.col("value").isNotNull())
              .groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n")))
    # Ordering by the UTF-8 bytes gives code-point order.
    w = Window.partitionBy("feature").orderBy(F.encode("value", "UTF-8"))
    return counts.withColumn("ordinal", (F.row_number().over(w) - 1).cast("int"))


def approx_category_levels_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct stored values per line and categorical measurement (HyperLogLog++)."""
    units = read_named(spark, base_dir, "units")
    feats = features_from_catalog(read_named(spark, base_dir, "measure_catalog"))
    cats = scoring.categorical_features(feats)
    wide = units.groupBy("line_id").agg(*[F.approx_count_distinct(f.name, 0.01).alias(f.name) for f in cats])
    cells = F.explode(F.array(*[F.struct(F.lit(f.name).alias("feature"), F.col(f.name).cast("long").alias("levels"))
                                for f in cats]))
    return wide.select("line_id", cells.alias("c")).select("line_id", "c.feature", "c.levels")


def missingness_profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of missing (NULL or NaN) values per line and feature over distinct loads."""
    from ..functions.columns import is_missing
    from ..sources.tables import distinct_loads
    units = distinct_loads(read_named(spark, base_dir, "units"))
    feats = features_from_catalog(read_named(spark, base_dir, "measure_catalog"))
    types = {f.name: f.dataType for f in schemas.UNITS.fields}
    wide = units.groupBy("line_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count_if(is_missing(F.col(f.name), types[f.name])).alias(f.name) for f in feats])
    cells = F.explode(F.array(*[F.struct(F.lit(f.name).alias("feature"), F.col(f.name).alias("missing"))
                                for f in feats]))
    return (wide.select("line_id", "n_rows", cells.alias("c"))
            .select("line_id", "c.feature", "n_rows", "c.missing",
                    (F.col("c.missing") / F.col("n_rows")).alias("missing_rate")))


LINEITEM_FEATURES = ["l_quantity", "l_extendedprice", "l_discount", "l_tax"]


def lineitem_returnflag_merits_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which lineitem measures best separate the return flags per unit of their range."""
    li = spark.read.parquet(table_path(base_dir, "lineitem"))
    feats = [Feature(name, i, "numeric", 1.0) for i, name in enumerate(LINEITEM_FEATURES)]
    aed = scoring.numeric_aed(scoring.class_means(li, feats, [], label="l_returnflag"), [])
    ranges = li.agg(*[(F.max(c) - F.min(c)).alias(c) for c in LINEITEM_FEATURES])
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("range"))
                                for c in LINEITEM_FEATURES]))
    ranges = ranges.select(cells.alias("c")).select("c.feature", "c.range")
    return (aed.join(F.broadcast(ranges), "feature")
            .select("feature", "aed",
                    F.when(F.coalesce(F.col("range"), F.lit(0.0)) == 0, F.lit(0.0))
                    .otherwise(F.col("aed") / F.col("range")).alias("merit")))


# Reference SQL (DuckDB, tables as views under their names) stating what the
# scoring jobs return, written from the definitions rather than from the Spark
# plans: AED over explicit class pairs and value unions.

_CLEAN_UNITS_SQL = """
u AS (SELECT DISTINCT ON (unit_id, loaded_at) * FROM units),
c AS (
  SELECT unit_id, line_id, observed_at, loaded_at,
         CASE WHEN isnan(temp_c) THEN NULL ELSE temp_c END AS temp_c,
         CASE WHEN isnan(pressure_kpa) THEN NULL ELSE pressure_kpa END AS pressure_kpa,
         CASE WHEN isnan(vibration_mm_s) THEN NULL ELSE vibration_mm_s END AS vibration_mm_s,
         CASE WHEN isnan(torque_nm) THEN NULL ELSE torque_nm END AS torque_nm,
         CASE WHEN isnan(humidity_pct) THEN NULL ELSE humidity_pct END AS humidity_pct,
         cycle_ms, material, shift, coated, defect_class,
         CAST(observed_at AT TIME ZONE 'UTC' AS DATE) AS obs_day
  FROM u WHERE defect_class IS NOT NULL
)"""


def _numeric_cells_sql(group: str) -> str:
    g = f"{group}, " if group else ""
    return f"""
nc AS (
  SELECT {g}defect_class, feature, v FROM (
    SELECT {g}defect_class, CAST(temp_c AS DOUBLE) temp_c, CAST(pressure_kpa AS DOUBLE) pressure_kpa,
           CAST(vibration_mm_s AS DOUBLE) vibration_mm_s, CAST(torque_nm AS DOUBLE) torque_nm,
           CAST(humidity_pct AS DOUBLE) humidity_pct, CAST(cycle_ms AS DOUBLE) cycle_ms,
           CAST(coated AS DOUBLE) coated FROM gc)
  UNPIVOT (v FOR feature IN (temp_c, pressure_kpa, vibration_mm_s, torque_nm, humidity_pct, cycle_ms, coated))
),
means AS (SELECT {g}feature, defect_class, count(v) AS n, avg(v) AS mean FROM nc
          WHERE v IS NOT NULL GROUP BY ALL),
naed AS (
  SELECT {('a.' + group + ', ') if group else ''}a.feature, count(*) AS classes,
         coalesce(sqrt((SELECT sum((x.mean - y.mean) * (x.mean - y.mean)) FROM means x JOIN means y
                  ON x.feature = y.feature {('AND x.' + group + ' IS NOT DISTINCT FROM y.' + group) if group else ''}
                  AND x.defect_class < y.defect_class
                  WHERE x.feature = a.feature {('AND x.' + group + ' IS NOT DISTINCT FROM a.' + group) if group else ''})), 0.0) AS aed
  FROM means a GROUP BY ALL
)"""


def _categorical_cells_sql(group: str) -> str:
    g = f"{group}, " if group else ""
    on = f"AND a.{group} IS NOT DISTINCT FROM b.{group}" if group else ""
    return f"""
cc AS (
  SELECT {g}defect_class, feature, value FROM (SELECT {g}defect_class, material, shift FROM gc)
  UNPIVOT (value FOR feature IN (material, shift))
),
freq AS (SELECT {g}feature, defect_class, value, count(*) AS n FROM cc WHERE value IS NOT NULL GROUP BY ALL),
tot AS (SELECT {g}feature, defect_class, sum(n) AS t FROM freq GROUP BY ALL),
share AS (SELECT f.*, f.n / t.t AS p FROM freq f JOIN tot t USING ({g}feature, defect_class)),
pairs AS (SELECT {('a.' + group + ', ') if group else ''}a.feature, a.defect_class AS ci, b.defect_class AS cj
          FROM tot a JOIN tot b ON a.feature = b.feature {on} AND a.defect_class < b.defect_class),
vals AS (SELECT DISTINCT {('p.' + group + ', ') if group else ''}p.feature, p.ci, p.cj, s.value FROM pairs p JOIN share s
         ON s.feature = p.feature {('AND s.' + group + ' IS NOT DISTINCT FROM p.' + group) if group else ''}
         AND s.defect_class IN (p.ci, p.cj)),
terms AS (
  SELECT {('v.' + group + ', ') if group else ''}v.feature, v.ci, v.cj,
         sum(abs(coalesce(si.p, 0) - coalesce(sj.p, 0))) / count(*) AS term
  FROM vals v
  LEFT JOIN share si ON si.feature = v.feature AND si.defect_class = v.ci AND si.value = v.value
       {('AND si.' + group + ' IS NOT DISTINCT FROM v.' + group) if group else ''}
  LEFT JOIN share sj ON sj.feature = v.feature AND sj.defect_class = v.cj AND sj.value = v.value
       {('AND sj.' + group + ' IS NOT DISTINCT FROM v.' + group) if group else ''}
  GROUP BY ALL
),
caed AS (
  SELECT {('k.' + group + ', ') if group else ''}k.feature, k.classes, coalesce(s.aed, 0.0) AS aed
  FROM (SELECT {g}feature, count(*) AS classes FROM tot GROUP BY ALL) k
  LEFT JOIN (SELECT {g}feature, sum(term) AS aed FROM terms GROUP BY ALL) s
  ON k.feature = s.feature {('AND k.' + group + ' IS NOT DISTINCT FROM s.' + group) if group else ''}
)"""


def _merits_sql(group: str, group_expr: str = "") -> str:
    g = f"{group}, " if group else ""
    gc = f"SELECT *, {group_expr} AS {group} FROM c" if group_expr else "SELECT * FROM c"
    return f"""WITH {_CLEAN_UNITS_SQL},
gc AS ({gc}),
{_numeric_cells_sql(group)},
{_categorical_cells_sql(group)},
aed AS (SELECT {g}feature, classes, aed FROM naed UNION ALL SELECT {g}feature, classes, aed FROM caed),
merits AS (
  SELECT {('a.' + group + ', ') if group else ''}a.feature, m.pos, m.kind, a.classes, a.aed,
         coalesce(m.price, 1.0) AS price,
         CASE WHEN coalesce(m.price, 1.0) > 0 THEN a.aed / coalesce(m.price, 1.0) ELSE a.aed END AS merit
  FROM aed a JOIN measure_catalog m ON m.feature = a.feature
)"""


CLASS_MEANS_SQL = f"""WITH {_CLEAN_UNITS_SQL}, gc AS (SELECT * FROM c), {_numeric_cells_sql('')}
SELECT feature, defect_class, n, mean FROM means"""

CLASS_FREQUENCIES_SQL = f"""WITH {_CLEAN_UNITS_SQL}, gc AS (SELECT * FROM c), {_categorical_cells_sql('')}
SELECT feature, defect_class, value, n, p AS share FROM share"""

NUMERIC_AED_SQL = f"""WITH {_CLEAN_UNITS_SQL}, gc AS (SELECT * FROM c), {_numeric_cells_sql('')}
SELECT feature, CAST(classes AS INTEGER) AS classes, aed FROM naed"""

CATEGORICAL_AED_SQL = f"""WITH {_CLEAN_UNITS_SQL}, gc AS (SELECT * FROM c), {_categorical_cells_sql('')}
SELECT feature, CAST(classes AS INTEGER) AS classes, aed FROM caed"""

FEATURE_MERITS_SQL = _merits_sql("") + """
SELECT feature, kind, aed, price, merit FROM merits"""

FEATURE_MERITS_BY_LINE_SQL = _merits_sql("line_id") + """
SELECT line_id, feature, aed, merit,
       CAST(row_number() OVER (PARTITION BY line_id ORDER BY merit DESC, pos) AS INTEGER) AS merit_rank
FROM merits"""

APPROX_FEATURE_MERITS_SQL = _merits_sql("line_id") + """
SELECT line_id, feature, merit FROM merits"""

BLOCK_FEATURE_MERITS_SQL = _merits_sql("blk", "struct_pack(line_id := line_id, obs_day := obs_day)") + """
SELECT blk.line_id AS line_id, blk.obs_day AS obs_day, feature, aed, merit FROM merits"""

MERIT_DRIFT_REPORT_SQL = _merits_sql("week_start", "CAST(date_trunc('week', observed_at AT TIME ZONE 'UTC') AS DATE)") + """,
top AS (SELECT week_start, feature AS top_feature, merit AS top_merit FROM merits
        QUALIFY row_number() OVER (PARTITION BY week_start ORDER BY merit DESC, pos) = 1)
SELECT week_start, top_feature, top_merit, lag(top_feature) OVER (ORDER BY week_start) AS previous_top,
       coalesce(top_feature <> lag(top_feature) OVER (ORDER BY week_start), false) AS changed
FROM top"""

MERITS_BY_COST_STRATEGY_SQL = _merits_sql("") + """,
costs AS (
  SELECT s.strategy, m.feature, m.pos,
         CAST(CASE s.strategy WHEN 'equal' THEN 1 WHEN 'increasing' THEN m.pos + 1
              ELSE (SELECT count(*) FROM measure_catalog) - m.pos END AS DOUBLE) AS cost
  FROM measure_catalog m, (VALUES ('equal'), ('increasing'), ('decreasing')) s(strategy)
)
SELECT k.strategy, k.feature, k.cost, a.aed, a.aed / k.cost AS merit,
       CAST(row_number() OVER (PARTITION BY k.strategy ORDER BY a.aed / k.cost DESC, k.pos) AS INTEGER) AS merit_rank
FROM costs k JOIN merits a ON a.feature = k.feature"""

FEATURE_CATALOG_SQL = """
SELECT feature, pos, kind, coalesce(price, 1.0) AS price FROM measure_catalog"""

FEATURE_COSTS_SQL = """
SELECT s.strategy, m.feature,
       CAST(CASE s.strategy WHEN 'equal' THEN 1 WHEN 'increasing' THEN m.pos + 1
            ELSE (SELECT count(*) FROM measure_catalog) - m.pos END AS DOUBLE) AS cost
FROM measure_catalog m, (VALUES ('equal'), ('increasing'), ('decreasing')) s(strategy)"""

CATEGORY_LEVELS_SQL = """
WITH cells AS (
  SELECT feature, value FROM (SELECT material, shift FROM unit_truth)
  UNPIVOT (value FOR feature IN (material, shift))
), counts AS (SELECT feature, value, count(*) AS n FROM cells WHERE value IS NOT NULL GROUP BY ALL)
SELECT feature, value, n,
       CAST(row_number() OVER (PARTITION BY feature ORDER BY encode(value)) - 1 AS INTEGER) AS ordinal
FROM counts"""

MISSINGNESS_PROFILE_SQL = """
WITH u AS (SELECT DISTINCT ON (unit_id, loaded_at) * FROM units),
cells AS (
  SELECT line_id, 'temp_c' AS feature, temp_c IS NULL OR isnan(temp_c) AS m FROM u
  UNION ALL SELECT line_id, 'pressure_kpa', pressure_kpa IS NULL OR isnan(pressure_kpa) FROM u
  UNION ALL SELECT line_id, 'vibration_mm_s', vibration_mm_s IS NULL OR isnan(vibration_mm_s) FROM u
  UNION ALL SELECT line_id, 'torque_nm', torque_nm IS NULL OR isnan(torque_nm) FROM u
  UNION ALL SELECT line_id, 'humidity_pct', humidity_pct IS NULL OR isnan(humidity_pct) FROM u
  UNION ALL SELECT line_id, 'cycle_ms', cycle_ms IS NULL FROM u
  UNION ALL SELECT line_id, 'material', material IS NULL FROM u
  UNION ALL SELECT line_id, 'shift', shift IS NULL FROM u
  UNION ALL SELECT line_id, 'coated', coated IS NULL FROM u
)
SELECT line_id, feature, count(*) AS n_rows, count(*) FILTER (WHERE m) AS missing,
       count(*) FILTER (WHERE m) / count(*) AS missing_rate
FROM cells GROUP BY ALL"""

LINEITEM_RETURNFLAG_MERITS_SQL = """
WITH cells AS (
  SELECT l_returnflag, feature, v FROM (
    SELECT l_returnflag, CAST(l_quantity AS DOUBLE) l_quantity, CAST(l_extendedprice AS DOUBLE) l_extendedprice,
           CAST(l_discount AS DOUBLE) l_discount, CAST(l_tax AS DOUBLE) l_tax FROM lineitem)
  UNPIVOT (v FOR feature IN (l_quantity, l_extendedprice, l_discount, l_tax))
), means AS (SELECT feature, l_returnflag, avg(v) AS mean FROM cells WHERE v IS NOT NULL GROUP BY ALL),
aed AS (
  SELECT f.feature, coalesce(sqrt(sum((a.mean - b.mean) * (a.mean - b.mean))), 0.0) AS aed
  FROM (SELECT DISTINCT feature FROM means) f
  LEFT JOIN means a ON a.feature = f.feature
  LEFT JOIN means b ON b.feature = f.feature AND a.l_returnflag < b.l_returnflag
  GROUP BY f.feature
), ranges AS (SELECT feature, max(v) - min(v) AS r FROM cells GROUP BY ALL)
SELECT a.feature, a.aed, CASE WHEN coalesce(r.r, 0) = 0 THEN 0.0 ELSE a.aed / r.r END AS merit
FROM aed a JOIN ranges r USING (feature)"""
