"""Jobs that load, clean, order, reshape and pair the unit tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..catalog import features_from_catalog
from ..functions.columns import is_missing, nan_to_null
from ..operators import prep
from ..sinks import current_table
from ..sources import schemas
from ..sources.tables import distinct_loads, read_named, table_path, unit_stream
from ..session import work_dir

MASK_RATE = 0.25
MASK_SEED = 42


def _features(spark, base_dir):
    return features_from_catalog(read_named(spark, base_dir, "measure_catalog"))


def load_units(spark: SparkSession, units_path: str, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read units with the declared schema (a differing file fails), NaN to NULL, and
    write valid rows to ``out_dir/clean`` and invalid ones with a reason to
    ``out_dir/quarantine``. Returns both tables as read back."""
    from ..sources.tables import read_table
    units = read_table(spark, units_path, schemas.UNITS, check=True)
    valid, bad = prep.split_valid(units)
    valid.write.mode("overwrite").parquet(f"{out_dir}/clean")
    bad.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/clean"), spark.read.parquet(f"{out_dir}/quarantine")


def load_units_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid units rows, NaN as NULL; invalid rows go to a quarantine table."""
    clean, _ = load_units(spark, table_path(base_dir, "units"), work_dir(spark, "load_units"))
    return clean


def dedupe_unit_loads_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per (unit_id, loaded_at); corrections (other load times) are kept."""
    return distinct_loads(read_named(spark, base_dir, "units"))


def late_arrivals_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loads that arrived more than one hour after measurement, with the delay in seconds."""
    return prep.late_loads(read_named(spark, base_dir, "units"), 3600.0)


def assign_stream_sequence_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dense 0-based position of each distinct load within its line, in load order."""
    from ..operators.sequence import with_sequence
    d = distinct_loads(read_named(spark, base_dir, "units"))
    return with_sequence(d, ["line_id"], ["loaded_at", "unit_id"], "seq").select(
        "unit_id", "loaded_at", "line_id", "seq")


def first_n_per_line(units: DataFrame, n: int | None = 20000) -> DataFrame:
    """The first n distinct loads of every line in load order, values as stored."""
    from ..operators.sequence import with_sequence
    if n is not None and n <= 0:
        return distinct_loads(units).where(F.lit(False))
    d = distinct_loads(units)
    if n is None:
        return d
    s = with_sequence(d, ["line_id"], ["loaded_at", "unit_id"], "seq")
    return prep.first_n(s, n).select(*units.columns)


def first_n_per_line_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first 20,000 arrivals of every production line."""
    return first_n_per_line(read_named(spark, base_dir, "units"), 20000)


def _stream(spark, base_dir):
    return unit_stream(read_named(spark, base_dir, "units"))


def unpivot_cells_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stream row as one cell per catalog feature, missing cells kept."""
    return prep.unpivot_cells(_stream(spark, base_dir), _features(spark, base_dir))


def missing_known_split_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing and known feature names of every stream row."""
    return prep.missing_known(_stream(spark, base_dir), _features(spark, base_dir))


def pair_observed_with_truth_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stream row with its audited values."""
    truth = read_named(spark, base_dir, "unit_truth")
    return prep.pair_with_truth(_stream(spark, base_dir), truth, _features(spark, base_dir))


def running_minmax_scale_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observed and audited values scaled with each line's running bounds of observed values."""
    truth = read_named(spark, base_dir, "unit_truth")
    feats = _features(spark, base_dir)
    paired = prep.pair_with_truth(_stream(spark, base_dir), truth, feats)
    return prep.running_minmax(paired, feats)


def impute_running_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing values filled from each line's earlier rows: running mean or running mode."""
    from ..sinks.stage import stage
    return prep.impute_running(stage(_stream(spark, base_dir), "unit_stream"), _features(spark, base_dir))


def masked_truth(spark: SparkSession, base_dir: str, rate: float = MASK_RATE, seed: int = MASK_SEED) -> DataFrame:
    truth = read_named(spark, base_dir, "unit_truth")
    return prep.inject_missingness(truth, _features(spark, base_dir), rate, seed)


def inject_missingness_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """unit_truth with exactly floor(N * 0.25) cells blanked per feature column (seed 42)."""
    return masked_truth(spark, base_dir)


def prepend_burn_in_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Masked and true streams per line with one seeded random truth row put first."""
    truth = read_named(spark, base_dir, "unit_truth")
    feats = _features(spark, base_dir)
    observed = prep.inject_missingness(truth, feats, MASK_RATE, MASK_SEED)
    return prep.prepend_burn_in(observed, truth, feats, MASK_SEED)


def truth_coverage_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per line and feature: missing cells, those without an audited row, those audited as NULL."""
    feats = _features(spark, base_dir)
    truth = read_named(spark, base_dir, "unit_truth")
    paired = prep.pair_with_truth(_stream(spark, base_dir), nan_to_null(truth), feats)
    types = {f.name: f.dataType for f in schemas.UNITS.fields}
    aggs = []
    for f in feats:
        miss = is_missing(F.col(f"obs_{f.name}"), types[f.name])
        aggs += [F.count_if(miss).alias(f"m_{f.name}"),
                 F.count_if(miss & ~F.col("has_truth")).alias(f"n_{f.name}"),
                 F.count_if(miss & F.col("has_truth") & F.col(f"true_{f.name}").isNull()).alias(f"t_{f.name}")]
    wide = paired.groupBy("line_id").agg(*aggs)
    cells = F.explode(F.array(*[F.struct(F.lit(f.name).alias("feature"), F.col(f"m_{f.name}").alias("missing"),
                                         F.col(f"n_{f.name}").alias("no_truth"),
                                         F.col(f"t_{f.name}").alias("truth_null")) for f in feats]))
    return (wide.select("line_id", cells.alias("c")).select("line_id", "c.*")
            .withColumn("buyable", F.col("missing") - F.col("no_truth") - F.col("truth_null")))


def upsert_current_units_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest known state of every unit, merged load by load into a persistent table.

    The units table is split into three loads by a hash of the load key; each is
    merged in turn into a versioned target folder.
    """
    units = read_named(spark, base_dir, "units")
    feats = _features(spark, base_dir)
    target = work_dir(spark, "current_units")
    part = F.pmod(F.xxhash64("unit_id", "loaded_at"), F.lit(3))
    for i in range(3):
        current_table.merge(spark, target, units.where(part == i), feats)
    return current_table.read_current(spark, target)


# Reference SQL (DuckDB, tables as views under their names) for the jobs above.

_STREAM_SQL = """
u AS (SELECT DISTINCT ON (unit_id, loaded_at) * FROM units),
s AS (
  SELECT unit_id, loaded_at, line_id, observed_at,
         CASE WHEN isnan(temp_c) THEN NULL ELSE temp_c END AS temp_c,
         CASE WHEN isnan(pressure_kpa) THEN NULL ELSE pressure_kpa END AS pressure_kpa,
         CASE WHEN isnan(vibration_mm_s) THEN NULL ELSE vibration_mm_s END AS vibration_mm_s,
         CASE WHEN isnan(torque_nm) THEN NULL ELSE torque_nm END AS torque_nm,
         CASE WHEN isnan(humidity_pct) THEN NULL ELSE humidity_pct END AS humidity_pct,
         cycle_ms, material, shift, coated, defect_class,
         row_number() OVER (PARTITION BY line_id ORDER BY loaded_at, unit_id) - 1 AS seq
  FROM u WHERE defect_class IS NOT NULL
)"""

LOAD_UNITS_SQL = """
SELECT unit_id, line_id, observed_at, loaded_at,
       CASE WHEN isnan(temp_c) THEN NULL ELSE temp_c END AS temp_c,
       CASE WHEN isnan(pressure_kpa) THEN NULL ELSE pressure_kpa END AS pressure_kpa,
       CASE WHEN isnan(vibration_mm_s) THEN NULL ELSE vibration_mm_s END AS vibration_mm_s,
       CASE WHEN isnan(torque_nm) THEN NULL ELSE torque_nm END AS torque_nm,
       CASE WHEN isnan(humidity_pct) THEN NULL ELSE humidity_pct END AS humidity_pct,
       cycle_ms, material, shift, coated, defect_class, note
FROM units
WHERE defect_class IN ('ok', 'minor', 'major') AND loaded_at >= observed_at"""

DEDUPE_UNIT_LOADS_SQL = "SELECT DISTINCT ON (unit_id, loaded_at) * FROM units"

LATE_ARRIVALS_SQL = """
SELECT DISTINCT unit_id, loaded_at, line_id, observed_at,
       (epoch_us(loaded_at) - epoch_us(observed_at)) / 1e6 AS delay_s
FROM units WHERE epoch_us(loaded_at) - epoch_us(observed_at) > 3600000000"""

ASSIGN_STREAM_SEQUENCE_SQL = """
SELECT unit_id, loaded_at, line_id, row_number() OVER (PARTITION BY line_id ORDER BY loaded_at, unit_id) - 1 AS seq
FROM (SELECT DISTINCT ON (unit_id, loaded_at) * FROM units)"""

FIRST_N_PER_LINE_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY loaded_at, unit_id) AS rn
  FROM (SELECT DISTINCT ON (unit_id, loaded_at) * FROM units)) WHERE rn <= 20000"""

UNPIVOT_CELLS_SQL = f"""WITH {_STREAM_SQL}
SELECT unit_id, loaded_at, line_id, seq, defect_class, 'temp_c' AS feature, temp_c AS num, NULL::VARCHAR AS cat FROM s
UNION ALL SELECT unit_id, loaded_at, line_id, seq, defect_class, 'pressure_kpa', pressure_kpa, NULL FROM s
UNION ALL SELECT unit_id, loaded_at, line_id, seq, defect_class, 'vibration_mm_s', vibration_mm_s, NULL FROM s
UNION ALL SELECT unit_id, loaded_at, line_id, seq, defect_class, 'torque_nm', torque_nm, NULL FROM s
UNION ALL SELECT unit_id, loaded_at, line_id, seq, defect_class, 'humidity_pct', humidity_pct, NULL FROM s
UNION ALL SELECT unit_id, loaded_at, line_id, seq, defect_class, 'cycle_ms', cycle_ms::DOUBLE, NULL FROM s
UNION ALL SELECT unit_id, loaded_at, line_id, seq, defect_class, 'material', NULL, material FROM s
UNION ALL SELECT unit_id, loaded_at, line_id, seq, defect_class, 'shift', NULL, shift FROM s
UNION ALL SELECT unit_id, loaded_at, line_id, seq, defect_class, 'coated', coated::DOUBLE, NULL FROM s"""

_FEATURES = ["temp_c", "pressure_kpa", "vibration_mm_s", "torque_nm", "humidity_pct", "cycle_ms", "material",
             "shift", "coated"]

MISSING_KNOWN_SPLIT_SQL = f"""WITH {_STREAM_SQL}
SELECT unit_id, loaded_at, line_id, seq,
       list_filter([{', '.join(f"CASE WHEN {f} IS NULL THEN '{f}' END" for f in _FEATURES)}], lambda x: x IS NOT NULL) AS missing,
       list_filter([{', '.join(f"CASE WHEN {f} IS NOT NULL THEN '{f}' END" for f in _FEATURES)}], lambda x: x IS NOT NULL) AS known,
       {' AND '.join(f"{f} IS NOT NULL" for f in _FEATURES)} AS complete
FROM s"""

PAIR_OBSERVED_WITH_TRUTH_SQL = f"""WITH {_STREAM_SQL}
SELECT s.unit_id, s.loaded_at, s.line_id, s.seq, s.defect_class,
       {', '.join(f"s.{f} AS obs_{f}" for f in _FEATURES)},
       {', '.join(f"t.{f} AS true_{f}" for f in _FEATURES)},
       t.unit_id IS NOT NULL AS has_truth
FROM s LEFT JOIN unit_truth t ON t.unit_id = s.unit_id"""

_NUMERIC = ["temp_c", "pressure_kpa", "vibration_mm_s", "torque_nm", "humidity_pct", "cycle_ms"]


def _scale_sql(x: str, f: str) -> str:
    return (f"CASE WHEN {x} IS NULL THEN NULL WHEN hi_{f} = lo_{f} THEN 0.0 "
            f"ELSE ({x} - lo_{f}) / (hi_{f} - lo_{f}) END")


RUNNING_MINMAX_SCALE_SQL = f"""WITH {_STREAM_SQL},
p AS (
  SELECT s.unit_id, s.loaded_at, s.line_id, s.seq,
         {', '.join(f"s.{f}::DOUBLE AS o_{f}, t.{f}::DOUBLE AS t_{f}" for f in _NUMERIC)},
         s.coated::DOUBLE AS obs_coated, t.coated::DOUBLE AS true_coated,
         {', '.join(f"min(s.{f}::DOUBLE) OVER w AS lo_{f}, max(s.{f}::DOUBLE) OVER w AS hi_{f}" for f in _NUMERIC)}
  FROM s LEFT JOIN unit_truth t ON t.unit_id = s.unit_id
  WINDOW w AS (PARTITION BY s.line_id ORDER BY s.seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT unit_id, loaded_at, line_id, seq,
       {', '.join(f"{_scale_sql('o_' + f, f)} AS obs_{f}, {_scale_sql('t_' + f, f)} AS true_{f}" for f in _NUMERIC)},
       obs_coated, true_coated
FROM p"""


def _mode_sql(f: str) -> str:
    return f"""
m_{f} AS (
  SELECT line_id, seq, v FROM (
    SELECT r.line_id, r.seq, e.{f}::VARCHAR AS v,
           row_number() OVER (PARTITION BY r.line_id, r.seq ORDER BY count(*) DESC, e.{f}::VARCHAR) AS k
    FROM s r JOIN s e ON e.line_id = r.line_id AND e.seq < r.seq AND e.{f} IS NOT NULL
    WHERE r.{f} IS NULL
    GROUP BY r.line_id, r.seq, e.{f}::VARCHAR) WHERE k = 1
)"""


IMPUTE_RUNNING_SQL = f"""WITH {_STREAM_SQL},
{','.join(_mode_sql(f) for f in ['material', 'shift', 'coated'])},
nm AS (
  SELECT line_id, seq,
         {', '.join(f"avg({f}::DOUBLE) OVER w AS a_{f}" for f in _NUMERIC)}
  FROM s WINDOW w AS (PARTITION BY line_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT s.unit_id, s.loaded_at, s.line_id, s.seq,
       {', '.join(f"coalesce(s.{f}::DOUBLE, nm.a_{f}) AS {f}" for f in _NUMERIC)},
       coalesce(s.material, m_material.v) AS material, coalesce(s.shift, m_shift.v) AS shift,
       coalesce(s.coated, m_coated.v::BOOLEAN) AS coated
FROM s JOIN nm USING (line_id, seq)
LEFT JOIN m_material USING (line_id, seq) LEFT JOIN m_shift USING (line_id, seq)
LEFT JOIN m_coated USING (line_id, seq)"""

TRUTH_COVERAGE_REPORT_SQL = f"""WITH {_STREAM_SQL},
p AS (SELECT s.*, t.unit_id IS NOT NULL AS has_truth,
             {', '.join(f"(t.{f} IS NULL OR isnan(t.{f}::DOUBLE)) AS tn_{f}" if f in _NUMERIC[:5] else f"t.{f} IS NULL AS tn_{f}" for f in _FEATURES)}
      FROM s LEFT JOIN unit_truth t ON t.unit_id = s.unit_id),
cells AS ({' UNION ALL '.join(f"SELECT line_id, '{f}' AS feature, {f} IS NULL AS m, has_truth, tn_{f} AS tn FROM p" for f in _FEATURES)})
SELECT line_id, feature, count(*) FILTER (WHERE m) AS missing,
       count(*) FILTER (WHERE m AND NOT has_truth) AS no_truth,
       count(*) FILTER (WHERE m AND has_truth AND tn) AS truth_null,
       count(*) FILTER (WHERE m) - count(*) FILTER (WHERE m AND NOT has_truth)
         - count(*) FILTER (WHERE m AND has_truth AND tn) AS buyable
FROM cells GROUP BY ALL"""

_VALUE_COLS = _FEATURES + ["defect_class", "note"]


def _present(c: str) -> str:
    if c in _NUMERIC[:5]:
        return f"{c} IS NOT NULL AND NOT isnan({c})"
    return f"{c} IS NOT NULL"


UPSERT_CURRENT_UNITS_SQL = f"""
WITH u AS (SELECT DISTINCT ON (unit_id, loaded_at) * FROM units)
SELECT unit_id, arg_max(line_id, loaded_at) AS line_id, arg_max(observed_at, loaded_at) AS observed_at,
       max(loaded_at) AS loaded_at,
       {', '.join(f"arg_max({c}, loaded_at) FILTER (WHERE {_present(c)}) AS {c}" for c in _VALUE_COLS)},
       CAST(count(*) AS INTEGER) AS versions
FROM u GROUP BY unit_id"""


def widen_feed_messages(spark: SparkSession, base_dir: str, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Widen device messages against the catalog; write the table and the quarantine."""
    from ..sources.feed import widen
    feed = read_named(spark, base_dir, "feed_messages")
    wide, bad = widen(feed, _features(spark, base_dir))
    wide.write.mode("overwrite").parquet(f"{out_dir}/widened")
    bad.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/widened"), spark.read.parquet(f"{out_dir}/quarantine")


def widen_feed_messages_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Device messages as a labelled table with one typed column per catalog feature."""
    wide, _ = widen_feed_messages(spark, base_dir, work_dir(spark, "widen_feed"))
    return wide


def _json_num_sql(k: str) -> str:
    t = f"json_type(payload, '$.{k}')"
    x = (f"CASE WHEN {t} IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN json_extract(payload, '$.{k}')::DOUBLE "
         f"WHEN {t} = 'VARCHAR' THEN try_cast(json_extract_string(payload, '$.{k}') AS DOUBLE) END")
    return f"CASE WHEN isnan({x}) THEN NULL ELSE {x} END AS {k}"


WIDEN_FEED_MESSAGES_SQL = f"""
WITH f AS (SELECT * FROM feed_messages WHERE json_valid(payload) AND json_type(payload) = 'OBJECT')
SELECT msg_id, line_id, sent_at, defect_class,
       {', '.join(_json_num_sql(k) for k in _NUMERIC)},
       CASE WHEN json_type(payload, '$.material') = 'VARCHAR' THEN json_extract_string(payload, '$.material') END
         AS material,
       CASE WHEN json_type(payload, '$.shift') = 'VARCHAR' THEN json_extract_string(payload, '$.shift') END AS shift,
       CASE WHEN json_type(payload, '$.coated') = 'BOOLEAN' THEN json_extract(payload, '$.coated')::BOOLEAN END
         AS coated
FROM f"""

STREAM_INGEST_UNITS_SQL = """
SELECT unit_id, line_id, observed_at, loaded_at,
       CASE WHEN isnan(temp_c) THEN NULL ELSE temp_c END AS temp_c,
       CASE WHEN isnan(pressure_kpa) THEN NULL ELSE pressure_kpa END AS pressure_kpa,
       CASE WHEN isnan(vibration_mm_s) THEN NULL ELSE vibration_mm_s END AS vibration_mm_s,
       CASE WHEN isnan(torque_nm) THEN NULL ELSE torque_nm END AS torque_nm,
       CASE WHEN isnan(humidity_pct) THEN NULL ELSE humidity_pct END AS humidity_pct,
       cycle_ms, material, shift, coated, defect_class, note
FROM (SELECT DISTINCT ON (unit_id, loaded_at) * FROM units)"""


def unit_indicators_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The unit stream with material and shift as 0/1 indicator columns over their stored levels."""
    from ..operators.encoding import one_hot
    feats = _features(spark, base_dir)
    cats = [f.name for f in feats if f.kind == "categorical"]
    stream = _stream(spark, base_dir).drop("note")
    return one_hot(stream, cats)
