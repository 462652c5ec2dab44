import pytest
from pyspark.sql import functions as F

from fillwise.plans import prep_jobs as J
from tests.compare import compare, duck

CASES = [
    ("load_units", J.LOAD_UNITS_SQL),
    ("dedupe_unit_loads", J.DEDUPE_UNIT_LOADS_SQL),
    ("late_arrivals", J.LATE_ARRIVALS_SQL),
    ("assign_stream_sequence", J.ASSIGN_STREAM_SEQUENCE_SQL),
    ("first_n_per_line", J.FIRST_N_PER_LINE_SQL),
    ("unpivot_cells", J.UNPIVOT_CELLS_SQL),
    ("missing_known_split", J.MISSING_KNOWN_SPLIT_SQL),
    ("pair_observed_with_truth", J.PAIR_OBSERVED_WITH_TRUTH_SQL),
    ("running_minmax_scale", J.RUNNING_MINMAX_SCALE_SQL),
    ("impute_running", J.IMPUTE_RUNNING_SQL),
    ("truth_coverage_report", J.TRUTH_COVERAGE_REPORT_SQL),
    ("upsert_current_units", J.UPSERT_CURRENT_UNITS_SQL),
    ("widen_feed_messages", J.WIDEN_FEED_MESSAGES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf, name, sql):
    df = getattr(J, name + "_job")(spark, sf)
    compare(df, duck(sf), sql)


def test_inject_missingness_exact_counts(spark, sf):
    truth = spark.read.parquet(f"{sf}/unit_truth.parquet")
    n = truth.count()
    out = J.inject_missingness_job(spark, sf)
    assert out.count() == n
    joined = out.alias("o").join(truth.alias("t"), "unit_id")
    for f in ["temp_c", "pressure_kpa", "cycle_ms", "material", "shift", "coated"]:
        blanked = joined.where(F.col(f"o.{f}").isNull() & F.col(f"t.{f}").isNotNull()).count()
        already = joined.where(F.col(f"t.{f}").isNull()).count()
        chosen = blanked + already - joined.where(F.col(f"t.{f}").isNull() & F.col(f"o.{f}").isNull()).count() \
            + joined.where(F.col(f"t.{f}").isNull()).count()
        assert blanked <= int(n * 0.25) <= blanked + already, f
        changed = joined.where(F.col(f"o.{f}").isNotNull() & ~F.col(f"o.{f}").eqNullSafe(F.col(f"t.{f}"))).count()
        assert changed == 0, f
        del chosen
    assert joined.where(F.col("o.defect_class") != F.col("t.defect_class")).count() == 0


def test_burn_in_row_is_a_copy(spark, sf):
    out = J.prepend_burn_in_job(spark, sf)
    truth = spark.read.parquet(f"{sf}/unit_truth.parquet")
    n_lines = truth.select("line_id").distinct().count()
    first = out.where("seq = 0")
    assert first.count() == n_lines and first.where("NOT is_burn_in").count() == 0
    assert out.count() == truth.count() + n_lines
    assert out.where("is_burn_in AND seq <> 0").count() == 0
    for f in ["temp_c", "material", "coated"]:
        assert first.where(~F.col(f"obs_{f}").eqNullSafe(F.col(f"true_{f}"))).count() == 0
    copies = first.select("line_id", "unit_id").join(out.where("seq > 0"), ["line_id", "unit_id"])
    assert copies.count() == n_lines


@pytest.mark.parametrize("seconds", [1, 60, 3600])
def test_sequence_independent_of_bucket_width(spark, sf, seconds):
    from pyspark.sql import Window

    from fillwise.operators.sequence import with_sequence
    from fillwise.sources.tables import distinct_loads
    d = distinct_loads(spark.read.parquet(f"{sf}/units.parquet"))
    got = with_sequence(d, ["line_id"], ["loaded_at", "unit_id"], "seq", seconds)
    want = d.withColumn("seq", F.row_number().over(Window.partitionBy("line_id").orderBy("loaded_at", "unit_id")) - 1)
    diff = got.select("unit_id", "loaded_at", "seq").exceptAll(want.select("unit_id", "loaded_at", "seq"))
    assert diff.count() == 0 and got.count() == want.count()
