import pytest

from fillwise.plans import scoring_jobs as J
from tests.compare import compare, duck

CASES = [
    ("lineitem_returnflag_merits", J.LINEITEM_RETURNFLAG_MERITS_SQL),
    ("feature_catalog", J.FEATURE_CATALOG_SQL),
    ("feature_costs", J.FEATURE_COSTS_SQL),
    ("class_means", J.CLASS_MEANS_SQL),
    ("class_frequencies", J.CLASS_FREQUENCIES_SQL),
    ("numeric_aed", J.NUMERIC_AED_SQL),
    ("categorical_aed", J.CATEGORICAL_AED_SQL),
    ("feature_merits", J.FEATURE_MERITS_SQL),
    ("feature_merits_by_line", J.FEATURE_MERITS_BY_LINE_SQL),
    ("approx_feature_merits", J.APPROX_FEATURE_MERITS_SQL),
    ("block_feature_merits", J.BLOCK_FEATURE_MERITS_SQL),
    ("merit_drift_report", J.MERIT_DRIFT_REPORT_SQL),
    ("merits_by_cost_strategy", J.MERITS_BY_COST_STRATEGY_SQL),
    ("category_levels", J.CATEGORY_LEVELS_SQL),
    ("missingness_profile", J.MISSINGNESS_PROFILE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf, name, sql):
    df = getattr(J, name + "_job")(spark, sf)
    compare(df, duck(sf), sql)


def test_lineitem_merits_known_values(spark, sf):
    got = {r["feature"]: r["merit"] for r in J.lineitem_returnflag_merits_job(spark, sf).collect()}
    assert round(got["l_quantity"], 6) == 0.006341
    assert round(got["l_discount"], 6) == 0.002867
    assert round(got["l_extendedprice"], 6) == 0.002357
    assert round(got["l_tax"], 6) == 0.001469


def test_approx_levels_within_error(spark, sf, ):
    con = duck(sf)
    exact = dict(((r[0], r[1]), r[2]) for r in con.execute("""
        SELECT line_id, feature, count(DISTINCT value) FROM (SELECT line_id, material, shift FROM units)
        UNPIVOT (value FOR feature IN (material, shift)) GROUP BY ALL""").fetchall())
    got = {(r["line_id"], r["feature"]): r["levels"] for r in J.approx_category_levels_job(spark, sf).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= max(1 if v <= 20 else 0, 0.05 * v)
