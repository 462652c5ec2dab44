"""Merits kept up day by day."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fillwise.catalog import features_from_catalog
from fillwise.plans.scoring_jobs import feature_merits_by_line_job, nightly_feature_merits_job
from fillwise.session import work_dir
from fillwise.sinks.merit_store import add_days, merits_after
from fillwise.sources.tables import read_named


@pytest.fixture(scope="module")
def small(data_dir):
    return f"{data_dir}/sf0.001"


def by_key(merits):
    return {(r.line_id, r.load_day, r.feature): (r.n, r.aed, r.merit) for r in merits.collect()}


def test_last_day_equals_the_merits_of_the_whole_table(spark, sf):
    last = {}
    for (line, day, feature), values in by_key(nightly_feature_merits_job(spark, sf)).items():
        last.setdefault(line, {}).setdefault(day, {})[feature] = values
    want = {}
    for r in feature_merits_by_line_job(spark, sf).collect():
        want.setdefault(r.line_id, {})[r.feature] = (r.aed, r.merit)
    got = {line: {f: v[1:] for f, v in days[max(days)].items()} for line, days in last.items()}
    assert got.keys() == want.keys()
    for line in want:
        assert got[line].keys() == want[line].keys()
        assert all(got[line][f] == pytest.approx(want[line][f], abs=2e-9) for f in want[line])


def test_nights_in_any_order_and_twice_give_the_same_table(spark, small):
    units, features = read_named(spark, small, "units"), features_from_catalog(read_named(spark, small, "measure_catalog"))
    days = [dt.date(2026, 1, 5) + dt.timedelta(days=i) for i in range(4)]
    units = units.where(F.col("loaded_at") < F.lit("2026-01-09").cast("timestamp"))
    store, whole = work_dir(spark, "nightly"), work_dir(spark, "whole")
    add_days(whole, units, features)
    want = by_key(merits_after(spark, whole, features))
    for day in (days[1], days[0], days[3], days[1], days[2]):
        add_days(store, units, features, [day])
    assert by_key(merits_after(spark, store, features)) == want
    assert by_key(merits_after(spark, store, features, [days[2]])) == {k: v for k, v in want.items() if k[1] == days[2]}
