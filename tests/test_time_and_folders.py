"""Results that must not depend on the session's time zone or on how a table is stored."""

from fillwise.plans import budget_jobs, metrics_jobs, scoring_jobs


def test_days_are_utc_in_any_session(spark, data_dir):
    small = f"{data_dir}/sf0.001"
    jobs = [metrics_jobs.windowed_accuracy_kappa_job, scoring_jobs.block_feature_merits_job, scoring_jobs.merit_drift_report_job,
            budget_jobs.budget_ledger_daily_job]

    def results():
        return [sorted(map(str, job(spark, small).toPandas().round(9).to_numpy().tolist())) for job in jobs]

    wanted = results()
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert results() == wanted
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
