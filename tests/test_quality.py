import datetime as dt

import pytest

from hourwise.jobs import quality as jobs
from hourwise.plans import quality_checks as qc
from tests.duckdb_compare import assert_same

CASES = [
    ("completeness", qc.COMPLETENESS_SQL),
    ("negative_values", qc.NEGATIVE_VALUES_SQL),
    ("future_dates", qc.FUTURE_DATES_SQL),
    ("timeliness", qc.TIMELINESS_SQL),
    ("consistency", qc.CONSISTENCY_SQL),
    ("quality_score", qc.QUALITY_SCORE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("where", ["odd", "sf0.01"])
def test_quality_matches_sql(spark, name, sql, where, odd_dir, mid_dir):
    tables_dir = odd_dir if where == "odd" else mid_dir
    assert_same(getattr(jobs, name)(spark, tables_dir, qc.QUALITY_SQL_AS_OF), sql, tables_dir)


def _joined(spark, rows):
    from hourwise.plans import models
    raw = spark.createDataFrame(rows, "instant long, dteday date, season int, yr int, mnth int, hr int, holiday int, "
                                      "weekday int, workingday int, weathersit int, temp double, atemp double, "
                                      "hum double, windspeed double, casual long, registered long, cnt long, "
                                      "loaded_at timestamp")
    stg = models.stage_rentals(raw)
    return models.join_weather(models.fact_hourly_rentals(stg), models.dim_weather(stg))


def _row(i, day, casual=1, registered=2, cnt=3, hum=0.5):
    # A made-up raw hour for the test.
    return (i, day, 1, 0, 1, 5, 0, 1, 1, 1, 0.2, 0.2, hum, 0.1, casual, registered, cnt, None)


def test_clean_but_stale_data_scores_80(spark):
    day = dt.date(2012, 12, 30)
    run = qc.QualityRun(_joined(spark, [_row(i, day) for i in range(20)]), "2013-01-05 00:00:00")
    s = run.score().collect()[0]
    assert (s.completeness, s.accuracy, s.timeliness, s.consistency, s.score) == (1.0, 1.0, 0.0, 1.0, 80.0)
    alert = run.alert().collect()
    assert len(alert) == 1 and alert[0].threshold == 90.0
    assert alert[0].issues == ["Data delay: 144 hours"]


def test_exactly_24_hours_is_timely(spark):
    run = qc.QualityRun(_joined(spark, [_row(1, dt.date(2012, 12, 30))]), "2012-12-31 00:00:00")
    t = run.timeliness().collect()[0]
    assert t.hours_delay == 24.0 and t.is_timely


def test_five_percent_nulls_is_complete_six_is_not(spark):
    day = dt.date(2012, 12, 30)
    rows = [_row(i, day, hum=None if i < 5 else 0.5) for i in range(100)]
    by_col = {r.column_name: r for r in qc.QualityRun(_joined(spark, rows), "2012-12-31").completeness().collect()}
    assert by_col["avg_humidity_percent"].null_count == 0
    rows6 = [_row(i, day, casual=None if i < 6 else 1) for i in range(100)]
    by_col = {r.column_name: r for r in qc.QualityRun(_joined(spark, rows6), "2012-12-31").completeness().collect()}
    assert by_col["casual_users"].null_percentage == 6.0 and not by_col["casual_users"].is_complete
    rows5 = [_row(i, day, casual=None if i < 5 else 1) for i in range(100)]
    by_col = {r.column_name: r for r in qc.QualityRun(_joined(spark, rows5), "2012-12-31").completeness().collect()}
    assert by_col["casual_users"].is_complete


def test_issue_messages_and_null_counts_as_inconsistent(spark):
    day = dt.date(2012, 12, 30)
    rows = [_row(i, day, casual=-1 if i < 3 else 1, cnt=None if i == 5 else 3) for i in range(10)]
    run = qc.QualityRun(_joined(spark, rows), "2012-12-31")
    msgs = {r.check_name: r.message for r in run.issues().collect()}
    assert msgs["casual_users"] == "casual_users: 3 invalid values"
    assert msgs["user_counts"] == "user_counts: 4 inconsistent rows"
    assert msgs["total_rentals"] == "total_rentals: 10.0% null values" or msgs["total_rentals"] == "total_rentals: 10% null values"


def test_report_is_one_nested_row(spark, odd_dir, workdir):
    df = jobs.quality_report(spark, odd_dir)
    rows = df.collect()
    assert len(rows) == 1
    assert set(rows[0].metrics.completeness.keys()) >= {"record_id", "avg_windspeed_kmh"}
    path = qc.QualityRun(jobs.common.joined(spark, odd_dir), "2013-01-01").write_report(workdir + "/q", "2013-01-01 00:00:00")
    assert spark.read.json(path).count() == 1
