import datetime as dt

import pytest

from hourwise.jobs import monitoring as jobs
from hourwise.operators import monitoring
from tests.duckdb_compare import assert_same

CASES = [
    ("latest_run_states", jobs.LATEST_RUN_STATES_SQL),
    ("job_sla_report", jobs.JOB_SLA_REPORT_SQL),
    ("run_outcomes", jobs.RUN_OUTCOMES_SQL),
    ("failed_run_alerts", jobs.FAILED_RUN_ALERTS_SQL),
    ("threshold_breaches", jobs.THRESHOLD_BREACHES_SQL),
    ("resource_incidents", jobs.RESOURCE_INCIDENTS_SQL),
    ("latest_resource_readings", jobs.LATEST_RESOURCE_READINGS_SQL),
    ("freshness_alert", jobs.FRESHNESS_ALERT_SQL),
    ("volume_and_span", jobs.VOLUME_AND_SPAN_SQL),
    ("monitoring_report", jobs.MONITORING_REPORT_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("where", ["odd", "sf0.01"])
def test_monitor_matches_sql(spark, name, sql, where, odd_dir, mid_dir):
    tables_dir = odd_dir if where == "odd" else mid_dir
    assert_same(getattr(jobs, name)(spark, tables_dir), sql, tables_dir)


def test_threshold_is_strict(spark):
    # Made-up host readings for the test.
    samples = spark.createDataFrame(
        [(dt.datetime(2012, 12, 1), "h", "cpu_usage", 80.0, dt.datetime(2012, 12, 1)),
         (dt.datetime(2012, 12, 1), "h", "cpu_usage", 80.1, dt.datetime(2012, 12, 1)),
         (dt.datetime(2012, 12, 1), "h", "cpu_usage", None, dt.datetime(2012, 12, 1)),
         (dt.datetime(2012, 12, 1), "h", "swap_usage", 99.0, dt.datetime(2012, 12, 1))],
        "sample_ts timestamp, host_name string, resource string, usage double, received_at timestamp")
    limits = spark.createDataFrame([("cpu_usage", 80.0)], "resource string, threshold double")
    assert [r.usage for r in monitoring.threshold_breaches(samples, limits).collect()] == [80.1]


def test_exactly_24_hours_old_is_no_alert(spark):
    fact = spark.createDataFrame([(dt.date(2012, 12, 30),)], "date date")
    r = monitoring.freshness(fact, "2012-12-31 00:00:00").collect()[0]
    assert r.hours_since_update == 24.0 and r.alert is False
    empty = spark.createDataFrame([], "date date")
    r = monitoring.freshness(empty, "2012-12-31 00:00:00").collect()[0]
    assert r.latest_date is None and r.alert is True


def test_report_writes_json(spark, odd_dir, workdir):
    report = jobs.monitoring_report(spark, odd_dir, out_dir=workdir + "/monitor")
    back = spark.read.json(workdir + "/monitor")
    assert sorted(r.host_name or "" for r in back.collect()) == sorted(r.host_name or "" for r in report.collect())
    assert back.select("run_ts").distinct().count() == 1


def test_run_on_the_limit_is_met_and_a_recent_one_open(spark):
    # Made-up runs that start at the same hour.
    start, at = dt.datetime(2012, 12, 31, 20), dt.datetime(2013, 1, 1)
    runs = [(1, "success", start, start + dt.timedelta(hours=4)), (2, "success", start, start + dt.timedelta(hours=4, microseconds=1)),
            (3, "running", start, None), (4, None, start - dt.timedelta(seconds=1), None), (5, "skipped", start, None), (6, "queued", None, None)]
    table = spark.createDataFrame([(i, "job", state, a, b, at) for i, state, a, b in runs],
                                  "run_id long, dag_id string, state string, start_date timestamp, end_date timestamp, polled_at timestamp")
    [r] = monitoring.job_sla_report(table, at).collect()
    assert (r.runs, r.met_runs, r.missed_runs, r.open_runs, r.met_percentage, r.max_duration_seconds) == (4, 1, 1, 2, 50.0, 14400.000001)


def test_incidents_span_days_and_end_with_a_quiet_reading(spark):
    # Made-up readings: one overload across midnight with a repeated and a corrected reading, and one still open.
    hour = lambda n: dt.datetime(2012, 12, 1, 22) + dt.timedelta(hours=n)
    usages = [(0, 81.0), (1, 90.0), (1, 79.0), (2, 85.0), (2, 85.0), (3, 80.0), (4, None), (30, 99.0), (80, 82.0)]
    samples = spark.createDataFrame([(hour(n), "h", "cpu_usage", u, hour(n)) for n, u in reversed(usages)],
                                    "sample_ts timestamp, host_name string, resource string, usage double, received_at timestamp")
    limits = spark.createDataFrame([("cpu_usage", 80.0)], "resource string, threshold double")
    found = monitoring.resource_incidents(samples, limits).orderBy("started_at").collect()
    assert [tuple(r)[2:] for r in found] == [(hour(0), hour(2), 3, 90.0, False), (hour(30), hour(80), 2, 99.0, True)]


def test_one_alert_per_incident(spark, odd_dir, workdir):
    found = jobs.resource_incidents(spark, odd_dir, workdir + "/alerts")
    key = ["host_name", "resource", "started_at"]
    assert found.count() == found.select(key).distinct().count() == spark.read.json(workdir + "/alerts").count()
