"""Jobs that write leave in the caller's folder what they return."""

import pytest

from hourwise.jobs import analysis, loads, monitoring, quality, reports, validation
from hourwise.sources.sinks import read_csv_export
from hourwise.sources.tables import read_path


def same_rows(a, b):
    return sorted(map(str, a.collect())) == sorted(map(str, b.select(a.columns).collect()))


@pytest.mark.parametrize("job", [
    reports.hourly_trends, reports.weather_impact, reports.seasonal_patterns, reports.user_behavior,
    reports.hourly_profile, reports.weekday_profile, analysis.describe_measures, analysis.correlation_matrix,
    analysis.iqr_outliers], ids=lambda job: job.__name__)
def test_csv_reports(spark, odd_dir, workdir, job):
    df = job(spark, odd_dir, out_dir=workdir + "/out")
    assert same_rows(df, read_csv_export(spark, workdir + "/out", df.schema))


@pytest.mark.parametrize("job,argument", [
    (reports.build_dim_weather, "path"), (reports.build_fct_hourly_rentals, "path"),
    (validation.store_test_failures, "path"), (loads.load_files_skip_bad_rows, "raw_path"),
    (loads.reload_raw_full_refresh, "raw_path"), (loads.dedupe_raw_hours, "raw_path"),
    (loads.upsert_feed_into_raw, "raw_path")], ids=lambda v: getattr(v, "__name__", v))
def test_tables(spark, odd_dir, workdir, job, argument):
    df = job(spark, odd_dir, **{argument: workdir + "/table"})
    assert df.count() > 0 and same_rows(df, read_path(spark, workdir + "/table"))


@pytest.mark.parametrize("job,due", [
    (monitoring.failed_run_alerts, "true"), (monitoring.threshold_breaches, "true"),
    (monitoring.freshness_alert, "alert"), (quality.quality_alert, "true")], ids=lambda v: getattr(v, "__name__", v))
def test_alerts_are_delivered_once(spark, mid_dir, workdir, job, due):
    found = job(spark, mid_dir, alert_log=workdir + "/alerts")
    delivered = spark.read.schema(found.schema).json(workdir + "/alerts")
    assert same_rows(found.where(due), delivered)


def test_strict_load_appends_clean_files_and_keeps_errors(spark, odd_dir, workdir):
    status = loads.load_files_strict(spark, odd_dir, raw_path=workdir + "/raw", errors_path=workdir + "/errors")
    clean = sum(r.records for r in status.where("loaded").collect())
    assert read_path(spark, workdir + "/raw").count() == clean
    rejected = {r.file_name for r in status.where("not loaded").collect()}
    assert {r.file_name for r in spark.read.parquet(workdir + "/errors").collect()} == rejected


def test_extract_holds_the_records_with_a_date(spark, odd_dir, workdir):
    summary = loads.prepare_load_extract(spark, odd_dir, out_dir=workdir + "/extract").collect()
    assert spark.read.text(workdir + "/extract").count() == sum(r.records - r.bad_dates for r in summary)
