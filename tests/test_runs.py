import pytest
from pyspark.sql import functions as F

from hourwise.jobs import common, runs
from hourwise.jobs.loads import feed_files, feed_lines
from hourwise.operators.checks import DataTestFailure
from hourwise.plans import daily_elt, loads
from hourwise.sources.tables import read_path


def test_daily_run_loads_once_and_reports(spark, odd_dir, workdir):
    first = {r.step: r for r in runs.daily_rental_elt(spark, odd_dir, work_dir=workdir).collect()}
    assert list(first) == ["validate", "load", "verify", "transform", "test"]
    lines = feed_lines(spark, odd_dir)
    failing = loads.validate_files(lines).select("file_name").distinct()
    passed = feed_files(spark, odd_dir).join(failing, "file_name", "left_anti").select("file_name")
    from hourwise.sources import feed
    expected = feed.parsed_records(lines.join(passed, "file_name", "left_semi")).count()
    assert first["load"].rows == expected
    assert first["verify"].rows == common.raw_table(spark, odd_dir).count() + expected
    assert first["test"].status == "failed"
    w = daily_elt.Warehouse(workdir)
    assert read_path(spark, w.fact).count() == first["verify"].rows
    second = {r.step: r for r in runs.daily_rental_elt(spark, odd_dir, work_dir=workdir).collect()}
    assert second["validate"].rows == 0 and second["load"].rows == 0
    assert second["verify"].rows == first["verify"].rows


def test_failing_tests_fail_the_run(spark, odd_dir, workdir):
    with pytest.raises(DataTestFailure):
        daily_elt.daily_elt(common.raw_table(spark, odd_dir), feed_lines(spark, odd_dir), feed_files(spark, odd_dir),
                            daily_elt.Warehouse(workdir), "2013-01-01", raise_on_failure=True)


def test_dashboard_extracts(spark, odd_dir, workdir):
    listing = {r.extract: r.rows for r in runs.export_dashboard_extracts(spark, odd_dir, workdir).collect()}
    fact_rows = common.fact(spark, odd_dir).count()
    assert listing["hourly_trends"] == fact_rows
    assert listing["user_behavior"] == common.fact(spark, odd_dir).where(F.col("total_rentals") > 0).count()
    assert set(listing) == {"hourly_trends", "weather_impact", "seasonal_patterns", "user_behavior"}
