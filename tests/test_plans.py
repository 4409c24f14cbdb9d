"""Plan shapes that matter on large tables."""

from hourwise.jobs import common, reports, validation
from hourwise.plans.quality_checks import QualityRun
from hourwise.plans.reports import weather_impact


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_weather_join_is_broadcast(spark, mid_dir):
    text = plan_text(reports.join_weather(spark, mid_dir))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_quality_measures_take_one_aggregation(spark, mid_dir):
    m = QualityRun(common.joined(spark, mid_dir), "2013-01-01").metrics
    text = plan_text(m)
    assert text.count("HashAggregate") == 2  # one partial and one final aggregate
    scans = [line for line in text.splitlines() if "FileScan parquet" in line]
    assert sum("instant" in line for line in scans) == 1  # the other scan reads the small stored dimension


def test_quality_report_reads_the_stored_measurement(spark, mid_dir):
    run = QualityRun(common.joined(spark, mid_dir), "2013-01-01")
    for df in (run.report(), run.alert()):
        scans = [line for line in plan_text(df).splitlines() if "FileScan parquet" in line]
        assert scans and not any("rental_hours" in line for line in scans)


def test_reports_prune_columns(spark, mid_dir):
    text = plan_text(weather_impact(common.staging(spark, mid_dir)))
    scan = [line for line in text.splitlines() if "FileScan parquet" in line][0]
    assert "dteday" not in scan and "loaded_at" not in scan and "weathersit" in scan


def test_filters_reach_the_scan(spark, mid_dir):
    text = plan_text(validation.null_date_rows(spark, mid_dir))
    assert "PushedFilters: [IsNull(dteday)]" in text


def test_top_k_is_not_a_full_sort(spark, mid_dir):
    text = plan_text(reports.busiest_hours(spark, mid_dir))
    assert "TakeOrderedAndProject" in text


def test_fact_is_not_shuffled_for_weather_join(spark, mid_dir):
    df = reports.join_weather(spark, mid_dir)
    text = plan_text(df)
    # The only exchange is the broadcast of the small dimension.
    assert "Exchange hashpartitioning" not in text


def test_filters_on_parsed_columns_stay_above_the_parse(spark, mid_dir):
    from hourwise.jobs import loads as load_jobs
    from hourwise.plans import loads

    df = loads.clean_records(load_jobs.feed_lines(spark, mid_dir), load_jobs.feed_files(spark, mid_dir))
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    assert "CollectMetrics feed_parse_" in optimized
    # The bad-field filter sits above the observation, not folded into the parse below it.
    above, below = optimized.split("CollectMetrics", 1)
    assert "bad_fields" in above and "zip_with" not in above
