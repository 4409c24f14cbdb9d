import datetime as dt

import pytest

from hourwise.jobs import reports as jobs
from hourwise.plans import models, reports
from tests.duckdb_compare import assert_same

CASES = [
    ("stage_rentals", models.STAGE_RENTALS_SQL, False),
    ("build_dim_weather", models.DIM_WEATHER_SQL, False),
    ("build_fct_hourly_rentals", models.FACT_HOURLY_RENTALS_SQL, False),
    ("join_weather", models.JOIN_WEATHER_SQL, False),
    ("analysis_frame", models.ANALYSIS_FRAME_SQL, False),
    ("weather_impact", reports.WEATHER_IMPACT_SQL, False),
    ("weather_ranking", reports.WEATHER_RANKING_SQL, False),
    ("weather_stats", reports.WEATHER_STATS_SQL, False),
    ("seasonal_patterns", reports.SEASONAL_PATTERNS_SQL, False),
    ("season_summary", reports.SEASON_SUMMARY_SQL, False),
    ("season_hour_profile", reports.SEASON_HOUR_PROFILE_SQL, False),
    ("hourly_profile", reports.HOURLY_PROFILE_SQL, True),
    ("weekday_profile", reports.WEEKDAY_PROFILE_SQL, True),
    ("daily_totals", reports.DAILY_TOTALS_SQL, True),
    ("daily_user_mix", reports.DAILY_USER_MIX_SQL, True),
    ("hour_weekday_pivot", reports.HOUR_WEEKDAY_PIVOT_SQL, True),
    ("hourly_trends", reports.HOURLY_TRENDS_SQL, False),
    ("user_behavior", reports.USER_BEHAVIOR_SQL, False),
    ("temperature_points", reports.TEMPERATURE_POINTS_SQL, False),
    ("busiest_hours", reports.BUSIEST_HOURS_SQL, True),
    ("peak_hours", reports.PEAK_HOURS_SQL, True),
    ("top_profile_hours", reports.TOP_PROFILE_HOURS_SQL, True),
    ("peak_hour", reports.PEAK_HOUR_SQL, True),
    ("weather_conditions", reports.WEATHER_CONDITIONS_SQL, True),
    ("bi_label_columns", reports.BI_LABEL_COLUMNS_SQL, False),
    ("verify_load_summary", reports.VERIFY_LOAD_SUMMARY_SQL, False),
    ("demand_decomposition", reports.DEMAND_DECOMPOSITION_SQL, True),
    ("year_over_year_growth", reports.YEAR_OVER_YEAR_GROWTH_SQL, True),
]


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("where", ["odd", "sf0.01"])
def test_report_matches_sql(spark, name, sql, ordered, where, odd_dir, mid_dir):
    tables_dir = odd_dir if where == "odd" else mid_dir
    df = getattr(jobs, name)(spark, tables_dir)
    assert_same(df, sql, tables_dir, ordered=ordered)


def test_load_preview_takes_smallest_instants(spark, odd_dir):
    rows = jobs.load_preview(spark, odd_dir).collect()
    assert len(rows) == 5
    assert [r.instant for r in rows] == sorted(r.instant for r in rows)


def test_table_row_counts(spark, odd_dir):
    assert_same(jobs.table_row_counts(spark, odd_dir), reports.TABLE_ROW_COUNTS_SQL, odd_dir)


def test_decomposition_skips_absent_days(spark):
    # Made up: a week's gap between two runs of days, and one day far above the others.
    days = [(dt.date(2012, 1, 1) + dt.timedelta(d), 10 if d != 5 else 1000, 1) for d in (*range(10), *range(17, 40))]
    rows = reports.demand_decomposition(spark.createDataFrame(days, "date date, total_rentals long, weather_id int")).collect()
    totals = {day: total for day, total, _ in days}
    assert [r.date for r in rows] == sorted(totals)
    for r in rows:
        near = [totals[d] for d in (r.date + dt.timedelta(k) for k in range(-3, 4)) if d in totals]
        assert r.trend == pytest.approx(sum(near) / len(near))
        assert r.trend + r.seasonal + r.residual == pytest.approx(r.total_rentals)
    assert dt.date(2012, 1, 6) in [r.date for r in rows if r.is_event]
