"""Model builds and demand reports as named jobs over a folder of tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourwise.jobs import common
from hourwise.plans import fact_refresh, models, reports
from hourwise.session import scratch_path


def stage_rentals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging view of the raw table."""
    stg = common.staging(spark, tables_dir)
    stg.createOrReplaceTempView("stage_rentals")
    return stg


def build_dim_weather(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    return common.rebuilt(common.dim(spark, tables_dir), "dim_weather", path)


def build_fct_hourly_rentals(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    return common.rebuilt(common.fact(spark, tables_dir), "fct_hourly_rentals", path)


def join_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    return common.joined(spark, tables_dir)


def analysis_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    return common.analysis(spark, tables_dir)


def weather_impact(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return common.exported_csv(reports.weather_impact(common.staging(spark, tables_dir)), "weather_impact", out_dir)


def weather_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.weather_ranking(common.fact(spark, tables_dir))


def weather_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.weather_stats(common.fact(spark, tables_dir))


def seasonal_patterns(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return common.exported_csv(reports.seasonal_patterns(common.fact(spark, tables_dir)), "seasonal_patterns", out_dir).orderBy(
        F.asc_nulls_last("year"), F.asc_nulls_last("month"), "season_name")


def season_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.season_summary(common.fact(spark, tables_dir))


def season_hour_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.season_hour_profile(common.fact(spark, tables_dir))


def hourly_profile(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return common.exported_csv(reports.hourly_profile(common.fact(spark, tables_dir)), "hourly_profile", out_dir).orderBy("hour")


def weekday_profile(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return reports.order_by_weekday(common.exported_csv(reports.weekday_profile(common.fact(spark, tables_dir)), "weekday_profile", out_dir))


def daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.daily_totals(common.fact(spark, tables_dir))


def daily_user_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.daily_user_mix(common.fact(spark, tables_dir))


def hour_weekday_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.hour_weekday_pivot(common.fact(spark, tables_dir))


def hourly_trends(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return common.exported_csv(reports.hourly_trends(common.fact(spark, tables_dir)), "hourly_trends", out_dir).orderBy(
        F.asc_nulls_last("date"), F.asc_nulls_last("hour"))


def hourly_trends_range(spark: SparkSession, tables_dir: str, first_day="2012-01-01", last_day="2012-12-31",
                        fact_path: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Write the extract of the days from ``first_day`` to ``last_day``; return the written rows in order.

    It reads these days of the fact that is kept by day at ``fact_path``.  Without one, that fact is built first.
    """
    raw, path = common.raw_table(spark, tables_dir), fact_path or scratch_path(spark, "fct_hourly_rentals")
    fact_refresh.ensure_fact(raw, path)
    first_day, last_day = (dt.date.fromisoformat(str(day)) for day in (first_day, last_day))
    trends = reports.hourly_trends(fact_refresh.read_fact(raw, path, first_day, last_day))
    return common.exported_csv(trends, "hourly_trends", out_dir).orderBy("date", F.asc_nulls_last("hour"))


def demand_decomposition(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.demand_decomposition(common.fact(spark, tables_dir))


def year_over_year_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.year_over_year_growth(common.fact(spark, tables_dir))


def user_behavior(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return common.exported_csv(reports.user_behavior(common.fact(spark, tables_dir)), "user_behavior", out_dir)


def temperature_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.temperature_points(common.analysis(spark, tables_dir))


def busiest_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.busiest_hours(common.fact(spark, tables_dir))


def peak_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.peak_hours(common.fact(spark, tables_dir))


def top_profile_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_profile_hours(reports.hourly_profile(common.fact(spark, tables_dir)))


def peak_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.peak_hour(reports.hourly_profile(common.fact(spark, tables_dir)))


def weather_conditions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.weather_conditions(common.dim(spark, tables_dir))


def load_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.load_preview(common.raw_table(spark, tables_dir))


def bi_label_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.bi_label_columns(common.fact(spark, tables_dir))


def verify_load_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.verify_load_summary(common.raw_table(spark, tables_dir))


def table_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of the raw table, the weather dimension and the hourly fact, to check a build."""
    stg = common.staging(spark, tables_dir)
    return reports.row_counts({
        "raw": common.raw_table(spark, tables_dir),
        "dim_weather": models.dim_weather(stg),
        "fct_hourly_rentals": models.fact_hourly_rentals(stg),
    })
