"""Statistical analysis as named jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourwise.jobs import common
from hourwise.operators.joins import materialize
from hourwise.plans import analysis, forecast, loads, reports, segments
from hourwise.session import scratch_path
from hourwise.sources.sinks import export_json


def describe_measures(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return common.exported_csv(analysis.describe_measures(common.analysis(spark, tables_dir)), "describe_measures", out_dir)


def key_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.key_statistics(common.fact(spark, tables_dir))


def correlation_matrix(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return common.exported_csv(analysis.correlation_matrix(common.analysis(spark, tables_dir)), "correlation_matrix", out_dir)


def strong_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.strong_correlations(common.analysis(spark, tables_dir))


def weekend_t_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.weekend_t_test(common.fact(spark, tables_dir))


def season_anova(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.season_anova(common.fact(spark, tables_dir))


def weather_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.weather_regression(common.analysis(spark, tables_dir))


def hourly_weather_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.hourly_weather_regression(common.staging(spark, tables_dir))


def iqr_outliers(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return common.exported_csv(analysis.iqr_outliers(common.analysis(spark, tables_dir)), "iqr_outliers", out_dir)


def outlier_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.outlier_summary(common.fact(spark, tables_dir))


def analysis_insights(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    found = analysis.analysis_insights(common.analysis(spark, tables_dir), common.fact(spark, tables_dir))
    return common.exported_json(found, "analysis_insights", out_dir)


def statistical_analysis_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the analysis tables and findings (to a fresh folder under the shared
    checkpoint folder unless ``out_dir`` is given); return the list of outputs."""
    out = out_dir or scratch_path(spark, "statistical_analysis")
    return analysis.statistical_analysis_report(
        common.analysis(spark, tables_dir), common.fact(spark, tables_dir), out
    )


def forecast_hourly_demand(spark: SparkSession, tables_dir: str, first_day="2012-12-01", model_path: str | None = None,
                           error_path: str | None = None) -> DataFrame:
    """Learn demand from the hours before ``first_day`` and predict those from then on.

    The model is saved at ``model_path`` and its mean error is written to ``error_path`` as JSON.
    """
    hours = materialize(loads.dedupe_raw(common.raw_table(spark, tables_dir)).where("dteday IS NOT NULL AND cnt IS NOT NULL"))
    later = F.col("dteday") >= F.lit(str(first_day)).cast("date")
    model = forecast.fit_demand(hours.where(~later))
    model.write().save(model_path or scratch_path(spark, "demand-model"))
    predictions = materialize(forecast.predict_demand(model, hours.where(later)))
    export_json(forecast.forecast_error(predictions, hours.where(~later)), error_path or scratch_path(spark, "forecast-error"))
    return predictions


def demand_segments(spark: SparkSession, tables_dir: str, summary_path: str | None = None) -> DataFrame:
    """The demand segment of every hour with rentals; hours and mean rentals per segment go to ``summary_path`` as JSON."""
    hours = materialize(segments.demand_segments(reports.user_behavior(common.fact(spark, tables_dir))))
    export_json(segments.segment_summary(hours), summary_path or scratch_path(spark, "demand-segments"))
    return hours
