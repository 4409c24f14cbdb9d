"""Quality checks of the weather-joined fact as named jobs (checked as of ``as_of``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hourwise.jobs import common
from hourwise.plans.quality_checks import QualityRun


def _run(spark: SparkSession, tables_dir: str, as_of) -> QualityRun:
    return QualityRun(common.joined(spark, tables_dir), as_of or common.DEFAULT_AS_OF)


def completeness(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return _run(spark, tables_dir, as_of).completeness()


def negative_values(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return _run(spark, tables_dir, as_of).negative_values()


def future_dates(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return _run(spark, tables_dir, as_of).future_dates()


def timeliness(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return _run(spark, tables_dir, as_of).timeliness()


def consistency(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return _run(spark, tables_dir, as_of).consistency()


def quality_score(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return _run(spark, tables_dir, as_of).score()


def quality_issues(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return _run(spark, tables_dir, as_of).issues()


def quality_alert(spark: SparkSession, tables_dir: str, as_of=None, alert_log: str | None = None) -> DataFrame:
    return common.delivered(_run(spark, tables_dir, as_of).alert(), "quality_alert", alert_log)


def quality_report(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return _run(spark, tables_dir, as_of).report()
