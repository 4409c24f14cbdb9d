"""Data tests and raw-table validators as named jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourwise.functions.temporal import utc_date
from hourwise.jobs import common
from hourwise.operators import sketches
from hourwise.plans import data_tests
from hourwise.session import scratch_path


def run_data_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return data_tests.run_data_tests(common.raw_table(spark, tables_dir))


def store_test_failures(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    failures = data_tests.test_failures(common.raw_table(spark, tables_dir))
    stored = data_tests.store_failures(failures, path or scratch_path(spark, "test_failures"))
    return spark.read.schema(failures.schema).parquet(stored).select(failures.columns)


def null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return data_tests.null_counts(common.raw_table(spark, tables_dir))


def range_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return data_tests.range_violations(common.raw_table(spark, tables_dir))


def duplicate_record_indexes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return data_tests.duplicate_record_indexes(common.raw_table(spark, tables_dir))


def null_date_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return data_tests.null_date_rows(common.raw_table(spark, tables_dir))


def unaccepted_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return data_tests.unaccepted_labels(common.fact(spark, tables_dir))


def negative_count_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return data_tests.negative_count_rows(common.fact(spark, tables_dir))


def approx_distinct_instants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct record indexes per UTC load day and overall."""
    raw = common.raw_table(spark, tables_dir)
    return sketches.approx_distinct_by_group(raw, "instant", utc_date(F.col("loaded_at")), "load_day")


def approx_rental_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles and 95th percentile of hourly rentals per hour of day."""
    out = sketches.approx_percentiles_by_group(
        common.fact(spark, tables_dir), "total_rentals", "hour",
        {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95},
    )
    return out.orderBy(F.asc_nulls_last("hour"))
