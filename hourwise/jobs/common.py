"""Shared inputs of the named jobs.

Every job takes ``(spark, tables_dir)``: ``tables_dir`` holds the tables as
``<name>.parquet``.  Jobs with a check time use ``DEFAULT_AS_OF`` unless the caller
passes ``as_of``; it is the first instant after the 2011-2012 history the data covers,
so the historic tables are judged as of the end of their collection period.

Jobs that write take the place to write to.  Without one they write to a fresh folder below the
shared scratch folder, never to the given tables, and they return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hourwise.operators.joins import materialize
from hourwise.plans import models
from hourwise.schema import RAW_TABLE_SCHEMA
from hourwise.session import scratch_path
from hourwise.sources.sinks import deliver, export_csv, export_json, read_csv_export
from hourwise.sources.tables import conform, overwrite_table, read_table

DEFAULT_AS_OF = "2013-01-01 00:00:00"


def raw_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The loaded raw table, cast to the raw schema."""
    return conform(read_table(spark, tables_dir, "rental_hours"), RAW_TABLE_SCHEMA)


def staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.stage_rentals(raw_table(spark, tables_dir))


def fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.fact_hourly_rentals(staging(spark, tables_dir))


def dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.dim_weather(staging(spark, tables_dir))


def joined(spark: SparkSession, tables_dir: str) -> DataFrame:
    stg = staging(spark, tables_dir)
    return models.join_weather(models.fact_hourly_rentals(stg), models.dim_weather(stg))


def analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.analysis_frame(joined(spark, tables_dir))


def exported_csv(df: DataFrame, name: str, out_dir: str | None) -> DataFrame:
    """Write ``df`` as CSV with a header into the new folder ``out_dir``; return the written rows."""
    spark = df.sparkSession
    return read_csv_export(spark, export_csv(df, out_dir or scratch_path(spark, name)), df.schema)


def exported_json(df: DataFrame, name: str, out_dir: str | None) -> DataFrame:
    """Append ``df`` as JSON lines to ``out_dir``; return the rows of this run."""
    rows = materialize(df)
    export_json(rows, out_dir or scratch_path(df.sparkSession, name))
    return rows


def rebuilt(df: DataFrame, name: str, path: str | None) -> DataFrame:
    """Replace the table at ``path`` by ``df``; return the new table."""
    spark = df.sparkSession
    return spark.read.schema(df.schema).parquet(overwrite_table(df, path or scratch_path(spark, name)))


def delivered(findings: DataFrame, name: str, alert_log: str | None, when: str = "true") -> DataFrame:
    """Append the findings that meet ``when`` to the alert log; return all of them."""
    rows = materialize(findings)
    deliver(rows.where(when), alert_log or scratch_path(findings.sparkSession, name))
    return rows
