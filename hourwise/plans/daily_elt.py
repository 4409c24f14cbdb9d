"""The scheduled daily run and the dashboard extracts.

``daily_elt`` runs, in order: take the files not yet in the load log, validate them,
append the records of files that pass, verify the load, rebuild the staging view and
the dimension and fact tables, run the 49 data tests (storing failures), and report one
row per step.  The raw table is the caller's history table plus an append-only loads
table that this run writes to; earlier history is never rewritten.
"""

from __future__ import annotations

import uuid

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourwise.functions.temporal import as_timestamp_literal
from hourwise.operators import checks
from hourwise.operators.joins import join_files, materialize
from hourwise.plans import data_tests, loads, models, reports
from hourwise.schema import RAW_TABLE_SCHEMA
from hourwise.sources import feed
from hourwise.sources.sinks import export_csv
from hourwise.sources.tables import overwrite_table, path_exists, read_path

REPORT_SCHEMA = "step string, status string, rows bigint, detail string"


@dataclass
class Warehouse:
    """Where a run keeps its tables; every path lies below ``root`` (shared storage)."""

    root: str

    @property
    def loads(self) -> str:
        return f"{self.root}/raw_loads"

    @property
    def log(self) -> str:
        return f"{self.root}/load_log"

    @property
    def dim(self) -> str:
        return f"{self.root}/dim_weather"

    @property
    def fact(self) -> str:
        return f"{self.root}/fct_hourly_rentals"

    @property
    def failures(self) -> str:
        return f"{self.root}/test_failures"

    @property
    def extracts(self) -> str:
        return f"{self.root}/dashboard"


def export_dashboard_extracts(stg: DataFrame, out_dir: str) -> DataFrame:
    """Write the four dashboard extracts as headed CSV; return ``(extract, path, rows)``."""
    fact = models.fact_hourly_rentals(stg)
    extracts = {
        "hourly_trends": reports.hourly_trends(fact),
        "weather_impact": reports.weather_impact(stg),
        "seasonal_patterns": reports.seasonal_patterns(fact),
        "user_behavior": reports.user_behavior(fact),
    }
    spark = stg.sparkSession
    rows = []
    for name, df in extracts.items():
        path = export_csv(df, f"{out_dir}/{name}")
        rows.append((name, path))
    listing = spark.createDataFrame(rows, "extract string, path string")
    counts = None
    for name, _ in rows:
        part = spark.read.option("header", True).csv(f"{out_dir}/{name}").agg(F.count(F.lit(1)).alias("rows"))
        part = part.select(F.lit(name).alias("extract"), "rows")
        counts = part if counts is None else counts.unionByName(part)
    return listing.join(counts, "extract")


def _step(spark: SparkSession, step: str, status: str, rows, detail: str) -> DataFrame:
    return spark.createDataFrame([(step, status, rows, detail)], REPORT_SCHEMA)


def run_folder(warehouse: Warehouse, run_id: str) -> str:
    return f"{warehouse.loads}/run_id={run_id}"


def loaded_rows(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Rows that all logged runs have loaded."""
    logged = path_exists(spark, warehouse.log)
    run_ids = [r.run_id for r in spark.read.parquet(warehouse.log).select("run_id").distinct().collect()] if logged else []
    if not run_ids:
        return spark.createDataFrame([], RAW_TABLE_SCHEMA)
    return spark.read.schema(RAW_TABLE_SCHEMA).parquet(*[run_folder(warehouse, i) for i in run_ids])


def daily_elt(
    history: DataFrame,
    feed_lines: DataFrame,
    feed_files: DataFrame,
    warehouse: Warehouse,
    as_of,
    raise_on_failure: bool = True,
) -> DataFrame:
    """One scheduled run; returns the run report (one row per step).

    With ``raise_on_failure`` the run raises ``DataTestFailure`` once the tables and the
    stored failures are written, when any data test failed, so a scheduler marks it failed.
    """
    spark = history.sparkSession
    stamp = as_timestamp_literal(as_of)
    run_id = uuid.uuid4().hex

    # New files: manifest entries not yet in the load log.
    manifest = feed_files.select("file_name", "arrived_at")
    if path_exists(spark, warehouse.log):
        manifest = manifest.join(spark.read.parquet(warehouse.log).select("file_name"), "file_name", "left_anti")
    new_files = materialize(manifest)
    lines = join_files(feed_lines, new_files.select("file_name"), "left_semi")

    # Validate: the gate before loading.
    failing = materialize(loads.validate_files(lines))
    rejected = failing.select("file_name").distinct()
    passed = new_files.join(rejected, "file_name", "left_anti")

    # Load: records of passed files, stamped with the run time.
    records = join_files(feed.parsed_records(lines), passed.select("file_name"), "left_semi")
    appended = materialize(records.select(*loads.RAW_NAMES, stamp.cast("timestamp").alias("loaded_at")))
    appended_rows = appended.count()
    # The log names the run that loaded a file, and only logged runs count as loaded.  So rows of a
    # run that failed before its log was written are never read, and its files load again.
    appended.write.parquet(run_folder(warehouse, run_id))
    log_rows = new_files.join(passed.select("file_name", F.lit(True).alias("passed")), "file_name", "left").select(
        "file_name", "arrived_at", F.coalesce("passed", F.lit(False)).alias("passed"),
        stamp.cast("timestamp").alias("run_at"), F.lit(run_id).alias("run_id"),
    )
    log_rows.coalesce(1).write.mode("append").parquet(warehouse.log)

    # Verify the load.
    raw = history.select(*RAW_TABLE_SCHEMA.fieldNames()).unionByName(loaded_rows(spark, warehouse))
    summary = reports.verify_load_summary(raw).collect()[0]

    # Transform: staging view, dimension and fact tables.
    stg = models.stage_rentals(raw)
    stg.createOrReplaceTempView("stage_rentals")
    overwrite_table(models.dim_weather(stg), warehouse.dim)
    overwrite_table(models.fact_hourly_rentals(stg), warehouse.fact)

    # Data tests of the tables as they were written, with the offending rows kept for inspection.
    written = {"dim": read_path(spark, warehouse.dim), "fact": read_path(spark, warehouse.fact)}
    results = materialize(data_tests.run_data_tests(raw, written))
    failed_tests = results.where(~F.col("passed")).count()
    data_tests.store_failures(data_tests.test_failures(raw, written), warehouse.failures)

    report = (
        _step(spark, "validate", "ok", new_files.count(), f"{rejected.count()} files failed the gate")
        .unionByName(_step(spark, "load", "ok", appended_rows, "records appended"))
        .unionByName(_step(spark, "verify", "ok", summary.total_records,
                           f"{summary.unique_records} distinct records, {summary.earliest_date} to {summary.latest_date}"))
        .unionByName(_step(spark, "transform", "ok", None, "staging view, dim_weather and fct_hourly_rentals rebuilt"))
        .unionByName(_step(spark, "test", "ok" if failed_tests == 0 else "failed", failed_tests, "failed data tests"))
    )
    if raise_on_failure and failed_tests:
        checks.raise_on_failures(results)
    return report
