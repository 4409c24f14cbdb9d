"""Streaming jobs over the tables, each run to completion with ``availableNow``.

Every call uses a fresh sink and checkpoint folder below the shared checkpoint folder, so
it streams the whole table; pass ``work_dir`` to reuse one and resume where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hourwise.jobs import common
from hourwise.jobs.loads import feed_lines
from hourwise.jobs.monitoring import resource_limits
from hourwise.schema import FEED_FILES_SCHEMA, JOB_RUNS_SCHEMA, RAW_TABLE_SCHEMA, RESOURCE_SAMPLES_SCHEMA
from hourwise.session import scratch_path, table_path
from hourwise.streaming import jobs as streams


def _work(spark: SparkSession, name: str, work_dir: str | None) -> str:
    return work_dir or scratch_path(spark, "streams", name)


def threshold_breaches_stream(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    work = _work(spark, "threshold_breaches", work_dir)
    samples = streams.stream_table(spark, table_path(tables_dir, "resource_samples"), RESOURCE_SAMPLES_SCHEMA)
    sink = streams.threshold_breaches_stream(samples, resource_limits(spark, tables_dir), f"{work}/out", f"{work}/checkpoint")
    return spark.read.schema(streams.BREACH_SCHEMA).parquet(sink)


def failed_run_alerts_stream(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    work = _work(spark, "failed_run_alerts", work_dir)
    runs = streams.stream_table(spark, table_path(tables_dir, "job_runs"), JOB_RUNS_SCHEMA)
    sink = streams.failed_run_alerts_stream(runs, f"{work}/failed", f"{work}/alerts", f"{work}/checkpoint")
    return streams.failed_runs(spark, sink)


def stream_freshness_monitor(spark: SparkSession, tables_dir: str, as_of=None, work_dir: str | None = None) -> DataFrame:
    work = _work(spark, "freshness", work_dir)
    raw = streams.stream_table(spark, table_path(tables_dir, "rental_hours"), RAW_TABLE_SCHEMA)
    sink = streams.stream_freshness_monitor(raw, f"{work}/snapshots", f"{work}/checkpoint")
    return streams.freshness_snapshot(spark, sink, as_of or common.DEFAULT_AS_OF)


def ingest_new_files_stream(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    work = _work(spark, "ingest", work_dir)
    manifest = streams.stream_table(spark, table_path(tables_dir, "feed_files"), FEED_FILES_SCHEMA)
    log = streams.ingest_new_files_stream(
        manifest, feed_lines(spark, tables_dir), f"{work}/raw", f"{work}/log", f"{work}/checkpoint"
    )
    return streams.load_log(spark, log)
