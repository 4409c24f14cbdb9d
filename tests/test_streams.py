import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hourwise.jobs import loads as load_jobs
from hourwise.jobs import monitoring as monitoring_jobs
from hourwise.jobs import streams as jobs
from hourwise.operators import monitoring
from hourwise.plans import loads
from hourwise.sources import feed
from hourwise.schema import FEED_FILES_SCHEMA, JOB_RUNS_SCHEMA, RAW_TABLE_SCHEMA, RESOURCE_SAMPLES_SCHEMA
from hourwise.streaming import jobs as streams
from tests.duckdb_compare import normalized


def _rows(df):
    return sorted(normalized(df.collect(), 9), key=str)


def _split(df, folder, parts, order):
    """Write ``df`` as ``parts`` files in ``folder``, by ascending ``order``."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order)))
    paths = []
    for p in range(1, parts + 1):
        path = os.path.join(folder, f"part{p}")
        ranked.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _move_in(src, dest_dir, name):
    """Make the Parquet files of ``src`` appear in the landing folder."""
    for f in os.listdir(src):
        if f.endswith(".parquet"):
            os.replace(os.path.join(src, f), os.path.join(dest_dir, f"{name}-{f}"))


def test_breach_stream_equals_batch_across_restart(spark, odd_dir, workdir):
    samples = monitoring_jobs.resource_samples(spark, odd_dir)
    limits = monitoring_jobs.resource_limits(spark, odd_dir)
    staged = _split(samples, workdir + "/staged", 3, F.col("received_at").desc())
    landing = workdir + "/landing"
    os.makedirs(landing)
    sink, ck = workdir + "/out", workdir + "/ck"
    _move_in(staged[0], landing, "a")
    streams.threshold_breaches_stream(streams.stream_table(spark, landing, RESOURCE_SAMPLES_SCHEMA), limits, sink, ck)
    for i, part in enumerate(staged[1:]):
        _move_in(part, landing, f"b{i}")
    streams.threshold_breaches_stream(streams.stream_table(spark, landing, RESOURCE_SAMPLES_SCHEMA), limits, sink, ck)
    got = spark.read.schema(streams.BREACH_SCHEMA).parquet(sink)
    assert _rows(got) == _rows(monitoring.threshold_breaches(samples, limits))


def test_failed_run_alerts_stream_restart(spark, odd_dir, workdir):
    runs = monitoring_jobs.job_runs(spark, odd_dir)
    staged = _split(runs, workdir + "/staged", 3, F.col("polled_at").desc())
    landing = workdir + "/landing"
    os.makedirs(landing)
    sink, alerts, ck = workdir + "/failed", workdir + "/alerts", workdir + "/ck"
    _move_in(staged[0], landing, "a")
    streams.failed_run_alerts_stream(streams.stream_table(spark, landing, JOB_RUNS_SCHEMA), sink, alerts, ck)
    for i, part in enumerate(staged[1:]):
        _move_in(part, landing, f"b{i}")
    streams.failed_run_alerts_stream(streams.stream_table(spark, landing, JOB_RUNS_SCHEMA), sink, alerts, ck)
    expected = runs.where("state = 'failed'").groupBy("run_id").agg(
        F.min_by("dag_id", "polled_at").alias("dag_id"), F.min("polled_at").alias("first_failed_at"))
    assert _rows(streams.failed_runs(spark, sink)) == _rows(expected)
    sent = spark.read.parquet(alerts)
    assert sent.count() == sent.select("run_id").distinct().count() == expected.count()


def test_freshness_stream_matches_batch(spark, odd_dir, workdir):
    raw = spark.read.parquet(os.path.join(odd_dir, "rental_hours.parquet"))
    staged = _split(raw, workdir + "/staged", 2, F.col("loaded_at"))
    landing = workdir + "/landing"
    os.makedirs(landing)
    sink, ck = workdir + "/snaps", workdir + "/ck"
    for i, part in enumerate(staged):
        _move_in(part, landing, f"p{i}")
        streams.stream_freshness_monitor(streams.stream_table(spark, landing, RAW_TABLE_SCHEMA), sink, ck)
    got = streams.freshness_snapshot(spark, sink, "2013-01-01 00:00:00").collect()[0]
    vol = monitoring_jobs.volume_and_span(spark, odd_dir).collect()[0]
    fresh = monitoring_jobs.freshness_alert(spark, odd_dir, "2013-01-01 00:00:00").collect()[0]
    assert (got.total_records, got.earliest_date, got.latest_date, got.data_span_seconds) == tuple(vol)
    assert got.hours_since_update == fresh.hours_since_update and got.alert == fresh.alert


def test_ingest_stream_loads_passed_files_once(spark, odd_dir, workdir):
    manifest = load_jobs.feed_files(spark, odd_dir)
    lines = load_jobs.feed_lines(spark, odd_dir)
    staged = _split(manifest, workdir + "/staged", 2, F.col("arrived_at"))
    landing = workdir + "/landing"
    os.makedirs(landing)
    raw_root, log, ck = workdir + "/raw", workdir + "/log", workdir + "/ck"
    for i, part in enumerate(staged):
        _move_in(part, landing, f"p{i}")
        streams.ingest_new_files_stream(streams.stream_table(spark, landing, FEED_FILES_SCHEMA), lines, raw_root, log, ck)
        streams.ingest_new_files_stream(streams.stream_table(spark, landing, FEED_FILES_SCHEMA), lines, raw_root, log, ck)
    got_log = streams.load_log(spark, log)
    assert got_log.count() == manifest.count()
    failing = loads.validate_files(lines).select("file_name").distinct()
    passed = manifest.join(failing, "file_name", "left_anti")
    recs = lines.join(passed.select("file_name"), "file_name", "left_semi")
    expected = feed.parsed_records(recs).count()
    assert streams.loaded_rows(spark, raw_root).count() == expected
    assert got_log.agg(F.sum("records_loaded")).collect()[0][0] == expected


@pytest.mark.parametrize("name", ["threshold_breaches_stream", "failed_run_alerts_stream",
                                  "stream_freshness_monitor", "ingest_new_files_stream"])
def test_stream_jobs_run(spark, odd_dir, name):
    assert getattr(jobs, name)(spark, odd_dir).count() >= 1


def test_landing_folder_ingest_survives_restart(spark, workdir):
    # Made-up CSV drops for the test, one with an upper-case header that must fail the gate.
    import gzip
    header = ",".join(feed.RAW_NAMES)
    good = "1,2011-01-01,1,0,1,0,0,6,0,1,0.24,0.2879,0.81,0,3,13,16"
    landing = workdir + "/landing"
    os.makedirs(landing)
    with open(landing + "/a.csv", "w") as f:
        f.write("\n".join([header, good, good.replace("1,2011", "2,2011")]) + "\n")
    raw_root, log, ck = workdir + "/raw", workdir + "/log", workdir + "/ck"
    streams.ingest_dropped_files_stream(spark, landing, raw_root, log, ck)
    with gzip.open(landing + "/b.csv.gz", "wt") as f:
        f.write("\n".join([header.upper(), good.replace("1,2011", "3,2011")]) + "\n")
    with open(landing + "/c.csv", "w") as f:
        f.write("\n".join([header, good.replace("1,2011", "4,2011")]) + "\n")
    streams.ingest_dropped_files_stream(spark, landing, raw_root, log, ck)
    streams.ingest_dropped_files_stream(spark, landing, raw_root, log, ck)
    got = {os.path.basename(r.file_name): (r.passed, r.records_loaded) for r in streams.load_log(spark, log).collect()}
    assert got == {"a.csv": (True, 2), "b.csv.gz": (False, 0), "c.csv": (True, 1)}
    assert sorted(r.instant for r in streams.loaded_rows(spark, raw_root).collect()) == [1, 2, 4]
