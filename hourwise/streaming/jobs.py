"""Structured Streaming jobs: file ingest, run-failure alerts, threshold breaches and a
freshness monitor.

Every query keeps its progress in a checkpoint folder on shared storage and writes
through a replay-safe sink, so a stop and restart (or a lost executor) neither loses nor
repeats output:

* appends use Spark's file sink, whose commit log makes each batch visible exactly once;
* ``foreachBatch`` sinks write each micro-batch once into a folder named by its batch id;
  a batch replayed after a failure finds its committed folder and writes nothing again.

Queries run with ``trigger(availableNow=True)``: each start processes whatever arrived
since the last one and stops, which suits scheduled runs; pass another trigger to run
continuously.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourwise.functions.temporal import as_timestamp_literal, hours_since
from hourwise.operators.joins import join_files, materialize
from hourwise.plans import loads, models
from hourwise.schema import RAW_TABLE_SCHEMA
from hourwise.sources import feed
from hourwise.sources.tables import committed_versions, write_once

BATCH_PARTITION = "batch_id"


def stream_table(spark: SparkSession, path: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    """Read a Parquet table as a stream of its files (a folder, or a single file)."""
    fs_path = path
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        # A single file is streamed through a glob that matches exactly that file.
        fs_path = path[:-1] + "[" + path[-1] + "]"
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(fs_path)


def _run(writer, checkpoint: str, trigger: dict | None):
    query = writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()
    query.awaitTermination()
    return query


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{BATCH_PARTITION}={batch_id:012d}"


def read_batches(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """All committed batch folders of a ``foreachBatch`` sink, with their ``batch_id``
    (empty if none yet)."""
    with_batch = T.StructType([*schema.fields, T.StructField(BATCH_PARTITION, T.LongType())])
    folders = committed_versions(spark, f"{root.rstrip('/')}/{BATCH_PARTITION}=*")
    if not folders:
        return spark.createDataFrame([], with_batch)
    return spark.read.schema(with_batch).option("basePath", root).parquet(*folders).select(*with_batch.fieldNames())


# --------------------------------------------------------------------- threshold alerts


BREACH_SCHEMA = "sample_ts timestamp, host_name string, resource string, usage double, received_at timestamp, threshold double"


def threshold_breaches_stream(samples: DataFrame, limits: DataFrame, sink: str, checkpoint: str,
                              trigger: dict | None = None) -> str:
    """Append every reading above its limit to ``sink`` as it arrives, late rows included.

    A stream-static join against the broadcast limits keeps no state, so arrival order
    and lateness do not matter; the file sink's commit log gives exactly-once output.
    """
    lookup = materialize(limits.select("resource", "threshold"))
    breaches = samples.join(lookup, "resource", "inner").where(F.col("usage") > F.col("threshold")).select(
        "sample_ts", "host_name", "resource", "usage", "received_at", "threshold"
    )
    _run(breaches.writeStream.format("parquet").option("path", sink).outputMode("append"), checkpoint, trigger)
    return sink


# -------------------------------------------------------------------- run-failure alerts


FAILED_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()), T.StructField("dag_id", T.StringType()),
    T.StructField("first_failed_at", T.TimestampType()),
])


def failed_run_alerts_stream(runs: DataFrame, sink: str, alerts: str, checkpoint: str,
                             trigger: dict | None = None) -> str:
    """Alert once per run as soon as a snapshot shows it failed.

    Each micro-batch reduces its failed snapshots to one row per run (earliest poll),
    stores that under its batch folder in ``sink`` and writes alerts, under the same
    batch id in ``alerts``, for runs no earlier batch had seen.  Repeated and later
    snapshots add nothing; the final answer is the earliest failure per run over all
    batches (:func:`failed_runs`).
    """
    failed = runs.where(F.col("state") == "failed").select("run_id", "dag_id", "polled_at")

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        firsts = batch.groupBy("run_id").agg(
            F.min_by("dag_id", "polled_at").alias("dag_id"), F.min("polled_at").alias("first_failed_at")
        )
        earlier = read_batches(spark, sink, FAILED_SCHEMA).where(F.col(BATCH_PARTITION) < batch_id).select("run_id")
        new = spark.read.parquet(write_once(firsts, batch_folder(sink, batch_id))).join(earlier, "run_id", "left_anti")
        write_once(new.select(
            "run_id", "dag_id", "first_failed_at",
            F.format_string("DAG %s run %s failed", F.col("dag_id"), F.col("run_id")).alias("message"),
        ), batch_folder(alerts, batch_id))

    _run(failed.writeStream.foreachBatch(handle), checkpoint, trigger)
    return sink


def failed_runs(spark: SparkSession, sink: str) -> DataFrame:
    """Earliest failure per run over every batch of a failure-alert sink."""
    return read_batches(spark, sink, FAILED_SCHEMA).groupBy("run_id").agg(
        F.min_by("dag_id", "first_failed_at").alias("dag_id"), F.min("first_failed_at").alias("first_failed_at")
    )


# ----------------------------------------------------------------------- freshness


SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("total_records", T.LongType()), T.StructField("earliest_date", T.DateType()),
    T.StructField("latest_date", T.DateType()),
])


def stream_freshness_monitor(raw: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None) -> str:
    """Keep the fact's row count and date range current as raw rows arrive.

    A global streaming aggregation holds one state row (count, min and max date) in the
    checkpoint, so restarts count no row twice.  Each batch writes the whole snapshot.
    """
    fact = models.fact_hourly_rentals(models.stage_rentals(raw))
    agg = fact.agg(
        F.count(F.lit(1)).alias("total_records"), F.min("date").alias("earliest_date"), F.max("date").alias("latest_date")
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_once(batch, batch_folder(sink, batch_id))

    _run(agg.writeStream.outputMode("complete").foreachBatch(handle), checkpoint, trigger)
    return sink


def freshness_snapshot(spark: SparkSession, sink: str, as_of, max_hours: float = 24.0) -> DataFrame:
    """The newest snapshot with its span, age and alert flag."""
    latest = read_batches(spark, sink, SNAPSHOT_SCHEMA).orderBy(F.col(BATCH_PARTITION).desc()).limit(1)
    base = spark.range(1).join(latest, F.lit(True), "left")
    age = hours_since(F.col("latest_date"), as_timestamp_literal(as_of))
    return base.select(
        F.coalesce("total_records", F.lit(0).cast("long")).alias("total_records"),
        "earliest_date", "latest_date",
        (F.datediff("latest_date", "earliest_date").cast("long") * 86400).alias("data_span_seconds"),
        age.alias("hours_since_update"),
        F.coalesce(age > F.lit(max_hours), F.lit(True)).alias("alert"),
    )


# -------------------------------------------------------------------------- file ingest


LOG_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("arrived_at", T.TimestampType()),
    T.StructField("passed", T.BooleanType()), T.StructField("records_loaded", T.LongType()),
])


def ingest_new_files_stream(manifest: DataFrame, lines: DataFrame, raw_root: str, log: str, checkpoint: str,
                            trigger: dict | None = None) -> str:
    """Validate and load each newly arrived file once, and keep a per-file load log.

    ``manifest`` is a stream of arrival records ``(file_name, arrived_at, ...)``; ``lines``
    the feed lines of those files.  Per micro-batch (files in arrival order): the gate
    (``plans.loads.validate_files``) runs over the batch's files, records of files with
    no failing check are appended with ``loaded_at = arrived_at`` under the batch's folder
    of ``raw_root``, and one log row per file is written under the same batch id.  A
    replayed batch finds its committed folders and writes nothing, so no file loads twice.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        arrivals = materialize(batch.select("file_name", "arrived_at").distinct())
        mine = join_files(lines, arrivals.select("file_name"), "left_semi")
        failing = loads.validate_files(mine).select("file_name").distinct()
        passed = arrivals.join(failing, "file_name", "left_anti").select("file_name", "arrived_at")
        records = join_files(feed.parsed_records(mine), passed)
        rows = records.select(*loads.RAW_NAMES, F.col("arrived_at").cast("timestamp").alias("loaded_at"), "file_name")
        write_once(rows.drop("file_name"), batch_folder(raw_root, batch_id))
        counts = rows.groupBy("file_name").agg(F.count(F.lit(1)).alias("n"))
        log_rows = (
            arrivals.join(passed.select("file_name", F.lit(True).alias("ok")), "file_name", "left")
            .join(counts, "file_name", "left")
            .select(
                "file_name", F.col("arrived_at").cast("timestamp").alias("arrived_at"),
                F.coalesce("ok", F.lit(False)).alias("passed"),
                F.when(F.col("ok"), F.coalesce("n", F.lit(0))).otherwise(0).cast("long").alias("records_loaded"),
            )
            .orderBy("arrived_at", "file_name")
        )
        write_once(log_rows, batch_folder(log, batch_id))

    _run(manifest.writeStream.foreachBatch(handle), checkpoint, trigger)
    return log


def load_log(spark: SparkSession, log: str) -> DataFrame:
    """The per-file load log over all batches."""
    return read_batches(spark, log, LOG_SCHEMA).drop(BATCH_PARTITION)


def loaded_rows(spark: SparkSession, raw_root: str) -> DataFrame:
    """Every row the ingest stream appended."""
    return read_batches(spark, raw_root, RAW_TABLE_SCHEMA).drop(BATCH_PARTITION)


BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def ingest_dropped_files_stream(spark: SparkSession, landing: str, raw_root: str, log: str, checkpoint: str,
                                max_files: int = 100, trigger: dict | None = None) -> str:
    """Validate and load CSV files (plain or gzip) as they land in ``landing``.

    The stream carries only the names of newly arrived files (at most ``max_files`` per
    micro-batch); each batch reads those files with the batch reader, gates them
    (``plans.loads.validate_files``), appends the records of passing files under its batch
    folder of ``raw_root`` with ``loaded_at`` = the batch's processing time, and logs one
    row per file.  Replayed batches find their committed folders and write nothing.
    """
    # The binary-file source lists new files; without the content column it reads no bytes.
    arrivals = (
        spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
        .option("maxFilesPerTrigger", max_files).load(landing)
        # The batch reader names files by the same column, in which a space is "%20".
        .select("path", F.col("_metadata.file_path").alias("file_name"), F.col("modificationTime").alias("arrived_at"))
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        # One row per file of this micro-batch: bounded by ``max_files``.
        files = batch.groupBy("file_name").agg(F.min("path").alias("path"), F.min("arrived_at").alias("arrived_at")).collect()
        if not files:
            return
        lines = feed.read_dropped_files(batch.sparkSession, [r.path for r in files])
        failing = {r.file_name for r in loads.validate_files(lines).select("file_name").distinct().collect()}
        passed = [r.file_name for r in files if r.file_name not in failing]
        stamp = F.current_timestamp()
        rows = feed.parsed_records(lines).where(F.col("file_name").isin(passed))
        write_once(rows.select(*loads.RAW_NAMES, stamp.alias("loaded_at")), batch_folder(raw_root, batch_id))
        counts = {r.file_name: r.n for r in rows.groupBy("file_name").agg(F.count(F.lit(1)).alias("n")).collect()}
        log_rows = [(r.file_name, r.arrived_at, r.file_name in passed, int(counts.get(r.file_name, 0)))
                    for r in sorted(files, key=lambda r: (r.arrived_at, r.file_name))]
        write_once(batch.sparkSession.createDataFrame(log_rows, LOG_SCHEMA), batch_folder(log, batch_id))

    _run(arrivals.writeStream.foreachBatch(handle), checkpoint, trigger)
    return log
