"""Pipeline monitoring: job-run outcomes, resource thresholds and data freshness.

"Latest row per key" reductions use ``max_by`` over a struct ordering.  It is an ordinary
aggregate, so Spark reduces each key partially on every map task and a key holding a
large share of the rows costs one partial row per task -- no per-key sort, no window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourwise.functions.temporal import as_timestamp_literal, format_utc, hours_since
from hourwise.operators.joins import materialize


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per key: the row whose ``order`` struct is greatest, all columns kept."""
    others = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in others]), F.struct(*order)).alias("row")
    )
    return picked.select(*keys, *[F.col("row")[c].alias(c) for c in others]).select(*df.columns)


def latest_run_states(runs: DataFrame) -> DataFrame:
    """The newest polled snapshot of every run."""
    return latest_per_key(runs, ["run_id"], [F.col("polled_at")])


def _in_window(ts: Column, as_of, hours: float) -> Column:
    end = as_timestamp_literal(as_of)
    start = F.timestamp_micros(F.unix_micros(end) - F.lit(int(hours * 3_600_000_000)))
    return (ts >= start) & (ts <= end)


def run_outcomes(runs: DataFrame, as_of, hours: float = 24.0) -> DataFrame:
    """Succeeded and failed runs started within ``hours`` before ``as_of``, each run once."""
    recent = latest_run_states(runs).where(_in_window(F.col("start_date"), as_of, hours))
    return recent.agg(
        F.count_if(F.col("state") == "success").alias("success_runs"),
        F.count_if(F.col("state") == "failed").alias("failed_runs"),
    )


def job_sla_report(runs: DataFrame, as_of, hours: float = 4.0) -> DataFrame:
    """Per job, how many runs succeeded within ``hours`` of their start, and how long runs take.

    A run that didn't counts as missed once ``hours`` have passed since its start, and as open before that.
    Skipped runs and those that never started are left out.
    """
    started = latest_run_states(runs).where(F.col("start_date").isNotNull() & ~F.col("state").eqNullSafe("skipped"))
    micros = lambda column: F.unix_micros(column)
    target, took = F.lit(int(hours * 3_600_000_000)), micros(F.col("end_date")) - micros(F.col("start_date"))
    met = F.coalesce((F.col("state") == "success") & (took <= target), F.lit(False))
    late = micros(as_timestamp_literal(as_of)) - micros(F.col("start_date")) > target
    counted = started.groupBy("dag_id").agg(
        F.count("*").alias("runs"), F.count_if(met).alias("met_runs"), F.count_if(~met & late).alias("missed_runs"),
        F.count_if(~met & ~late).alias("open_runs"), (F.avg(took) / 1e6).alias("avg_duration_seconds"),
        (F.max(took) / 1e6).alias("max_duration_seconds"))
    share = F.try_divide(F.col("met_runs"), F.col("met_runs") + F.col("missed_runs")) * 100
    return counted.select("dag_id", "runs", "met_runs", "missed_runs", "open_runs", share.alias("met_percentage"),
                          "avg_duration_seconds", "max_duration_seconds")


def failed_run_alerts(runs: DataFrame, as_of, hours: float = 24.0) -> DataFrame:
    """One alert per run whose latest state is 'failed' and that started in the window."""
    return (
        latest_run_states(runs)
        .where(_in_window(F.col("start_date"), as_of, hours) & (F.col("state") == "failed"))
        .select(
            "run_id", "dag_id", "start_date",
            F.format_string("DAG %s failed at %s", F.col("dag_id"), format_utc(F.col("start_date"))).alias("message"),
        )
    )


def threshold_breaches(samples: DataFrame, limits: DataFrame) -> DataFrame:
    """Readings strictly above their resource's limit; NULL usage never breaches.

    The limits are stored first, so Spark knows their size and broadcasts them if they are small.
    """
    lookup = materialize(limits.select("resource", "threshold"))
    return samples.join(lookup, "resource", "inner").where(F.col("usage") > F.col("threshold")).select(
        *samples.columns, "threshold"
    )


def resource_incidents(samples: DataFrame, limits: DataFrame) -> DataFrame:
    """Successive readings above the limit merged into one row per incident of a host's resource.

    Readings of one time count once, with their greatest usage.  An incident ends with the next reading that isn't
    above the limit, so the number of such quiet readings before it tells incidents apart.  That number is counted
    within each day and added to the sum of the days before, so no task sorts the whole history of a busy host.
    """
    series, lookup = ["host_name", "resource"], materialize(limits.select("resource", "threshold"))
    readings = materialize(
        samples.where(F.col("usage").isNotNull()).join(lookup, "resource")
        .groupBy(*series, "sample_ts", F.to_date("sample_ts").alias("day"))
        .agg(F.max("usage").alias("usage"), F.coalesce(F.max(F.col("usage") > F.col("threshold")), F.lit(False)).alias("breach")))
    quiet = F.when(F.col("breach"), 0).otherwise(1)
    days = Window.partitionBy(*series)
    before = materialize(readings.groupBy(*series, "day").agg(F.sum(quiet).alias("quiet")).select(
        *series, "day", (F.sum("quiet").over(days.orderBy("day")) - F.col("quiet")).alias("earlier"), F.sum("quiet").over(days).alias("all_quiet")))
    counted = readings.withColumn("today", F.sum(quiet).over(Window.partitionBy(*series, "day").orderBy("sample_ts"))).where("breach")
    return (
        counted.join(before, [*series, "day"])
        .groupBy(*series, (F.col("earlier") + F.col("today")).alias("quiet_before"), "all_quiet")
        .agg(F.min("sample_ts").alias("started_at"), F.max("sample_ts").alias("ended_at"), F.count("*").alias("readings"),
             F.max("usage").alias("peak_usage"))
        .select(*series, "started_at", "ended_at", "readings", "peak_usage", (F.col("quiet_before") == F.col("all_quiet")).alias("is_open"))
    )


def latest_resource_readings(samples: DataFrame) -> DataFrame:
    """Current reading per host and resource: newest non-NULL usage (greatest on ties)."""
    picked = (
        samples.where(F.col("usage").isNotNull())
        .groupBy("host_name", "resource")
        .agg(F.max_by(F.struct("sample_ts", "usage"), F.struct("sample_ts", "usage")).alias("r"))
    )
    return picked.select("host_name", "resource", F.col("r.sample_ts").alias("sample_ts"), F.col("r.usage").alias("usage"))


def freshness(fact: DataFrame, as_of, max_hours: float = 24.0, date_column: str = "date") -> DataFrame:
    """Newest date, hours from its midnight UTC to ``as_of`` and whether that is too old."""
    latest = fact.agg(F.max(date_column).alias("latest_date"))
    age = hours_since(F.col("latest_date"), as_timestamp_literal(as_of))
    return latest.select(
        "latest_date", age.alias("hours_since_update"),
        F.coalesce(age > F.lit(max_hours), F.lit(True)).alias("alert"),
    )


def volume_and_span(fact: DataFrame, date_column: str = "date") -> DataFrame:
    """Row count, first and last date, and the seconds between them."""
    return fact.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.min(date_column).alias("earliest_date"),
        F.max(date_column).alias("latest_date"),
    ).select(
        "total_records", "earliest_date", "latest_date",
        (F.datediff("latest_date", "earliest_date").cast("long") * 86400).alias("data_span_seconds"),
    )


REPORTED_RESOURCES = ["cpu_usage", "memory_usage", "disk_usage"]


def monitoring_report(fact: DataFrame, runs: DataFrame, samples: DataFrame, as_of) -> DataFrame:
    """Per host: current CPU, memory and disk use, with the shared record count, run
    counts and data age (one-row results attached by cross joins)."""
    hosts = samples.select("host_name").distinct()
    current = (
        latest_resource_readings(samples.where(F.col("resource").isin(REPORTED_RESOURCES)))
        .groupBy("host_name")
        .pivot("resource", REPORTED_RESOURCES)
        .agg(F.first("usage"))
    )
    shared = (
        volume_and_span(fact).select("total_records")
        .crossJoin(run_outcomes(runs, as_of))
        .crossJoin(freshness(fact, as_of).select("hours_since_update"))
    )
    return (
        hosts.join(current, "host_name", "left")
        .crossJoin(F.broadcast(shared))
        .select("host_name", *REPORTED_RESOURCES, "total_records", "success_runs", "failed_runs", "hours_since_update")
    )
