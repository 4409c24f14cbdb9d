"""Monitoring jobs over the run log, host samples and the fact table (as of ``as_of``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hourwise.jobs import common
from hourwise.operators import monitoring
from hourwise.operators.joins import materialize
from hourwise.schema import JOB_RUNS_SCHEMA, RESOURCE_LIMITS_SCHEMA, RESOURCE_SAMPLES_SCHEMA
from hourwise.session import scratch_path
from hourwise.sources.sinks import export_json
from hourwise.sources.tables import conform, read_table


def job_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conform(read_table(spark, tables_dir, "job_runs"), JOB_RUNS_SCHEMA)


def resource_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conform(read_table(spark, tables_dir, "resource_samples"), RESOURCE_SAMPLES_SCHEMA)


def resource_limits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conform(read_table(spark, tables_dir, "resource_limits"), RESOURCE_LIMITS_SCHEMA)


def latest_run_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.latest_run_states(job_runs(spark, tables_dir))


def run_outcomes(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return monitoring.run_outcomes(job_runs(spark, tables_dir), as_of or common.DEFAULT_AS_OF)


def job_sla_report(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return monitoring.job_sla_report(job_runs(spark, tables_dir), as_of or common.DEFAULT_AS_OF)


def failed_run_alerts(spark: SparkSession, tables_dir: str, as_of=None, alert_log: str | None = None) -> DataFrame:
    failed = monitoring.failed_run_alerts(job_runs(spark, tables_dir), as_of or common.DEFAULT_AS_OF)
    return common.delivered(failed, "failed_run_alerts", alert_log)


def threshold_breaches(spark: SparkSession, tables_dir: str, alert_log: str | None = None) -> DataFrame:
    breaches = monitoring.threshold_breaches(resource_samples(spark, tables_dir), resource_limits(spark, tables_dir))
    return common.delivered(breaches, "threshold_breaches", alert_log)


def resource_incidents(spark: SparkSession, tables_dir: str, alert_log: str | None = None) -> DataFrame:
    """Overloads of hosts, each from its first reading above the limit to its last; one alert for each."""
    found = monitoring.resource_incidents(resource_samples(spark, tables_dir), resource_limits(spark, tables_dir))
    return common.delivered(found, "resource_incidents", alert_log)


def latest_resource_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.latest_resource_readings(resource_samples(spark, tables_dir))


def freshness_alert(spark: SparkSession, tables_dir: str, as_of=None, alert_log: str | None = None) -> DataFrame:
    found = monitoring.freshness(common.fact(spark, tables_dir), as_of or common.DEFAULT_AS_OF)
    return common.delivered(found, "freshness_alert", alert_log, when="alert")


def volume_and_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.volume_and_span(common.fact(spark, tables_dir))


def monitoring_report(spark: SparkSession, tables_dir: str, as_of=None, out_dir: str | None = None) -> DataFrame:
    """The per-host report, appended to ``out_dir`` as JSON, one partition per check time."""
    when = as_of or common.DEFAULT_AS_OF
    report = materialize(monitoring.monitoring_report(
        common.fact(spark, tables_dir), job_runs(spark, tables_dir), resource_samples(spark, tables_dir), when,
    ))
    export_json(report, out_dir or scratch_path(spark, "monitoring_report"), run_ts=when)
    return report


# What the monitors return, in DuckDB SQL, for the default check time.
_AS_OF = f"timestamptz '{common.DEFAULT_AS_OF}+00'"
_LATEST_RUNS = "(select * from job_runs qualify row_number() over (partition by run_id order by polled_at desc) = 1)"
_WINDOW = f"start_date >= {_AS_OF} - interval 24 hours and start_date <= {_AS_OF}"

LATEST_RUN_STATES_SQL = f"select * from {_LATEST_RUNS}"

JOB_SLA_REPORT_SQL = """
with latest as (select * from (select distinct * from job_runs) qualify row_number() over (partition by run_id order by polled_at desc) = 1),
judged as (
  select *, epoch(end_date) - epoch(start_date) as took, coalesce(state = 'success' and end_date - start_date <= interval 4 hour, false) as met,
         timestamp '2013-01-01' - start_date > interval 4 hour as late
  from latest where start_date is not null and coalesce(state, '') <> 'skipped')
select dag_id, count(*) as runs, count(*) filter (where met) as met_runs, count(*) filter (where not met and late) as missed_runs,
       count(*) filter (where not met and not late) as open_runs,
       count(*) filter (where met) * 100.0::double / nullif(count(*) filter (where met or late), 0) as met_percentage,
       avg(took) as avg_duration_seconds, max(took) as max_duration_seconds
from judged group by dag_id
"""

RUN_OUTCOMES_SQL = f"""
select count(*) filter (where state = 'success') as success_runs, count(*) filter (where state = 'failed') as failed_runs
from {_LATEST_RUNS} where {_WINDOW}
"""

FAILED_RUN_ALERTS_SQL = f"""
select run_id, dag_id, start_date,
       'DAG ' || dag_id || ' failed at ' || strftime(start_date at time zone 'UTC', '%Y-%m-%d %H:%M:%S') as message
from {_LATEST_RUNS} where {_WINDOW} and state = 'failed'
"""

THRESHOLD_BREACHES_SQL = """
select s.*, l.threshold from resource_samples s join resource_limits l using (resource) where s.usage > l.threshold
"""

RESOURCE_INCIDENTS_SQL = """
with readings as (
  select host_name, resource, sample_ts, max(usage) as usage, coalesce(max(usage) > any_value(threshold), false) as breach
  from resource_samples join resource_limits using (resource) where usage is not null group by all),
numbered as (
  select *, count(*) filter (where not breach) over (partition by host_name, resource order by sample_ts) as quiet_before,
         max(sample_ts) over (partition by host_name, resource) as newest
  from readings)
select host_name, resource, min(sample_ts) as started_at, max(sample_ts) as ended_at, count(*) as readings,
       max(usage) as peak_usage, max(sample_ts) = any_value(newest) as is_open
from numbered where breach group by host_name, resource, quiet_before
"""

LATEST_RESOURCE_READINGS_SQL = """
select host_name, resource, arg_max(sample_ts, (sample_ts, usage)) as sample_ts, arg_max(usage, (sample_ts, usage)) as usage
from resource_samples where usage is not null group by host_name, resource
"""

_FACT_DATES = "(select dteday as date from rental_hours)"

FRESHNESS_ALERT_SQL = f"""
select max(date) as latest_date, (epoch_us({_AS_OF}) - epoch_us(max(date)::timestamp)) / 3.6e9 as hours_since_update,
       coalesce((epoch_us({_AS_OF}) - epoch_us(max(date)::timestamp)) / 3.6e9 > 24, true) as alert
from {_FACT_DATES}
"""

VOLUME_AND_SPAN_SQL = f"""
select count(*) as total_records, min(date) as earliest_date, max(date) as latest_date,
       cast(datediff('day', min(date), max(date)) as bigint) * 86400 as data_span_seconds
from {_FACT_DATES}
"""

MONITORING_REPORT_SQL = f"""
with cur as ({LATEST_RESOURCE_READINGS_SQL}),
shared as (select (select total_records from ({VOLUME_AND_SPAN_SQL})) as total_records,
                  (select success_runs from ({RUN_OUTCOMES_SQL})) as success_runs,
                  (select failed_runs from ({RUN_OUTCOMES_SQL})) as failed_runs,
                  (select hours_since_update from ({FRESHNESS_ALERT_SQL})) as hours_since_update)
select h.host_name,
       max(usage) filter (where resource = 'cpu_usage') as cpu_usage,
       max(usage) filter (where resource = 'memory_usage') as memory_usage,
       max(usage) filter (where resource = 'disk_usage') as disk_usage,
       any_value(total_records) as total_records, any_value(success_runs) as success_runs,
       any_value(failed_runs) as failed_runs, any_value(hours_since_update) as hours_since_update
from (select distinct host_name from resource_samples) h left join cur using (host_name), shared
group by h.host_name
"""
