"""Scheduled runs as named jobs: the daily ELT and the dashboard export.

Both write below a fresh folder of the shared checkpoint folder unless ``work_dir`` is
given; the given tables are only read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hourwise.jobs import common
from hourwise.jobs.loads import feed_files, feed_lines
from hourwise.plans import daily_elt, fact_refresh
from hourwise.session import scratch_path


def daily_rental_elt(spark: SparkSession, tables_dir: str, as_of=None, work_dir: str | None = None) -> DataFrame:
    """Run the daily ELT over the feed tables; returns the step report."""
    warehouse = daily_elt.Warehouse(work_dir or scratch_path(spark, "warehouse"))
    return daily_elt.daily_elt(
        common.raw_table(spark, tables_dir), feed_lines(spark, tables_dir), feed_files(spark, tables_dir),
        warehouse, as_of or common.DEFAULT_AS_OF, raise_on_failure=False,
    )


def export_dashboard_extracts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the four dashboard extracts; returns ``(extract, path, rows)``."""
    out = out_dir or scratch_path(spark, "dashboard")
    return daily_elt.export_dashboard_extracts(common.staging(spark, tables_dir), out)


def refresh_fact_incrementally(spark: SparkSession, tables_dir: str, since="2012-12-01 00:00:00", path: str | None = None) -> DataFrame:
    """Add the raw rows loaded from ``since`` on to the fact kept by day at ``path``; return the changed days."""
    return fact_refresh.refresh_fact(common.raw_table(spark, tables_dir), path or scratch_path(spark, "fct_hourly_rentals"), since)
