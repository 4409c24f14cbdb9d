"""The hourly fact as a table kept by day, refreshed from newly loaded raw rows.

The stored rows carry the time they were loaded.  A refresh takes the raw rows loaded from a given time on.
On the days they observe, they take the place of what was stored with such a load time, so a refresh that is
repeated, or tried again after a failure, leaves the table as it is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourwise.functions.temporal import as_timestamp_literal
from hourwise.operators.joins import materialize
from hourwise.plans.models import FACT_COLUMNS, MODELS_SQL, fact_with_load_time
from hourwise.sources.days import read_days, replace_days, write_all_days
from hourwise.sources.tables import latest_version

COUNTS = ("rows_before", "rows_added", "rentals_before", "rentals_after")


def _schema(raw: DataFrame) -> T.StructType:
    return fact_with_load_time(raw).schema


def ensure_fact(raw: DataFrame, path: str) -> None:
    """Build the fact at ``path`` from all of ``raw``, unless there is one."""
    if latest_version(raw.sparkSession, path) is None:
        write_all_days(fact_with_load_time(raw), path)


def read_fact(raw: DataFrame, path: str, first_day: dt.date | None = None, last_day: dt.date | None = None) -> DataFrame:
    """The stored fact, or its rows from ``first_day`` to ``last_day``; only the folders of these days are read."""
    if first_day is None and last_day is None:
        return read_days(raw.sparkSession, path, _schema(raw)).select(*FACT_COLUMNS)
    within = lambda day: day is not None and (first_day or day) <= day <= (last_day or day)
    return read_days(raw.sparkSession, path, _schema(raw), within).select(*FACT_COLUMNS)


def refresh_fact(raw: DataFrame, path: str, since) -> DataFrame:
    """Add the rows of ``raw`` loaded at or after ``since`` to the fact at ``path``, building it first if there is none.

    Returns one row per changed day: ``date``, `COUNTS`.  Days are few, so their dates go through the driver to
    select the folders to read.
    """
    spark, is_new = raw.sparkSession, F.coalesce(F.col("loaded_at") >= as_timestamp_literal(since), F.lit(False))
    ensure_fact(raw.where(~is_new), path)
    new = materialize(fact_with_load_time(raw.where(is_new)))
    days = {row.date for row in new.select("date").distinct().collect()}
    stored = read_days(spark, path, _schema(raw), days.__contains__)
    merged = materialize(stored.where(~is_new).unionByName(new))
    report = materialize(_changes(stored, merged))
    if days:
        replace_days(merged, path)
    return report


def _changes(before: DataFrame, after: DataFrame) -> DataFrame:
    rentals = F.coalesce("total_rentals", F.lit(0))
    old = before.select("date", F.lit(1).alias("old"), F.lit(0).alias("new"), rentals.alias("had"), F.lit(0).alias("has"))
    now = after.select("date", F.lit(0).alias("old"), F.lit(1).alias("new"), F.lit(0).alias("had"), rentals.alias("has"))
    sums = F.sum("old"), F.sum("new") - F.sum("old"), F.sum("had"), F.sum("has")
    return old.union(now).groupBy("date").agg(*(total.cast("long").alias(name) for total, name in zip(sums, COUNTS)))


# ``since`` is the day from which on the rows of a refresh were loaded.
FACT_REFRESH_SQL = MODELS_SQL + """
select date, count(*) filter (where not is_new) as rows_before, count(*) filter (where is_new) as rows_added,
       cast(coalesce(sum(total_rentals) filter (where not is_new), 0) as bigint) as rentals_before,
       cast(coalesce(sum(total_rentals), 0) as bigint) as rentals_after
from (select *, coalesce(loaded_at >= timestamptz '{since} 00:00:00+00', false) as is_new from stg)
group by date having count(*) filter (where is_new) > 0
"""
