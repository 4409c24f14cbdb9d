"""The history of raw records: every version of each, with the time it was valid.

The history is a stored table.  A run adds the versions found in the raw table to those already stored, so versions
stay known after the raw table is rebuilt, and a repeated run adds none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourwise.operators.monitoring import latest_per_key
from hourwise.operators.sketches import reduce_frequent
from hourwise.plans.loads import delivery_order
from hourwise.schema import RAW_COLUMNS
from hourwise.sources.tables import latest_version, overwrite_table, read_path

VALUES = [c for c in RAW_COLUMNS if c != "instant"]


def standing_rows(raw: DataFrame) -> DataFrame:
    """Per record and load time, the row that `loads.dedupe_raw` would choose.

    The rows are shuffled once, by record, which also serves what compares a record's rows afterwards.  Records that
    hold much of the table are reduced before that, so that their copies don't all travel to one task.
    """
    standing = lambda rows: latest_per_key(rows, ["instant", "loaded_at"], delivery_order(raw.columns))
    return standing(reduce_frequent(raw, "instant", standing).repartition("instant"))


def record_history(raw: DataFrame) -> DataFrame:
    """One row per version of each record in ``raw``.

    Of the rows of a record with one load time, the one that `loads.dedupe_raw` would choose counts.  It starts a
    version unless it repeats the values of the one before.
    """
    rows = standing_rows(raw.where(F.col("instant").isNotNull()))
    by_time = Window.partitionBy("instant").orderBy(F.col("loaded_at").asc_nulls_first())
    values = F.struct(*VALUES)
    versions = rows.withColumn("changed", ~values.eqNullSafe(F.lag(values).over(by_time))).where("changed")
    following = F.lead(F.struct("loaded_at")).over(by_time)
    return versions.select(
        "instant", F.row_number().over(by_time).alias("version"), *VALUES, F.col("loaded_at").alias("valid_from"),
        following["loaded_at"].alias("valid_to"), following.isNull().alias("is_current"))


def update_history(raw: DataFrame, path: str) -> DataFrame:
    """Bring the history at ``path`` up to date with ``raw``, starting it if there is none; return it."""
    spark = raw.sparkSession
    if latest_version(spark, path):
        raw = raw.unionByName(read_path(spark, path).withColumnRenamed("valid_from", "loaded_at").select(raw.columns))
    history = record_history(raw)
    return spark.read.schema(history.schema).parquet(overwrite_table(history, path))


_VALUES = ", ".join(VALUES)
RECORD_HISTORY_SQL = f"""
with standing as (
  select * from rental_hours
  qualify row_number() over (partition by instant, loaded_at order by cnt desc nulls last, registered desc nulls last, casual desc nulls last,
    {", ".join(f"{c} desc nulls last" for c in VALUES if c not in ("cnt", "registered", "casual"))}) = 1),
compared as (
  select *, row({_VALUES}) is distinct from lag(row({_VALUES})) over (partition by instant order by loaded_at nulls first) as changed
  from standing)
select instant, row_number() over w as version, {_VALUES}, loaded_at as valid_from, lead(loaded_at) over w as valid_to,
       lead(instant) over w is null as is_current
from compared where changed window w as (partition by instant order by loaded_at nulls first)
"""
