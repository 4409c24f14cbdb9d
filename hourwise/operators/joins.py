"""Joins with lookup tables whose size the planner should know."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourwise.session import temporary_path

# Shares into which the lines of one file are split for a join by file.
FILE_SHARES = 8


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, write it to the shared scratch folder, and return the written table.

    This cuts the lineage, so a lost executor forces no rescan of the source.  It also tells the
    planner the table's size in bytes: a join broadcasts it if it is below
    ``spark.sql.autoBroadcastJoinThreshold``, and shuffles otherwise.  The table is removed when the
    Python process ends.
    """
    spark = df.sparkSession
    path = temporary_path(spark, "tables")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def join_files(rows: DataFrame, files: DataFrame, how: str = "inner") -> DataFrame:
    """Join ``rows`` (with ``file_name`` and ``line_no``) with ``files``, one row per ``file_name``.

    The lines of a file are dealt to `FILE_SHARES` shares, so a file that holds much of the input
    doesn't meet in one task even where ``files`` is too large to broadcast.
    """
    shares = F.explode(F.array(*map(F.lit, range(FILE_SHARES))))
    dealt = materialize(files.withColumn("_share", shares))
    share = F.pmod(F.xxhash64("line_no"), F.lit(FILE_SHARES)).cast("int")
    return rows.withColumn("_share", share).join(dealt, ["file_name", "_share"], how).drop("_share")
