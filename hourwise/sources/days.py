"""Tables kept by day, of which a refresh replaces only the days that changed.

The folder of such a table holds complete versions, and in the subfolder `UPDATES` versions of single days; each
version has one subfolder per day.  A day is read from the newest place that has it: an update made after the newest
complete version, or that version.  Files are written once and never changed, so a reader keeps
what it has resolved, an update that didn't finish is never read, and days without changes keep their files.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourwise.sources.tables import committed_folders, folder_names, overwrite_table

ROWS_PER_FILE = 2_000_000
UPDATES = "updates"
DAY = "date"
NO_DAY = "__HIVE_DEFAULT_PARTITION__"


def write_all_days(df: DataFrame, path: str) -> str:
    """Write ``df`` as a complete version, by day."""
    return overwrite_table(_by_day(df), path, [DAY])


def replace_days(df: DataFrame, path: str) -> str:
    """Write ``df`` as the new rows of all days that it has; the other days stay as they are."""
    return overwrite_table(_by_day(df), f"{path.rstrip('/')}/{UPDATES}", [DAY])


def _by_day(df: DataFrame) -> DataFrame:
    """Rows of a day together, except that a day of more than `ROWS_PER_FILE` rows is dealt to several tasks."""
    files = F.ceil(F.count("*") / ROWS_PER_FILE)
    sizes = F.broadcast(df.groupBy(F.col(DAY).alias("_day")).agg(files.alias("_files")))  # one row per day
    share = F.pmod(F.xxhash64(*df.columns), "_files")
    # A stated number of tasks isn't lowered for small rows: opening the files of many days takes longer than filling them.
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.join(sizes, F.equal_null(DAY, "_day")).repartition(tasks, DAY, share).select(df.columns)


def read_days(spark: SparkSession, path: str, schema: T.StructType, wanted: Callable[[dt.date | None], bool] = lambda day: True) -> DataFrame:
    """The current rows of the days that are ``wanted``, without listing the files of any other day."""
    complete = max(committed_folders(spark, path), default="")
    updates = f"{path.rstrip('/')}/{UPDATES}"
    versions = [(path.rstrip("/"), complete)] * bool(complete)
    versions += [(updates, name) for name in sorted(committed_folders(spark, updates)) if name > complete]
    newest = {day: (base, name) for base, name in versions for day in folder_names(spark, f"{base}/{name}", DAY + "=")}
    parts = []
    for base in dict.fromkeys(base for base, _ in versions):
        folders = [f"{base}/{name}/{day}" for day, (at, name) in sorted(newest.items()) if at == base and wanted(_day(day))]
        if folders:
            found = spark.read.schema(schema).option("basePath", base).parquet(*folders).select(schema.fieldNames())
            parts.append(found)
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], schema)


def _day(folder: str) -> dt.date | None:
    value = unquote(folder.partition("=")[2])
    return None if value == NO_DAY else dt.date.fromisoformat(value)
