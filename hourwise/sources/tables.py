"""Reading and writing Parquet tables.

A table is a folder.  It is either plain Parquet, or a *versioned* table: subfolders
``v=<time>-<id>`` each holding a complete copy written by one overwrite.  Spark writes
``_SUCCESS`` into a version only when its job commits, so a reader that picks the newest
committed version never sees a partly written table, and an overwrite never has to
delete the data it replaces.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourwise.functions.temporal import as_timestamp_literal
from hourwise.session import table_path

VERSION_PREFIX = "v="
SUCCESS_MARKER = "_SUCCESS"
# Version folders that this process has written, the only ones that it may remove.
_written_here: set[str] = set()


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` (``<folder>/<name>.parquet``)."""
    return read_path(spark, table_path(folder, name))


def read_path(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table; a versioned table reads its newest committed version."""
    version = latest_version(spark, path)
    return spark.read.parquet(version or path)


def stamp_loaded_at(df: DataFrame, as_of=None, column: str = "loaded_at") -> DataFrame:
    """Add the load time: ``as_of`` (UTC) when given, else the query's current time."""
    stamp = F.current_timestamp() if as_of is None else as_timestamp_literal(as_of)
    return df.withColumn(column, stamp.cast("timestamp"))


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns in order, cast to its types."""
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath))


def folder_names(spark: SparkSession, path: str, prefix: str = VERSION_PREFIX) -> list[str]:
    """Names of the folders in ``path`` that begin with ``prefix``."""
    fs, hpath, _ = _fs(spark, path)
    if not fs.exists(hpath) or not fs.getFileStatus(hpath).isDirectory():
        return []
    found = [(status.isDirectory(), status.getPath().getName()) for status in fs.listStatus(hpath)]
    return [name for is_folder, name in found if is_folder and name.startswith(prefix)]


def committed_folders(spark: SparkSession, path: str) -> list[str]:
    """The version folders in ``path`` whose write has finished."""
    return [name for name in folder_names(spark, path) if path_exists(spark, f"{path.rstrip('/')}/{name}/{SUCCESS_MARKER}")]


def latest_version(spark: SparkSession, path: str) -> str | None:
    """Newest committed version folder of a versioned table, or None for plain tables."""
    committed = committed_folders(spark, path)
    return f"{path.rstrip('/')}/{max(committed)}" if committed else None


def committed_versions(spark: SparkSession, pattern: str) -> list[str]:
    """The newest committed version of every table whose folder matches ``pattern``."""
    fs, hpath, _ = _fs(spark, pattern)
    found = fs.globStatus(hpath) or []
    versions = [latest_version(spark, status.getPath().toString()) for status in found]
    return sorted(v for v in versions if v)


def _new_version_name() -> str:
    return f"{VERSION_PREFIX}{time.time_ns() // 1000:020d}-{uuid.uuid4().hex[:8]}"


def overwrite_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Replace the table's contents by writing a new committed version; returns its path.

    Earlier versions stay on storage until `retire_versions` removes them, so a reader that
    already resolved an older version keeps reading consistent data.
    """
    target = f"{path.rstrip('/')}/{_new_version_name()}"
    _written_here.add(target)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return target


def retire_versions(spark: SparkSession, path: str) -> DataFrame:
    """Remove superseded versions of a table; one row per version that was there, oldest first.

    Returns ``version`` (from 1 on, by age), ``folder``, ``row_count`` (null for one that never finished) and
    ``kept``.  The newest complete version stays, and so does anything newer, which may still be in the
    writing.  So the table is readable throughout.  Only versions that this process wrote are removed: a run
    that rebuilds a table cleans up after itself and never touches what others may be reading.
    """
    complete = set(committed_folders(spark, path))
    newest, base, found = max(complete, default=""), path.rstrip("/"), []
    for number, name in enumerate(sorted(folder_names(spark, path)), 1):
        folder = f"{base}/{name}"
        rows = spark.read.parquet(folder).count() if name in complete else None
        found.append((number, folder, rows, name >= newest or folder not in _written_here))
    for _, folder, _, kept in found:
        if not kept:
            fs, hpath, _ = _fs(spark, folder)
            fs.delete(hpath, True)
            _written_here.discard(folder)
    return spark.createDataFrame(found, "version int, folder string, row_count long, kept boolean")


def write_once(df: DataFrame, path: str) -> str:
    """Write ``df`` below ``path`` unless a committed write is already there; return its folder.

    Used for outputs keyed by a micro-batch id.  Every attempt writes a version of its own, and
    readers take committed ones only.  A batch replayed after a failure finds its committed output and
    leaves it as it is; what an attempt left unfinished is never read and never added to.
    """
    return latest_version(df.sparkSession, path) or overwrite_table(df, path)


def append_to_table(df: DataFrame, path: str) -> str:
    """Append rows to the table: to its newest version, or to the folder of a plain table.

    A table that doesn't exist yet starts with a first version.
    """
    spark = df.sparkSession
    version = latest_version(spark, path) or (path if path_exists(spark, path) else None)
    if version is None:
        return overwrite_table(df, path)
    df.write.mode("append").parquet(version)
    return version


def ensure_table(spark: SparkSession, path: str, schema: T.StructType) -> str:
    """Create an empty versioned table with ``schema`` when none exists at ``path``."""
    version = latest_version(spark, path)
    if version is not None:
        return version
    if path_exists(spark, path):
        return path
    return overwrite_table(spark.createDataFrame([], schema), path)
