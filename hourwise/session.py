"""Session settings and the shared checkpoint folder.

The library never creates a session behind the caller's back: every operator takes the
caller's ``SparkSession`` or DataFrames.  ``build_session`` is a convenience for scripts
and tests that sets the options every job here relies on (UTC clock, adaptive execution).
"""

from __future__ import annotations

import atexit
import os
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Options each job assumes.  Timestamps are read and printed in UTC; adaptive execution
# coalesces small shuffles, splits skewed join partitions and turns small joins into
# broadcasts at run time, after their real size is known.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "hourwise", conf: dict | None = None) -> SparkSession:
    """Return a session with the defaults above; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write checkpoints, stream progress and intermediate tables there, so the folder
    must be visible to every executor.  When the setting is absent, a folder inside the
    session's table warehouse (``spark.sql.warehouse.dir``, shared storage on a cluster)
    is used instead.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_checkpoints"
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A fresh, unique folder below the checkpoint root for one run of a job."""
    return "/".join([checkpoint_root(spark), *parts, uuid.uuid4().hex])


def temporary_path(spark: SparkSession, *parts: str) -> str:
    """As :func:`scratch_path`, but removed when the Python process that asked for it ends."""
    path = scratch_path(spark, *parts)
    atexit.register(_remove, spark, path, spark.sparkContext._jsc.hadoopConfiguration())
    return path


def _remove(spark: SparkSession, path: str, storage_settings) -> None:
    jvm = spark.sparkContext._jvm
    if jvm is None:
        return
    try:
        folder = jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(storage_settings).delete(folder, True)
    except Exception as exc:
        print(f"could not remove the intermediate table {path}: {exc}")


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` stored as Parquet in ``folder``."""
    return os.path.join(folder, f"{name}.parquet")
