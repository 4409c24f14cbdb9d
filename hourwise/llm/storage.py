"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names.

Operators that use a result twice write it there and read it back.  The files survive the loss
of any executor, cut the lineage, and tell the planner the true size of the result.  They are
removed when the Python process that made them ends.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from hourwise.session import temporary_path


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared scratch folder, removed when this process ends."""
    return temporary_path(spark, "llm", name)


@contextmanager
def _shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Within this block, Spark frees the shuffle files of each query as soon as it ends."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet and return the written table."""
    spark = df.sparkSession
    path = new_folder(spark, name)
    with _shuffles_freed(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
