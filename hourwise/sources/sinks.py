"""Extract and report writers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Dates as yyyy-MM-dd, timestamps as ISO text down to the microsecond.
FORMATS = {"dateFormat": "yyyy-MM-dd", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def export_csv(df: DataFrame, path: str, header: bool = True) -> str:
    """Write ``df`` as CSV (with a header line by default) into the new folder ``path``.

    Dates print as ``yyyy-MM-dd`` and timestamps as ISO text.  Files are written in
    parallel, one per partition; an ordered ``df`` keeps its order across part files.
    """
    df.write.mode("errorifexists").options(header=header, **FORMATS).csv(path)
    return path


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows of an extract that :func:`export_csv` wrote with a header."""
    return spark.read.schema(schema).options(header=True, **FORMATS).csv(path)


def export_json(df: DataFrame, path: str, run_ts=None, partition_column: str = "run_ts") -> str:
    """Append ``df`` as JSON lines; with ``run_ts`` each run lands in its own partition."""
    out = df
    if run_ts is not None:
        out = df.withColumn(partition_column, F.date_format(F.lit(run_ts).cast("timestamp"), "yyyyMMdd'T'HHmmss"))
        out.write.mode("append").options(**FORMATS).partitionBy(partition_column).json(path)
    else:
        out.write.mode("append").options(**FORMATS).json(path)
    return path


def deliver(alerts: DataFrame, path: str, run_ts=None) -> str:
    """Deliver alert rows by appending them to an alert log (JSON lines) that notifiers read."""
    return export_json(alerts, path, run_ts=run_ts)
