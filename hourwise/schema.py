"""Schemas of the raw table and of the tables the monitors read."""

from __future__ import annotations

from pyspark.sql import types as T

# The 17 columns of a raw hourly record, in file order, with their types.
RAW_FIELDS = [
    ("instant", T.LongType()),
    ("dteday", T.DateType()),
    ("season", T.IntegerType()),
    ("yr", T.IntegerType()),
    ("mnth", T.IntegerType()),
    ("hr", T.IntegerType()),
    ("holiday", T.IntegerType()),
    ("weekday", T.IntegerType()),
    ("workingday", T.IntegerType()),
    ("weathersit", T.IntegerType()),
    ("temp", T.DoubleType()),
    ("atemp", T.DoubleType()),
    ("hum", T.DoubleType()),
    ("windspeed", T.DoubleType()),
    ("casual", T.LongType()),
    ("registered", T.LongType()),
    ("cnt", T.LongType()),
]
RAW_COLUMNS = [name for name, _ in RAW_FIELDS]

# The raw table: the 17 record columns plus the time the row was loaded.
RAW_TABLE_SCHEMA = T.StructType(
    [T.StructField(name, dtype, True) for name, dtype in RAW_FIELDS]
    + [T.StructField("loaded_at", T.TimestampType(), True)]
)
RAW_TABLE_COLUMNS = RAW_COLUMNS + ["loaded_at"]

FEED_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType(), False),
        T.StructField("file_name", T.StringType(), False),
        T.StructField("line_no", T.LongType(), False),
        T.StructField("line", T.StringType(), False),
    ]
)

FEED_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), False),
        T.StructField("arrived_at", T.TimestampType(), False),
        T.StructField("declared_rows", T.LongType(), True),
        T.StructField("sender", T.StringType(), True),
    ]
)

JOB_RUNS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType(), False),
        T.StructField("dag_id", T.StringType(), False),
        T.StructField("state", T.StringType(), True),
        T.StructField("start_date", T.TimestampType(), True),
        T.StructField("end_date", T.TimestampType(), True),
        T.StructField("polled_at", T.TimestampType(), False),
        T.StructField("run_type", T.StringType(), True),
    ]
)

RESOURCE_SAMPLES_SCHEMA = T.StructType(
    [
        T.StructField("sample_ts", T.TimestampType(), False),
        T.StructField("host_name", T.StringType(), False),
        T.StructField("resource", T.StringType(), False),
        T.StructField("usage", T.DoubleType(), True),
        T.StructField("received_at", T.TimestampType(), False),
    ]
)

RESOURCE_LIMITS_SCHEMA = T.StructType(
    [
        T.StructField("resource", T.StringType(), False),
        T.StructField("threshold", T.DoubleType(), False),
    ]
)

# Inclusive code ranges the gate before loading enforces.
RAW_RANGES = {"season": (1, 4), "hr": (0, 23), "weathersit": (1, 4)}
