"""Dropped CSV files: reading their lines and parsing them into typed hourly records.

A *feed line* is one physical line of a dropped file: ``(line_id, file_name, line_no,
line)``.  A file's lowest ``line_no`` is its header; every other non-empty line is a
record whose comma-separated fields map by position to the 17 raw columns.

Parsing is JVM-side column expressions.  Each record keeps ``field_count`` (fields in
the line) and ``bad_fields`` (non-null texts that did not parse), so the lenient, strict
and dry-run loads are filters over one parsed frame.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourwise.functions import parsing as P
from hourwise.operators.joins import materialize
from hourwise.schema import RAW_FIELDS

RAW_NAMES = [name for name, _ in RAW_FIELDS]
BYTE_ORDER_MARK = "﻿"

# Line numbers hold the start of a file split in units of 64 KiB, above the line's position in its
# partition.  They keep their order for files up to 64 TiB and 8 billion lines to a partition.
_SPLIT_UNIT_BITS, _ROW_BITS = 16, 33


def read_dropped_files(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Read CSV files as feed lines; plain and gzip-compressed files alike.

    ``line_no`` is ascending within a file (the header is its lowest) but has gaps: it is
    the start offset of the file split the line came from, scaled, plus the line's position
    within its input partition.  Compressed files are read whole by one task.
    """
    lines = spark.read.text(paths).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("line_id"),
    )
    position = F.col("line_id").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return lines.select(
        "line_id", "file_name",
        (F.shiftleft(F.shiftright(F.col("block_start"), _SPLIT_UNIT_BITS), _ROW_BITS) + position + 1).alias("line_no"),
        "line",
    )


def header_positions(feed_lines: DataFrame) -> DataFrame:
    """``(file_name, header_no)``: the lowest line number of every file."""
    return feed_lines.groupBy("file_name").agg(F.min("line_no").alias("header_no"))


def header_lines(feed_lines: DataFrame) -> DataFrame:
    """``(file_name, line_no, line)`` of every file's header: one partial row per file and task."""
    return feed_lines.groupBy("file_name").agg(F.min(F.struct("line_no", "line")).alias("header")).select("file_name", "header.*")


def spread(df: DataFrame) -> DataFrame:
    """Spread a stored table that is read in fewer partitions than the cluster has cores.

    Parsing costs CPU per line; an input read as one or two splits (a small table stored
    as a single row group, say) would otherwise parse on one core.  Inputs that already
    have enough partitions are returned untouched, so large feeds are not reshuffled.  Meant for
    plain scans: counting the partitions of a plan with joins would run their shuffles.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def split_feed(feed_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Header lines and record lines of every file.

    A header is taken out by its file and line number.  That pair is unique, so no task gathers a
    file, although one backfill file may hold a large share of the lines.
    """
    headers = header_positions(feed_lines).select("file_name", F.col("header_no").alias("line_no"))
    body = feed_lines.join(materialize(headers), ["file_name", "line_no"], "left_anti")
    return header_lines(feed_lines), body.select("line_id", "file_name", "line_no", "line")


def _without_cr(line):
    return P.drop_trailing_cr(line)


FIELD_KINDS = [dtype.simpleString() for _, dtype in RAW_FIELDS]


def record_fields(body: DataFrame) -> DataFrame:
    """Record lines split into fields: ``file_name, line_no, fields, field_count, texts``.

    ``fields`` are the raw texts; ``texts[i]`` is field ``i`` trimmed, unquoted, with null
    tokens turned into NULL (NULL when the field is missing).  Empty lines give no record.
    """
    text = _without_cr(F.col("line"))
    split = body.select("file_name", "line_no", text.alias("text")).where(F.col("text") != "").select(
        "file_name", "line_no", F.split(F.col("text"), ",", -1).alias("fields")
    )
    return split.select(
        "file_name", "line_no", "fields", F.size("fields").cast("int").alias("field_count"),
        P.clean_texts(F.col("fields"), len(RAW_FIELDS)).alias("texts"),
    )


def text_at(i: int):
    """Cleaned text of field ``i`` (0-based) of a record."""
    return F.col("texts")[i]


def typed_records(fields: DataFrame, date_parser=P.parse_iso_date) -> DataFrame:
    """Typed records with ``bad_fields``: non-NULL texts among the 17 that do not parse."""
    typed = []
    for i, (name, dtype) in enumerate(RAW_FIELDS):
        value = date_parser(text_at(i)) if name == "dteday" else P.parse_typed(text_at(i), dtype)
        typed.append(value.alias(name))
    kinds = F.array(*[F.lit(k) for k in FIELD_KINDS])
    valid = F.zip_with(F.col("texts"), kinds, lambda t, k: P.is_valid(t, k, date_parser))
    bad = F.size(F.filter(valid, lambda v: ~v)).cast("int")
    return fields.select("*", *typed, bad.alias("bad_fields"))


def observe_parse(records: DataFrame) -> DataFrame:
    """Attach parse metrics (records, bad fields, wrong field counts) to ``records``.

    Besides reporting the counts to query listeners, the observation is a boundary that
    Catalyst does not push filters across: a later ``bad_fields = 0`` filter then reads the
    parsed columns instead of re-evaluating the whole parse below the projection.
    """
    return records.observe(
        f"feed_parse_{uuid.uuid4().hex[:12]}",
        F.count(F.lit(1)).alias("records"),
        F.sum("bad_fields").alias("bad_fields"),
        F.count_if(F.col("field_count") != len(RAW_FIELDS)).alias("wrong_field_counts"),
    )


def parsed_records(feed_lines: DataFrame, date_parser=P.parse_iso_date) -> DataFrame:
    """All records of the feed, typed, with ``field_count`` and ``bad_fields`` and the texts."""
    _, body = split_feed(feed_lines)
    return observe_parse(typed_records(record_fields(body), date_parser))


PARSED_COLUMNS = ["file_name", "line_no", *RAW_NAMES, "field_count", "bad_fields"]


def parse_feed_lines(feed_lines: DataFrame) -> DataFrame:
    """One typed row per record: file, line, the 17 raw columns, field count, bad fields."""
    return parsed_records(feed_lines).select(*PARSED_COLUMNS)


def header_names(headers: DataFrame) -> DataFrame:
    """``(file_name, names)``: header fields with one leading byte-order mark removed, trimmed."""
    text = F.regexp_replace(_without_cr(F.col("line")), "^" + BYTE_ORDER_MARK, "")
    return headers.select(
        "file_name",
        F.transform(F.split(text, ",", -1), P.trim_blanks).alias("names"),
    )


def missing_header_columns(feed_lines: DataFrame) -> DataFrame:
    """One row per file and required raw column its header lacks (case-sensitive)."""
    required = F.array(*[F.lit(n) for n in RAW_NAMES])
    return header_names(header_lines(feed_lines)).select(
        "file_name", F.explode(F.array_except(required, F.col("names"))).alias("column_name")
    )


def read_csv_records(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Typed records of headed CSV files (plain or gzip), with their defect counts.

    The files' lines are parsed exactly like feed lines: fields by position, null tokens,
    trimming and quotes, strict types; see :func:`parse_feed_lines`.
    """
    return parse_feed_lines(read_dropped_files(spark, paths))
