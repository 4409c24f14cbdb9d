"""File loads and raw-table maintenance as named jobs.

Loads write to the raw table at ``raw_path``.  Without one they start a new table below the shared
scratch folder and leave the given tables untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hourwise.jobs import common
from hourwise.plans import history, loads, senders
from hourwise.schema import FEED_FILES_SCHEMA, FEED_LINES_SCHEMA
from hourwise.session import scratch_path
from hourwise.sources import feed
from hourwise.sources.tables import conform, read_table


def feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.spread(conform(read_table(spark, tables_dir, "feed_lines"), FEED_LINES_SCHEMA))


def feed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conform(read_table(spark, tables_dir, "feed_files"), FEED_FILES_SCHEMA)


def parse_feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.parse_feed_lines(feed_lines(spark, tables_dir))


def load_error_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loads.load_error_report(feed_lines(spark, tables_dir))


def load_files_skip_bad_rows(spark: SparkSession, tables_dir: str, as_of=None, raw_path: str | None = None) -> DataFrame:
    """Append the records without unparsable fields; return them."""
    return loads.load_skip_bad_rows(
        feed_lines(spark, tables_dir), raw_path or scratch_path(spark, "rental_hours"), as_of or common.DEFAULT_AS_OF)


def load_files_strict(
    spark: SparkSession, tables_dir: str, as_of=None, raw_path: str | None = None, errors_path: str | None = None
) -> DataFrame:
    """Append the files whose records are all clean, keep the errors of the others; return each file's status."""
    return loads.load_strict(
        feed_lines(spark, tables_dir), raw_path or scratch_path(spark, "rental_hours"), as_of or common.DEFAULT_AS_OF,
        errors_path or scratch_path(spark, "load_errors"))


def reload_raw_full_refresh(spark: SparkSession, tables_dir: str, as_of=None, raw_path: str | None = None) -> DataFrame:
    """Replace the raw table by all records of the files; return the new table."""
    records = loads.full_refresh(feed_lines(spark, tables_dir), as_of or common.DEFAULT_AS_OF)
    return common.rebuilt(records, "rental_hours", raw_path)


def prepare_load_extract(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the headerless extract; return the summary of each file."""
    summary, extract = loads.prepare_extract(feed_lines(spark, tables_dir))
    loads.write_extract(extract, out_dir or scratch_path(spark, "load_extract"))
    return summary


def validate_raw_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loads.validate_files(feed_lines(spark, tables_dir))


def missing_header_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.missing_header_columns(feed_lines(spark, tables_dir))


def manifest_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loads.manifest_reconciliation(feed_files(spark, tables_dir), feed_lines(spark, tables_dir))


def load_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loads.load_reconciliation(feed_lines(spark, tables_dir), common.raw_table(spark, tables_dir))


def infer_feed_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loads.read_with_inferred_types(feed_lines(spark, tables_dir))


def dedupe_raw_hours(spark: SparkSession, tables_dir: str, raw_path: str | None = None) -> DataFrame:
    """Publish the raw table with one row per record index; return it."""
    return common.rebuilt(loads.dedupe_raw(common.raw_table(spark, tables_dir)), "rental_hours", raw_path)


def upsert_feed_into_raw(spark: SparkSession, tables_dir: str, raw_path: str | None = None) -> DataFrame:
    """Publish the raw table merged with the clean records of the files; return it."""
    merged = loads.upsert_records(
        common.raw_table(spark, tables_dir), feed_lines(spark, tables_dir), feed_files(spark, tables_dir)
    )
    return common.rebuilt(merged, "rental_hours", raw_path)


def snapshot_record_history(spark: SparkSession, tables_dir: str, history_path: str | None = None) -> DataFrame:
    """Add the raw table's record versions to the history kept at ``history_path``; return the history."""
    return history.update_history(common.raw_table(spark, tables_dir), history_path or scratch_path(spark, "record_history"))


def sender_reading_bias(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sender and weather reading, its mean beside that of the other senders for the same hours."""
    return senders.sender_reading_bias(feed_lines(spark, tables_dir), feed_files(spark, tables_dir))


def late_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows loaded per UTC day and how many of them came more than a day late."""
    return loads.late_loads(common.raw_table(spark, tables_dir))


def sender_feed_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files, gate failures and record defects per sender of dropped files."""
    return loads.sender_feed_quality(feed_files(spark, tables_dir), feed_lines(spark, tables_dir))
