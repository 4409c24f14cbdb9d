"""Time expressions that do not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3.6e9
MICROS_PER_DAY = 86_400_000_000


def as_timestamp_literal(as_of) -> Column:
    """A timestamp literal from a ``datetime``, a date or an ISO string; naive values are UTC."""
    if isinstance(as_of, Column):
        return as_of
    return F.timestamp_micros(F.lit(to_epoch_micros(as_of)))


def to_epoch_micros(as_of) -> int:
    """Microseconds since the epoch of ``as_of``; naive values and dates are read as UTC."""
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of.strip().replace(" ", "T"))
    if isinstance(as_of, dt.date) and not isinstance(as_of, dt.datetime):
        as_of = dt.datetime(as_of.year, as_of.month, as_of.day)
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    delta = as_of - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def midnight_micros(date: Column) -> Column:
    """Microseconds since the epoch of a date's midnight UTC."""
    return F.unix_date(date).cast("long") * F.lit(MICROS_PER_DAY)


def hours_since(date: Column, as_of: Column) -> Column:
    """Fractional hours from a date's midnight UTC to ``as_of``."""
    return (F.unix_micros(as_of) - midnight_micros(date)) / F.lit(MICROS_PER_HOUR)


def date_after(date: Column, as_of: Column) -> Column:
    """True when a date's midnight UTC lies after ``as_of``."""
    return midnight_micros(date) > F.unix_micros(as_of)


def format_utc(ts: Column, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Print a timestamp as UTC wall-clock time, whatever the session zone."""
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), pattern)


def utc_date(ts: Column) -> Column:
    """The UTC calendar day of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))
