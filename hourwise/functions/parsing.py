"""Strict parsing of CSV field text into typed values.

A field is *bad* when its text is not a null token yet does not parse; bad fields become
NULL and are counted by the loaders.  Everything here is a JVM expression, so parsing a
line costs no Python round trip.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Field texts that mean NULL in dropped files.  'NA' is deliberately not one of them.
NULL_TOKENS = ["", "NULL", "null", "\\N", "N/A"]

# An optional minus and ASCII digits, optionally followed by '.' and zeros only.
INTEGER_PATTERN = r"^-?[0-9]+(\.0*)?\z"
# Decimal notation with an optional sign and exponent.
DOUBLE_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Other date layouts some senders use; each must name a real calendar date.
ALTERNATE_DATE_FORMATS = [
    (r"^[0-9]{4}/[0-9]{2}/[0-9]{2}\z", "yyyy/MM/dd"),
    (r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z", "MM/dd/yyyy"),
    (r"^[0-9]{8}\z", "yyyyMMdd"),
]


def trim_blanks(c: Column) -> Column:
    """Remove leading and trailing spaces and tabs (no regular expression involved)."""
    return F.trim(c, F.lit(" \t"))


def unquote(t: Column) -> Column:
    """Remove one pair of enclosing double quotes."""
    quoted = t.startswith('"') & t.endswith('"') & (F.length(t) >= 2)
    return F.when(quoted, F.substring(t, F.lit(2), F.length(t) - 2)).otherwise(t)


def clean_field(c: Column) -> Column:
    """Trim spaces and tabs, then remove one pair of enclosing double quotes."""
    return unquote(trim_blanks(c))


def clean_texts(fields: Column, n: int) -> Column:
    """The first ``n`` fields, cleaned, with null tokens as NULL (NULL for missing fields).

    Written as ``transform`` over the array so that each step refers to its input once:
    a predicate on a column derived from the texts then carries one copy of the parse
    when the optimizer pushes it towards the scan, not one copy per reference.
    """
    padded = F.array(*[F.try_element_at(fields, F.lit(i + 1)) for i in range(n)])
    cleaned = F.transform(F.transform(padded, lambda x: trim_blanks(x)), lambda x: unquote(x))
    return F.transform(cleaned, lambda x: null_if_token(x))


def is_valid(text: Column, kind: Column, date_parser=None) -> Column:
    """True when a cleaned text is NULL or parses as ``kind`` (int, bigint, double, date)."""
    date_parser = date_parser or parse_iso_date
    ok = (
        F.when(kind == "int", parse_integer(text, T.IntegerType()).isNotNull())
        .when(kind == "bigint", parse_integer(text, T.LongType()).isNotNull())
        .when(kind == "double", parse_double(text).isNotNull())
        .when(kind == "date", date_parser(text).isNotNull())
        .otherwise(F.lit(True))
    )
    return text.isNull() | ok


def drop_trailing_cr(c: Column) -> Column:
    """Remove one trailing carriage return."""
    return F.when(c.endswith("\r"), F.substring(c, F.lit(1), F.length(c) - 1)).otherwise(c)


def null_if_token(c: Column, tokens: list[str] | None = None) -> Column:
    """NULL when the text is one of the null tokens, otherwise the text."""
    return F.when(~c.isin(tokens if tokens is not None else NULL_TOKENS), c)


def parse_integer(text: Column, dtype: T.DataType) -> Column:
    """Integer value of ``text`` or NULL; out-of-range values are NULL as well."""
    digits = F.substring_index(text, ".", 1)
    return F.when(text.rlike(INTEGER_PATTERN), digits.try_cast(dtype))


def parse_double(text: Column) -> Column:
    return F.when(text.rlike(DOUBLE_PATTERN), text.try_cast("double"))


def parse_date_with(text: Column, pattern: str, fmt: str) -> Column:
    return F.when(text.rlike(pattern), F.try_to_date(text, fmt))


def parse_iso_date(text: Column) -> Column:
    """A ``yyyy-MM-dd`` text naming a real date, else NULL."""
    return parse_date_with(text, ISO_DATE_PATTERN, "yyyy-MM-dd")


def parse_any_date(text: Column) -> Column:
    """ISO dates first, then the alternate layouts, else NULL."""
    return F.coalesce(parse_iso_date(text), *[parse_date_with(text, p, f) for p, f in ALTERNATE_DATE_FORMATS])


def parse_typed(text: Column, dtype: T.DataType) -> Column:
    """Parse a cleaned, non-null field text into ``dtype`` (NULL when it does not parse)."""
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        return parse_integer(text, dtype)
    if isinstance(dtype, T.DoubleType):
        return parse_double(text)
    if isinstance(dtype, T.DateType):
        return parse_iso_date(text)
    raise TypeError(f"no parser for {dtype}")
