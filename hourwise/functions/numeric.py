"""Numeric expressions: unit conversion and deterministic rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Factors that turn the normalized weather readings back into units.
TEMP_FACTOR = 41.0  # degrees Celsius
FEELS_LIKE_FACTOR = 50.0  # degrees Celsius
HUMIDITY_FACTOR = 100.0  # percent
WIND_FACTOR = 67.0  # km/h

BASE_YEAR = 2011


def calendar_year(yr: Column, base: int = BASE_YEAR) -> Column:
    """Year offset to calendar year (0 is 2011)."""
    return yr + F.lit(base)


def denormalize(c: Column, factor: float) -> Column:
    return c * F.lit(float(factor))


def round_half_up(c: Column, places: int = 2) -> Column:
    """Round halves away from zero.

    The value is scaled, rounded to a whole number and scaled back, so the result is the
    same as ``round(x * 10^p) / 10^p`` in any SQL engine; adding 0.0 clears negative zero.
    """
    scale = float(10**places)
    return F.round(c.cast("double") * scale, 0) / scale + F.lit(0.0)


def round_half_even(c: Column, places: int = 2) -> Column:
    """Round halves to even (banker's rounding), scaled the same way as ``round_half_up``."""
    scale = float(10**places)
    return F.bround(c.cast("double") * scale, 0) / scale + F.lit(0.0)


def percentage(part: Column, whole: Column) -> Column:
    """``part / whole * 100`` as a double; NULL when ``whole`` is zero or NULL."""
    return F.try_divide(part.cast("double"), whole.cast("double")) * F.lit(100.0)


def casual_percentage(casual: Column, total: Column) -> Column:
    """Casual users' share of rentals in percent, two places, halves away from zero."""
    return round_half_up(percentage(casual, total), 2)
