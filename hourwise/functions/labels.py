"""Label expressions of the rental domain.

Every function maps ``Column -> Column`` and stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Season codes of the raw data and their names; any other code is 'Unknown'.
SEASON_NAMES = {1: "Spring", 2: "Summer", 3: "Fall", 4: "Winter"}

# Weather-situation codes and their labels; any other code is 'Unknown'.
WEATHER_LABELS = {
    1: "Clear/Partly Cloudy",
    2: "Mist/Cloudy",
    3: "Light Rain/Snow",
    4: "Heavy Rain/Snow/Storm",
}

# Day names by the raw weekday code, 0 being Sunday.
DAY_NAMES = {0: "Sunday", 1: "Monday", 2: "Tuesday", 3: "Wednesday", 4: "Thursday", 5: "Friday", 6: "Saturday"}

# Report order of the week, Monday first.
WEEK_ORDER = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]

# Time-of-day bands by inclusive hour range; any other hour is 'Early Morning'.
TIME_BANDS = [((6, 9), "Morning Rush"), ((10, 15), "Mid-Day"), ((16, 19), "Evening Rush"), ((20, 23), "Night")]
TIME_BAND_NAMES = ["Early Morning", "Morning Rush", "Mid-Day", "Evening Rush", "Night"]


def _code_label(c: Column, labels: dict, otherwise: str | None) -> Column:
    expr = None
    for code, label in labels.items():
        expr = F.when(c == code, label) if expr is None else expr.when(c == code, label)
    return expr if otherwise is None else expr.otherwise(otherwise)


def season_name(c: Column) -> Column:
    """1 Spring, 2 Summer, 3 Fall, 4 Winter; other codes and NULL give 'Unknown'."""
    return _code_label(c, SEASON_NAMES, "Unknown")


def weather_description(c: Column) -> Column:
    """Weather label of a code; other codes and NULL give 'Unknown'."""
    return _code_label(c, WEATHER_LABELS, "Unknown")


def day_name(c: Column) -> Column:
    """0 Sunday to 6 Saturday; any other value, NULL included, gives NULL."""
    return _code_label(c, DAY_NAMES, None)


def time_of_day(hour: Column) -> Column:
    """Time band of an hour; hours outside 6-23, NULL included, are 'Early Morning'."""
    expr = None
    for (lo, hi), label in TIME_BANDS:
        cond = hour.between(lo, hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise("Early Morning")


def flag_to_bool(c: Column) -> Column:
    """True only for the value 1; 0, other values and NULL give false."""
    return c.eqNullSafe(1)


def is_weekend(day: Column) -> Column:
    """Integer 1 for Saturday or Sunday, else 0 (NULL gives 0)."""
    return F.when(day.isin("Saturday", "Sunday"), 1).otherwise(0)


def is_rush_hour(hour: Column) -> Column:
    """Integer 1 for hours 7-9 and 17-19, else 0 (NULL gives 0)."""
    return F.when(hour.between(7, 9) | hour.between(17, 19), 1).otherwise(0)


def rental_category(total: Column) -> Column:
    """'High' above 200 rentals, 'Medium' above 100, otherwise (NULL too) 'Low'."""
    return F.when(total > 200, "High").when(total > 100, "Medium").otherwise("Low")


def weekend_label(date: Column) -> Column:
    """'Weekend' when the date is a Saturday or Sunday, otherwise (NULL too) 'Weekday'."""
    return F.when(F.dayofweek(date).isin(1, 7), "Weekend").otherwise("Weekday")


def peak_label(hour: Column) -> Column:
    """'Peak' for hours 8, 17 and 18, otherwise 'Off-Peak'."""
    return F.when(hour.isin(8, 17, 18), "Peak").otherwise("Off-Peak")
