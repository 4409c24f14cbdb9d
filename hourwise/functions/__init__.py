"""Column expressions used by the models, reports and loaders."""

from hourwise.functions.labels import (
    DAY_NAMES,
    SEASON_NAMES,
    TIME_BAND_NAMES,
    WEATHER_LABELS,
    WEEK_ORDER,
    day_name,
    flag_to_bool,
    is_rush_hour,
    is_weekend,
    peak_label,
    rental_category,
    season_name,
    time_of_day,
    weather_description,
    weekend_label,
)
from hourwise.functions.numeric import (
    calendar_year,
    casual_percentage,
    denormalize,
    percentage,
    round_half_even,
    round_half_up,
)
from hourwise.functions.temporal import (
    as_timestamp_literal,
    date_after,
    format_utc,
    hours_since,
    utc_date,
)

__all__ = [
    "DAY_NAMES",
    "SEASON_NAMES",
    "TIME_BAND_NAMES",
    "WEATHER_LABELS",
    "WEEK_ORDER",
    "as_timestamp_literal",
    "calendar_year",
    "casual_percentage",
    "date_after",
    "day_name",
    "denormalize",
    "flag_to_bool",
    "format_utc",
    "hours_since",
    "is_rush_hour",
    "is_weekend",
    "peak_label",
    "percentage",
    "rental_category",
    "round_half_even",
    "round_half_up",
    "season_name",
    "time_of_day",
    "utc_date",
    "weather_description",
    "weekend_label",
]
