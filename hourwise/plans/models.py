"""The rental data models: staging view, weather dimension, hourly fact and the joins.

* ``stage_rentals`` renames and rescales every raw row (no filter, no deduplication).
* ``dim_weather`` aggregates staging to one row per weather code.
* ``fact_hourly_rentals`` keeps the count columns of staging and adds labels.
* ``join_weather`` attaches the weather dimension to each fact row.
* ``analysis_frame`` adds the weekend and rush-hour indicators used by the statistics.

All are single projections or one aggregation, so Catalyst collapses a chain of them into
one scan of the raw table with pruned columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourwise.functions import labels as L
from hourwise.functions import numeric as N
from hourwise.operators.joins import materialize

STAGING_COLUMNS = [
    "record_id", "date", "season_id", "year", "month", "hour", "is_holiday", "day_of_week",
    "is_workingday", "weather_id", "temp_celsius", "feels_like_celsius", "humidity_percent",
    "windspeed_kmh", "casual_users", "registered_users", "total_rentals", "loaded_at",
]

FACT_COLUMNS = [
    "record_id", "date", "hour", "season_id", "year", "month", "day_of_week", "is_holiday",
    "is_workingday", "weather_id", "casual_users", "registered_users", "total_rentals",
    "season_name", "day_name", "time_of_day",
]

DIM_COLUMNS = [
    "weather_id", "weather_desc", "avg_temp_celsius", "avg_feels_like_celsius",
    "avg_humidity_percent", "avg_windspeed_kmh",
]

# Dimension columns carried onto each fact row by the weather join.
JOINED_DIM_COLUMNS = ["weather_desc", "avg_temp_celsius", "avg_humidity_percent", "avg_windspeed_kmh"]
JOINED_COLUMNS = FACT_COLUMNS + JOINED_DIM_COLUMNS
ANALYSIS_COLUMNS = JOINED_COLUMNS + ["is_weekend", "is_rush_hour"]


def stage_rentals(raw: DataFrame) -> DataFrame:
    """Staging view of the raw table: one renamed, rescaled row per raw row."""
    c = F.col
    return raw.select(
        c("instant").cast("long").alias("record_id"),
        c("dteday").cast("date").alias("date"),
        c("season").cast("int").alias("season_id"),
        N.calendar_year(c("yr")).cast("int").alias("year"),
        c("mnth").cast("int").alias("month"),
        c("hr").cast("int").alias("hour"),
        L.flag_to_bool(c("holiday")).alias("is_holiday"),
        c("weekday").cast("int").alias("day_of_week"),
        L.flag_to_bool(c("workingday")).alias("is_workingday"),
        c("weathersit").cast("int").alias("weather_id"),
        N.denormalize(c("temp"), N.TEMP_FACTOR).alias("temp_celsius"),
        N.denormalize(c("atemp"), N.FEELS_LIKE_FACTOR).alias("feels_like_celsius"),
        N.denormalize(c("hum"), N.HUMIDITY_FACTOR).alias("humidity_percent"),
        N.denormalize(c("windspeed"), N.WIND_FACTOR).alias("windspeed_kmh"),
        c("casual").cast("long").alias("casual_users"),
        c("registered").cast("long").alias("registered_users"),
        c("cnt").cast("long").alias("total_rentals"),
        c("loaded_at").cast("timestamp").alias("loaded_at"),
    )


def dim_weather(stg: DataFrame) -> DataFrame:
    """One row per weather code (NULL is a code) with its label and weather means.

    Spark aggregates partially on every map task, so only one row per code and task
    crosses the shuffle even when one code holds most of the rows.
    """
    return stg.groupBy("weather_id").agg(
        F.avg("temp_celsius").alias("avg_temp_celsius"),
        F.avg("feels_like_celsius").alias("avg_feels_like_celsius"),
        F.avg("humidity_percent").alias("avg_humidity_percent"),
        F.avg("windspeed_kmh").alias("avg_windspeed_kmh"),
    ).select(
        "weather_id",
        L.weather_description(F.col("weather_id")).alias("weather_desc"),
        "avg_temp_celsius", "avg_feels_like_celsius", "avg_humidity_percent", "avg_windspeed_kmh",
    )


def add_labels(stg: DataFrame) -> DataFrame:
    """Staging rows with the season, day and time-of-day labels of the fact added."""
    return stg.select(
        "*",
        L.season_name(F.col("season_id")).alias("season_name"),
        L.day_name(F.col("day_of_week")).alias("day_name"),
        L.time_of_day(F.col("hour")).alias("time_of_day"),
    )


def fact_hourly_rentals(stg: DataFrame) -> DataFrame:
    """Hourly fact: the staging keys and counts plus season, day and time-of-day labels."""
    return add_labels(stg).select(*FACT_COLUMNS)


def fact_with_load_time(raw: DataFrame) -> DataFrame:
    """The hourly fact of ``raw`` with the time each row was loaded, as the table kept by day stores it."""
    return add_labels(stage_rentals(raw)).select(*FACT_COLUMNS, "loaded_at")


def join_weather(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Fact rows with their weather label and means; rows with a NULL code drop out.

    The dimension has one row per weather code.  It is stored first, so that Spark
    knows its size and broadcasts it, and the fact is never shuffled on the heavily skewed weather code.
    """
    lookup = materialize(dim.select("weather_id", *JOINED_DIM_COLUMNS))
    return fact.join(lookup, "weather_id", "inner").select(*JOINED_COLUMNS)


def analysis_frame(joined: DataFrame) -> DataFrame:
    """Weather-joined fact rows with integer weekend and rush-hour indicators."""
    return joined.select(
        *JOINED_COLUMNS,
        L.is_weekend(F.col("day_name")).alias("is_weekend"),
        L.is_rush_hour(F.col("hour")).alias("is_rush_hour"),
    )


def weather_matched(fact: DataFrame) -> DataFrame:
    """Fact rows that the weather join keeps, without doing the join.

    The dimension is aggregated from the same staging rows as the fact, so every non-NULL
    weather code of the fact has exactly one dimension row: the inner join keeps precisely
    the rows with a non-NULL code.  Operators that use no dimension column filter instead
    of joining.
    """
    return fact.where(F.col("weather_id").isNotNull())


# The same models in DuckDB SQL, as common table expressions over ``rental_hours``.  The
# statements below build on them to state what each report returns.
MODELS_SQL = """
with stg as (
  select instant as record_id, dteday as date, season as season_id, yr + 2011 as year,
         mnth as month, hr as hour, coalesce(holiday = 1, false) as is_holiday,
         weekday as day_of_week, coalesce(workingday = 1, false) as is_workingday,
         weathersit as weather_id, temp * 41 as temp_celsius, atemp * 50 as feels_like_celsius,
         hum * 100 as humidity_percent, windspeed * 67 as windspeed_kmh,
         casual as casual_users, registered as registered_users, cnt as total_rentals, loaded_at
  from rental_hours),
dim as (
  select weather_id,
         case weather_id when 1 then 'Clear/Partly Cloudy' when 2 then 'Mist/Cloudy'
              when 3 then 'Light Rain/Snow' when 4 then 'Heavy Rain/Snow/Storm' else 'Unknown' end as weather_desc,
         avg(temp_celsius) as avg_temp_celsius, avg(feels_like_celsius) as avg_feels_like_celsius,
         avg(humidity_percent) as avg_humidity_percent, avg(windspeed_kmh) as avg_windspeed_kmh
  from stg group by weather_id),
fct as (
  select record_id, date, hour, season_id, year, month, day_of_week, is_holiday, is_workingday,
         weather_id, casual_users, registered_users, total_rentals,
         case season_id when 1 then 'Spring' when 2 then 'Summer' when 3 then 'Fall'
              when 4 then 'Winter' else 'Unknown' end as season_name,
         case day_of_week when 0 then 'Sunday' when 1 then 'Monday' when 2 then 'Tuesday'
              when 3 then 'Wednesday' when 4 then 'Thursday' when 5 then 'Friday'
              when 6 then 'Saturday' end as day_name,
         case when hour between 6 and 9 then 'Morning Rush' when hour between 10 and 15 then 'Mid-Day'
              when hour between 16 and 19 then 'Evening Rush' when hour between 20 and 23 then 'Night'
              else 'Early Morning' end as time_of_day
  from stg),
jw as (
  select f.*, d.weather_desc, d.avg_temp_celsius, d.avg_humidity_percent, d.avg_windspeed_kmh
  from fct f join dim d on f.weather_id = d.weather_id),
af as (
  select *, case when day_name in ('Saturday', 'Sunday') then 1 else 0 end as is_weekend,
         case when hour between 7 and 9 or hour between 17 and 19 then 1 else 0 end as is_rush_hour
  from jw)
"""

STAGE_RENTALS_SQL = MODELS_SQL + "select * from stg"
DIM_WEATHER_SQL = MODELS_SQL + "select * from dim"
FACT_HOURLY_RENTALS_SQL = MODELS_SQL + "select * from fct"
JOIN_WEATHER_SQL = MODELS_SQL + "select * from jw"
ANALYSIS_FRAME_SQL = MODELS_SQL + "select * from af"
