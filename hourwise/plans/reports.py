"""Demand reports and dashboard extracts over the rental models.

Each report is one declarative plan.  Reports that group by weather code read the
staging rows directly: fact rows are staging rows one to one, and the dimension is an
aggregate of staging by the same code, so a single aggregation replaces "aggregate the
fact, then join the dimension" and the raw table is scanned once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourwise.functions import labels as L
from hourwise.functions import numeric as N
from hourwise.operators.joins import materialize
from hourwise.operators.stats import iqr_fences
from hourwise.plans.models import MODELS_SQL, weather_matched


def weather_impact(stg: DataFrame) -> DataFrame:
    """Per weather code: label, weather means, hours observed, mean and total rentals.

    One row per non-NULL code present.  ``total_hours`` counts rows with a record id.
    """
    return (
        stg.where(F.col("weather_id").isNotNull())
        .groupBy("weather_id")
        .agg(
            F.avg("temp_celsius").alias("avg_temp_celsius"),
            F.avg("humidity_percent").alias("avg_humidity_percent"),
            F.avg("windspeed_kmh").alias("avg_windspeed_kmh"),
            F.count("record_id").alias("total_hours"),
            F.avg("total_rentals").alias("avg_rentals"),
            F.sum("total_rentals").alias("total_rentals"),
        )
        .orderBy("weather_id")
        .select(
            L.weather_description(F.col("weather_id")).alias("weather_desc"),
            "avg_temp_celsius", "avg_humidity_percent", "avg_windspeed_kmh",
            "total_hours", "avg_rentals", "total_rentals",
        )
    )


def weather_ranking(fact: DataFrame) -> DataFrame:
    """Weather codes ranked by mean hourly rentals, with the hours observed."""
    return (
        weather_matched(fact)
        .groupBy("weather_id")
        .agg(F.count(F.lit(1)).alias("hours"), F.avg("total_rentals").alias("avg_rentals"))
        .orderBy(F.desc_nulls_last("avg_rentals"), F.asc_nulls_last("weather_id"))
        .select(L.weather_description(F.col("weather_id")).alias("weather_desc"), "hours", "avg_rentals")
    )


def weather_stats(fact: DataFrame) -> DataFrame:
    """Mean rentals (two places, halves to even) and counted hours per weather label."""
    return (
        weather_matched(fact)
        .groupBy(L.weather_description(F.col("weather_id")).alias("weather_desc"))
        .agg(F.avg("total_rentals").alias("mean"), F.count("total_rentals").alias("count"))
        .select("weather_desc", N.round_half_even(F.col("mean"), 2).alias("mean"), "count")
        .orderBy("weather_desc")
    )


def seasonal_patterns(fact: DataFrame) -> DataFrame:
    """Mean rentals and hours per season label, calendar month and year of the date."""
    return (
        fact.groupBy(
            "season_name",
            F.month("date").cast("int").alias("month"),
            F.year("date").cast("int").alias("year"),
        )
        .agg(F.avg("total_rentals").alias("avg_rentals"), F.count(F.lit(1)).alias("total_hours"))
        .orderBy(F.asc_nulls_last("year"), F.asc_nulls_last("month"), "season_name")
    )


def season_summary(fact: DataFrame) -> DataFrame:
    """Hours, mean and total rentals per season, busiest first."""
    return (
        fact.groupBy("season_name")
        .agg(
            F.count(F.lit(1)).alias("total_hours"),
            F.avg("total_rentals").alias("avg_rentals"),
            F.sum("total_rentals").alias("total_rentals"),
        )
        .orderBy(F.desc_nulls_last("avg_rentals"), "season_name")
    )


def season_hour_profile(fact: DataFrame) -> DataFrame:
    """Mean rentals per season and hour of day, busiest hour first within each season."""
    return (
        fact.groupBy("season_name", "hour")
        .agg(F.avg("total_rentals").alias("avg_rentals"))
        .orderBy("season_name", F.desc_nulls_last("avg_rentals"), F.asc_nulls_last("hour"))
    )


def hourly_profile(fact: DataFrame) -> DataFrame:
    """Mean and sample standard deviation of rentals per hour, two places, halves to even."""
    return (
        weather_matched(fact)
        .where(F.col("hour").isNotNull())
        .groupBy("hour")
        .agg(F.avg("total_rentals").alias("mean"), F.stddev_samp("total_rentals").alias("std"))
        .select(
            "hour",
            N.round_half_even(F.col("mean"), 2).alias("mean"),
            N.round_half_even(F.col("std"), 2).alias("std"),
        )
        .orderBy("hour")
    )


def order_by_weekday(df: DataFrame, day_column: str = "day_name") -> DataFrame:
    """Exactly one row per weekday, Monday to Sunday; absent days become rows of NULLs."""
    spark = df.sparkSession
    week = spark.createDataFrame(
        [(name, pos) for pos, name in enumerate(L.WEEK_ORDER)], f"{day_column} string, day_position int"
    )
    # The week frame has seven rows, so broadcasting it is always safe.
    return (
        F.broadcast(week)
        .join(df, day_column, "left")
        .orderBy("day_position")
        .drop("day_position")
    )


def weekday_profile(fact: DataFrame) -> DataFrame:
    """Mean and sample standard deviation of rentals per weekday, Monday to Sunday."""
    stats = (
        weather_matched(fact)
        .where(F.col("day_name").isNotNull())
        .groupBy("day_name")
        .agg(F.avg("total_rentals").alias("mean"), F.stddev_samp("total_rentals").alias("std"))
        .select(
            "day_name",
            N.round_half_even(F.col("mean"), 2).alias("mean"),
            N.round_half_even(F.col("std"), 2).alias("std"),
        )
    )
    return order_by_weekday(stats)


def daily_totals(fact: DataFrame) -> DataFrame:
    """Total rentals per calendar day (0 when every count of the day is NULL)."""
    return (
        weather_matched(fact)
        .where(F.col("date").isNotNull())
        .groupBy("date")
        .agg(F.coalesce(F.sum("total_rentals"), F.lit(0).cast("long")).alias("total_rentals"))
        .orderBy("date")
    )


def demand_decomposition(fact: DataFrame, days_around: int = 3) -> DataFrame:
    """Daily rentals as trend, weekday pattern and remainder, with unusual days marked.

    The trend is the mean of the days within ``days_around`` of a day, absent ones left out.  Each day hands its total
    to the days around it, so the moving mean is a grouping by date and no task has to sort the history.
    """
    totals = daily_totals(fact)
    near = F.explode(F.sequence(F.lit(-days_around), F.lit(days_around)))
    trend = (totals.select("date", "total_rentals", near.alias("away")).groupBy(F.date_add("date", F.col("away")).alias("date")).agg(
        F.max(F.when(F.col("away") == 0, F.col("total_rentals"))).alias("total_rentals"), F.avg("total_rentals").alias("trend"))
        .where(F.col("total_rentals").isNotNull()).withColumn("weekday", F.weekday("date")))
    trend = materialize(trend)
    pattern = trend.groupBy("weekday").agg(F.avg(F.col("total_rentals") - F.col("trend")).alias("level"))
    # One row for each weekday, and one row with their mean.
    pattern = pattern.crossJoin(F.broadcast(pattern.agg(F.avg("level").alias("mean")))).select(
        "weekday", (F.col("level") - F.col("mean")).alias("seasonal"))
    parts = materialize(trend.join(F.broadcast(pattern), "weekday").select(
        "date", "total_rentals", "trend", "seasonal", (F.col("total_rentals") - F.col("trend") - F.col("seasonal")).alias("residual")))
    fences = F.broadcast(iqr_fences(parts, "residual").select("lower_bound", "upper_bound"))
    is_event = (F.col("residual") < F.col("lower_bound")) | (F.col("residual") > F.col("upper_bound"))
    return parts.crossJoin(fences).select(*parts.columns, is_event.alias("is_event")).orderBy("date")


def year_over_year_growth(fact: DataFrame) -> DataFrame:
    """Rentals per calendar month, those of the same month one year earlier, and the growth in percent."""
    months = fact.where(F.col("date").isNotNull()).groupBy(F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.coalesce(F.sum("total_rentals"), F.lit(0)).cast("long").alias("total_rentals"))
    # Each month also stands as the one before it for the next year.
    both = months.select("year", "month", "total_rentals", F.lit(None).cast("long").alias("previous_rentals")).union(
        months.select(F.col("year") + 1, "month", F.lit(None).cast("long"), "total_rentals"))
    paired = both.groupBy("year", "month").agg(F.max("total_rentals").alias("total_rentals"), F.max("previous_rentals").alias("previous_rentals"))
    growth = F.try_divide(F.col("total_rentals") - F.col("previous_rentals"), F.col("previous_rentals")) * 100
    return paired.where(F.col("total_rentals").isNotNull()).withColumn("growth_percentage", growth).orderBy("year", "month")


def daily_user_mix(fact: DataFrame) -> DataFrame:
    """Casual and registered rentals per calendar day."""
    zero = F.lit(0).cast("long")
    return (
        weather_matched(fact)
        .where(F.col("date").isNotNull())
        .groupBy("date")
        .agg(
            F.coalesce(F.sum("casual_users"), zero).alias("casual_users"),
            F.coalesce(F.sum("registered_users"), zero).alias("registered_users"),
        )
        .orderBy("date")
    )


def hour_weekday_pivot(fact: DataFrame) -> DataFrame:
    """Mean rentals by hour (rows) and weekday (columns Monday to Sunday)."""
    return (
        weather_matched(fact)
        .where(F.col("hour").isNotNull() & F.col("day_name").isNotNull() & F.col("total_rentals").isNotNull())
        .groupBy("hour")
        .pivot("day_name", L.WEEK_ORDER)
        .agg(F.avg("total_rentals"))
        .orderBy("hour")
    )


def hourly_trends(fact: DataFrame) -> DataFrame:
    """Every fact hour with its labels and counts, in time order."""
    return fact.orderBy(F.asc_nulls_last("date"), F.asc_nulls_last("hour"), F.asc_nulls_last("record_id")).select(
        "date", "hour", "day_name", "season_name", "weather_id", "time_of_day",
        "total_rentals", "casual_users", "registered_users",
    )


def user_behavior(fact: DataFrame) -> DataFrame:
    """Hours with rentals and the casual users' share of them."""
    return fact.where(F.col("total_rentals") > 0).select(
        "date", "hour", "day_name", "time_of_day", "casual_users", "registered_users", "total_rentals",
        N.casual_percentage(F.col("casual_users"), F.col("total_rentals")).alias("casual_percentage"),
    )


def temperature_points(analysis: DataFrame) -> DataFrame:
    """Scatter data: weather-category mean temperature against rentals, by season."""
    return analysis.select("avg_temp_celsius", "total_rentals", "season_name")


def busiest_hours(fact: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` fact hours with the most rentals; ties go to the smaller record id.

    Planned as a top-k (each task keeps its best ``k`` rows), so nothing is sorted in full.
    """
    return (
        fact.orderBy(F.desc_nulls_last("total_rentals"), F.asc_nulls_last("record_id"))
        .limit(k)
        .select("date", "hour", "season_name", "time_of_day", "total_rentals")
    )


def peak_hours(fact: DataFrame, k: int = 8) -> DataFrame:
    """The ``k`` hours of day with the highest mean rentals."""
    return (
        fact.groupBy("hour", "time_of_day")
        .agg(F.avg("total_rentals").alias("avg_rentals"))
        .orderBy(F.desc_nulls_last("avg_rentals"), F.asc_nulls_last("hour"))
        .limit(k)
    )


def top_profile_hours(profile: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` rows of the hourly profile with the highest rounded mean, earlier hour first on ties."""
    return profile.orderBy(F.desc_nulls_last("mean"), F.asc_nulls_last("hour")).limit(k).select("hour", "mean", "std")


def peak_hour(profile: DataFrame) -> DataFrame:
    """One row: the hour with the greatest rounded mean (earliest on ties) and that mean."""
    key = F.when(F.col("mean").isNotNull(), F.struct(F.col("mean"), (-F.col("hour")).alias("neg_hour")))
    return profile.agg(
        F.max_by("hour", key).cast("int").alias("peak_hour"),
        F.max("mean").alias("peak_mean"),
    )


def weather_conditions(dim: DataFrame) -> DataFrame:
    """The weather dimension with temperature to two places and humidity to one."""
    return dim.select(
        "weather_id", "weather_desc",
        N.round_half_up(F.col("avg_temp_celsius"), 2).alias("avg_temp"),
        N.round_half_up(F.col("avg_humidity_percent"), 1).alias("avg_humidity"),
    ).orderBy(F.asc_nulls_last("weather_id"))


def load_preview(raw: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` raw rows with the smallest record index, to eyeball a load."""
    return raw.orderBy(F.asc_nulls_last("instant"), F.desc_nulls_last("loaded_at")).limit(n)


def bi_label_columns(fact: DataFrame) -> DataFrame:
    """The dashboard's calculated labels for each fact hour."""
    return fact.select(
        "record_id",
        L.rental_category(F.col("total_rentals")).alias("rental_category"),
        L.weekend_label(F.col("date")).alias("weekend_label"),
        L.peak_label(F.col("hour")).alias("peak_label"),
    )


def verify_load_summary(raw: DataFrame) -> DataFrame:
    """Rows, distinct record indexes, first and last day and total rentals of the raw table."""
    return raw.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_distinct("instant").alias("unique_records"),
        F.min("dteday").alias("earliest_date"),
        F.max("dteday").alias("latest_date"),
        F.sum("cnt").alias("total_rentals"),
    )


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each named table, one row per table."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# What the reports return, stated in DuckDB SQL over ``rental_hours``.
WEATHER_IMPACT_SQL = MODELS_SQL + """
select weather_desc, avg_temp_celsius, avg_humidity_percent, avg_windspeed_kmh,
       count(record_id) as total_hours, avg(total_rentals) as avg_rentals,
       cast(sum(total_rentals) as bigint) as total_rentals
from jw group by weather_id, weather_desc, avg_temp_celsius, avg_humidity_percent, avg_windspeed_kmh
"""

WEATHER_RANKING_SQL = MODELS_SQL + """
select weather_desc, count(*) as hours, avg(total_rentals) as avg_rentals
from jw group by weather_id, weather_desc order by avg_rentals desc nulls last, weather_id
"""

WEATHER_STATS_SQL = MODELS_SQL + """
select weather_desc, round_even(avg(total_rentals) * 100, 0) / 100 + 0e0 as mean, count(total_rentals) as count
from af group by weather_desc
"""

SEASONAL_PATTERNS_SQL = MODELS_SQL + """
select season_name, cast(month(date) as int) as month, cast(year(date) as int) as year,
       avg(total_rentals) as avg_rentals, count(*) as total_hours
from fct group by all order by year nulls last, month nulls last, season_name
"""

SEASON_SUMMARY_SQL = MODELS_SQL + """
select season_name, count(*) as total_hours, avg(total_rentals) as avg_rentals,
       cast(sum(total_rentals) as bigint) as total_rentals
from fct group by season_name order by avg_rentals desc nulls last, season_name
"""

SEASON_HOUR_PROFILE_SQL = MODELS_SQL + """
select season_name, hour, avg(total_rentals) as avg_rentals
from fct group by season_name, hour order by season_name, avg_rentals desc nulls last, hour nulls last
"""

HOURLY_PROFILE_SQL = MODELS_SQL + """
select hour, round_even(avg(total_rentals) * 100, 0) / 100 + 0e0 as mean,
       round_even(stddev_samp(total_rentals) * 100, 0) / 100 + 0e0 as std
from af where hour is not null group by hour order by hour
"""

WEEKDAY_PROFILE_SQL = MODELS_SQL + """
, week(day_name, pos) as (values ('Monday', 0), ('Tuesday', 1), ('Wednesday', 2), ('Thursday', 3),
                                 ('Friday', 4), ('Saturday', 5), ('Sunday', 6)),
stats as (
  select day_name, round_even(avg(total_rentals) * 100, 0) / 100 + 0e0 as mean,
         round_even(stddev_samp(total_rentals) * 100, 0) / 100 + 0e0 as std
  from af where day_name is not null group by day_name)
select w.day_name, s.mean, s.std from week w left join stats s using (day_name) order by w.pos
"""

DAILY_TOTALS_SQL = MODELS_SQL + """
select date, cast(coalesce(sum(total_rentals), 0) as bigint) as total_rentals
from af where date is not null group by date order by date
"""

DEMAND_DECOMPOSITION_SQL = MODELS_SQL + """,
days as (select date, cast(coalesce(sum(total_rentals), 0) as bigint) as total_rentals from af where date is not null group by date),
smooth as (select *, avg(total_rentals) over (order by date range between interval 3 day preceding and interval 3 day following) as trend from days),
pattern as (select isodow(date) as weekday, avg(total_rentals - trend) as level from smooth group by weekday),
parts as (select date, total_rentals, trend, level - (select avg(level) from pattern) as seasonal,
                 total_rentals - trend - (level - (select avg(level) from pattern)) as residual
          from smooth join pattern on weekday = isodow(date)),
fences as (select quantile_cont(residual, 0.25) as q1, quantile_cont(residual, 0.75) as q3 from parts)
select parts.*, residual < q1 - 1.5 * (q3 - q1) or residual > q3 + 1.5 * (q3 - q1) as is_event from parts, fences order by date
"""

YEAR_OVER_YEAR_GROWTH_SQL = MODELS_SQL + """,
months as (select cast(year(date) as int) as year, cast(month(date) as int) as month, cast(coalesce(sum(total_rentals), 0) as bigint) as total_rentals
           from fct where date is not null group by all)
select m.*, p.total_rentals as previous_rentals,
       (m.total_rentals - p.total_rentals) / cast(nullif(p.total_rentals, 0) as double) * 100 as growth_percentage
from months m left join months p on p.year = m.year - 1 and p.month = m.month order by m.year, m.month
"""

HOURLY_TRENDS_RANGE_SQL = MODELS_SQL + """
select date, hour, day_name, season_name, weather_id, time_of_day, total_rentals, casual_users, registered_users
from fct where date between '{first_day}' and '{last_day}' order by date, hour nulls last
"""

DAILY_USER_MIX_SQL = MODELS_SQL + """
select date, cast(coalesce(sum(casual_users), 0) as bigint) as casual_users,
       cast(coalesce(sum(registered_users), 0) as bigint) as registered_users
from af where date is not null group by date order by date
"""

HOUR_WEEKDAY_PIVOT_SQL = MODELS_SQL + """
select hour,
       avg(total_rentals) filter (where day_name = 'Monday') as Monday,
       avg(total_rentals) filter (where day_name = 'Tuesday') as Tuesday,
       avg(total_rentals) filter (where day_name = 'Wednesday') as Wednesday,
       avg(total_rentals) filter (where day_name = 'Thursday') as Thursday,
       avg(total_rentals) filter (where day_name = 'Friday') as Friday,
       avg(total_rentals) filter (where day_name = 'Saturday') as Saturday,
       avg(total_rentals) filter (where day_name = 'Sunday') as Sunday
from af where hour is not null and day_name is not null and total_rentals is not null
group by hour order by hour
"""

HOURLY_TRENDS_SQL = MODELS_SQL + """
select date, hour, day_name, season_name, weather_id, time_of_day, total_rentals, casual_users, registered_users
from fct order by date nulls last, hour nulls last, record_id nulls last
"""

USER_BEHAVIOR_SQL = MODELS_SQL + """
select date, hour, day_name, time_of_day, casual_users, registered_users, total_rentals,
       round(casual_users::double / total_rentals * 100 * 100, 0) / 100 + 0e0 as casual_percentage
from fct where total_rentals > 0
"""

TEMPERATURE_POINTS_SQL = MODELS_SQL + "select avg_temp_celsius, total_rentals, season_name from af"

BUSIEST_HOURS_SQL = MODELS_SQL + """
select date, hour, season_name, time_of_day, total_rentals
from fct order by total_rentals desc nulls last, record_id nulls last limit 10
"""

PEAK_HOURS_SQL = MODELS_SQL + """
select hour, time_of_day, avg(total_rentals) as avg_rentals
from fct group by hour, time_of_day order by avg_rentals desc nulls last, hour nulls last limit 8
"""

HOURLY_PROFILE_ROWS_SQL = HOURLY_PROFILE_SQL.replace(MODELS_SQL, "")

TOP_PROFILE_HOURS_SQL = MODELS_SQL + ", profile as (" + HOURLY_PROFILE_ROWS_SQL + """)
select hour, mean, std from profile order by mean desc nulls last, hour limit 3
"""

PEAK_HOUR_SQL = MODELS_SQL + ", profile as (" + HOURLY_PROFILE_ROWS_SQL + """)
select (select hour from profile where mean is not null order by mean desc, hour limit 1) as peak_hour,
       (select max(mean) from profile) as peak_mean
"""

WEATHER_CONDITIONS_SQL = MODELS_SQL + """
select weather_id, weather_desc, round(avg_temp_celsius * 100, 0) / 100 + 0e0 as avg_temp,
       round(avg_humidity_percent * 10, 0) / 10 + 0e0 as avg_humidity
from dim order by weather_id nulls last
"""

LOAD_PREVIEW_SQL = "select * from rental_hours order by instant limit 5"

BI_LABEL_COLUMNS_SQL = MODELS_SQL + """
select record_id,
       case when total_rentals > 200 then 'High' when total_rentals > 100 then 'Medium' else 'Low' end as rental_category,
       case when dayofweek(date) in (0, 6) then 'Weekend' else 'Weekday' end as weekend_label,
       case when hour in (8, 17, 18) then 'Peak' else 'Off-Peak' end as peak_label
from fct
"""

VERIFY_LOAD_SUMMARY_SQL = """
select count(*) as total_records, count(distinct instant) as unique_records,
       min(dteday) as earliest_date, max(dteday) as latest_date, cast(sum(cnt) as bigint) as total_rentals
from rental_hours
"""

TABLE_ROW_COUNTS_SQL = MODELS_SQL + """
select 'raw' as table_name, (select count(*) from rental_hours) as row_count
union all select 'dim_weather', (select count(*) from dim)
union all select 'fct_hourly_rentals', (select count(*) from fct)
"""
