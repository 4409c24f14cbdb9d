"""How the weather readings of each sender compare with those of the others."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourwise.functions import numeric as N
from hourwise.operators.joins import join_files
from hourwise.plans.loads import PARSE_FEED_LINES_SQL
from hourwise.sources import feed

# Each reading, the raw column that it comes from, and its greatest value.
READINGS = {
    "temp_celsius": ("temp", N.TEMP_FACTOR),
    "feels_like_celsius": ("atemp", N.FEELS_LIKE_FACTOR),
    "humidity_percent": ("hum", N.HUMIDITY_FACTOR),
    "windspeed_kmh": ("windspeed", N.WIND_FACTOR),
}


def sender_reading_bias(feed_lines: DataFrame, feed_files: DataFrame) -> DataFrame:
    """Per sender and reading, the mean of its values and that of what other senders report for the same hours.

    Values are summed per sender and hour first, so what meets in a task is one row per sender of an hour.  The
    others' sum adds the senders before and after in order: taking a sender's own sum from the total would lose
    small values beside a faulty huge one.
    """
    hours = ["reading", "dteday", "hr"]
    values = F.array(*(F.struct(F.lit(name).alias("reading"), N.denormalize(F.col(raw), factor).alias("value"))
                       for name, (raw, factor) in READINGS.items()))
    own = (join_files(feed.parse_feed_lines(feed_lines), feed_files.select("file_name", "sender"))
           .select("sender", "dteday", "hr", F.inline(values)).where(F.col("value").isNotNull())
           .groupBy("sender", *hours).agg(F.count("*").alias("n"), F.sum("value").alias("total")))
    sides = [Window.partitionBy(*hours).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
             for order in (F.asc_nulls_first("sender"), F.desc_nulls_last("sender"))]

    def others(column: str):
        return sum(F.coalesce(F.sum(column).over(side), F.lit(0)) for side in sides)

    compared = own.select("sender", *hours, "n", "total", others("n").alias("others_n"), others("total").alias("others_total"))
    matched = F.col("dteday").isNotNull() & F.col("hr").isNotNull() & (F.col("others_n") > 0)
    counts = compared.select("sender", "reading", "n", F.when(matched, F.col("n")).otherwise(0).alias("matched"), F.when(matched, F.col("total")).alias("total"),
                             F.when(matched, F.col("n") * F.col("others_total") / F.col("others_n")).alias("reference"))
    silent = feed_files.select("sender").distinct().select(
        "sender", F.explode(F.array(*map(F.lit, READINGS))).alias("reading"), F.lit(0).alias("n"), F.lit(0).alias("matched"),
        F.lit(None).cast("double").alias("total"), F.lit(None).cast("double").alias("reference"))
    return counts.union(silent).groupBy("sender", "reading").agg(
        F.sum("n").alias("value_count"), F.sum("matched").alias("matched_count"),
        F.try_divide(F.sum("total"), F.sum("matched")).alias("sender_mean"), F.try_divide(F.sum("reference"), F.sum("matched")).alias("others_mean"))


_LISTED = ", ".join(f"{{'reading': '{name}', 'value': {raw} * {factor}}}" for name, (raw, factor) in READINGS.items())
SENDER_READING_BIAS_SQL = f"""
with parsed as ({PARSE_FEED_LINES_SQL}),
listed as (select sender, dteday, hr, unnest([{_LISTED}], recursive := true) from parsed join feed_files using (file_name)),
own as (select sender, reading, dteday, hr, count(*) as n, sum(value) as total from listed where value is not null group by all),
matched as (
  select o.sender, o.reading, o.dteday, o.hr, any_value(o.n) as n, any_value(o.total) as total, sum(p.total) / sum(p.n) as reference
  from own o join own p on o.reading = p.reading and o.dteday = p.dteday and o.hr = p.hr and o.sender is distinct from p.sender group by all),
counts as (select sender, reading, sum(n) as n from own group by all),
means as (select sender, reading, sum(n) as n, sum(total) / sum(n) as sender_mean, sum(n * reference) / sum(n) as others_mean from matched group by all)
select s.sender, r.reading, cast(coalesce(c.n, 0) as bigint) as value_count, cast(coalesce(m.n, 0) as bigint) as matched_count, sender_mean, others_mean
from (select distinct sender from feed_files) s cross join (select unnest([{", ".join(f"'{name}'" for name in READINGS)}]) as reading) r
left join counts c on c.sender is not distinct from s.sender and c.reading = r.reading
left join means m on m.sender is not distinct from s.sender and m.reading = r.reading
"""
