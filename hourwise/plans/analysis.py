"""Statistical analysis of hourly demand.

Inputs are the analysis frame (weather-joined fact plus weekend and rush-hour flags).
Statistics that use no weather-dimension column read the fact rows the join would keep
(``weather_matched``) and skip the join altogether.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourwise.functions import labels as L
from hourwise.operators import stats
from hourwise.operators.joins import materialize
from hourwise.plans import reports
from hourwise.plans.models import MODELS_SQL, weather_matched
from hourwise.sources.sinks import export_csv, export_json

DESCRIBED = ["total_rentals", "casual_users", "registered_users", "avg_temp_celsius", "avg_humidity_percent"]
CORRELATED = ["total_rentals", "avg_temp_celsius", "avg_humidity_percent", "avg_windspeed_kmh", "hour",
              "is_weekend", "is_rush_hour"]
WEATHER_FEATURES = ["avg_temp_celsius", "avg_humidity_percent", "avg_windspeed_kmh"]
HOURLY_FEATURES = ["temp_celsius", "humidity_percent", "windspeed_kmh"]
COEFFICIENT_NAMES = ["coef_temp", "coef_humidity", "coef_windspeed"]
NAMED_SEASONS = list(L.SEASON_NAMES.values())


def describe_measures(analysis: DataFrame) -> DataFrame:
    return stats.describe(analysis, DESCRIBED)


def key_statistics(fact: DataFrame) -> DataFrame:
    return stats.key_statistics(weather_matched(fact), "total_rentals")


def correlation_matrix(analysis: DataFrame) -> DataFrame:
    return stats.correlation_matrix(analysis, CORRELATED)


def strong_correlations(analysis: DataFrame, threshold: float = 0.3) -> DataFrame:
    return stats.strong_correlations(correlation_matrix(analysis), CORRELATED, threshold)


def weekend_t_test(fact: DataFrame) -> DataFrame:
    """Weekend against weekday hourly rentals (pooled-variance, two-sided)."""
    flagged = weather_matched(fact).select("total_rentals", L.is_weekend(F.col("day_name")).alias("is_weekend"))
    return stats.two_sample_t_test(flagged, "total_rentals", "is_weekend", 1, 0).select(
        F.col("mean_1").alias("weekend_mean"), F.col("mean_2").alias("weekday_mean"),
        "t_statistic", "p_value", "significant",
    )


def season_anova(fact: DataFrame) -> DataFrame:
    return stats.one_way_anova(weather_matched(fact), "total_rentals", "season_name", NAMED_SEASONS)


def weather_regression(analysis: DataFrame) -> DataFrame:
    """Rentals on the weather-category means.  The features take one value per weather
    code, so the fit reproduces code means; it is unique only with enough distinct codes."""
    return stats.ols(analysis, "total_rentals", WEATHER_FEATURES, COEFFICIENT_NAMES)


def hourly_weather_regression(stg: DataFrame) -> DataFrame:
    """Rentals on each hour's own temperature, humidity and wind readings."""
    return stats.ols(stg, "total_rentals", HOURLY_FEATURES, COEFFICIENT_NAMES)


def iqr_outliers(analysis: DataFrame) -> DataFrame:
    return stats.iqr_outliers(analysis, "total_rentals")


def outlier_summary(fact: DataFrame) -> DataFrame:
    return stats.outlier_summary(weather_matched(fact), "total_rentals")


def analysis_insights(analysis: DataFrame, fact: DataFrame) -> DataFrame:
    """One row of findings; every part is a one-row result, combined by cross joins."""
    peak = reports.peak_hour(reports.hourly_profile(fact))
    fit = weather_regression(analysis).select(F.col("coef_temp").alias("temperature_coefficient"), "r_squared")
    weekend = weekend_t_test(fact).select(F.col("significant").alias("weekend_effect"))
    season = season_anova(fact).select(F.col("significant").alias("seasonal_effect"))
    outliers = outlier_summary(fact).select("outlier_percentage")
    return peak.crossJoin(fit).crossJoin(weekend).crossJoin(season).crossJoin(outliers).select(
        "peak_hour", "peak_mean", "temperature_coefficient", "r_squared", "weekend_effect", "seasonal_effect",
        F.coalesce(F.col("r_squared") > 0.3, F.lit(False)).alias("weather_correlation"),
        "outlier_percentage",
    )


def statistical_analysis_report(analysis: DataFrame, fact: DataFrame, out_dir: str, run_ts=None) -> DataFrame:
    """Run the whole analysis: write five CSV tables and the JSON findings under ``out_dir``.

    The analysis frame is materialized once (checkpointed to the shared folder) because
    every statistic reads it; ``fact`` is accepted for symmetry with the single jobs.
    Returns one row per written output with its path and rows.
    """
    frame = materialize(analysis)
    # The analysis frame holds exactly the fact rows the weather join keeps, with every
    # fact column, so the fact-based statistics read the checkpointed frame as well.
    matched = frame
    outputs = {
        "descriptive_statistics": describe_measures(frame),
        "correlation_matrix": correlation_matrix(frame),
        "hourly_profile": reports.hourly_profile(matched),
        "weekday_profile": reports.weekday_profile(matched),
        "outliers": iqr_outliers(frame),
    }
    written = []
    for name, df in outputs.items():
        path = export_csv(df, f"{out_dir}/{name}")
        written.append((name, path, "csv"))
    insights = analysis_insights(frame, matched)
    path = export_json(insights, f"{out_dir}/insights", run_ts=run_ts)
    written.append(("insights", path, "json"))
    spark = analysis.sparkSession
    manifest = spark.createDataFrame(written, "output string, path string, format string")
    # Row counts come from the files just written, so no statistic is computed twice.
    counts = None
    for name, path, fmt in written:
        reader = spark.read.option("header", True).csv(path) if fmt == "csv" else spark.read.json(path)
        part = reader.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("output"), "rows")
        counts = part if counts is None else counts.unionByName(part)
    return manifest.join(counts, "output")


def _ols_sql(source: str, features: list[str]) -> str:
    """DuckDB statement of the three-feature fit by Cramer's rule on sample covariances."""
    a, b, c = features
    return f"""
, m as (select count(*) as n, avg(total_rentals) as my, var_samp(total_rentals) as syy,
        avg({a}) as m0, avg({b}) as m1, avg({c}) as m2,
        covar_samp({a}, total_rentals) as y0, covar_samp({b}, total_rentals) as y1,
        covar_samp({c}, total_rentals) as y2,
        var_samp({a}) as s00, covar_samp({a}, {b}) as s01, covar_samp({a}, {c}) as s02,
        var_samp({b}) as s11, covar_samp({b}, {c}) as s12, var_samp({c}) as s22
   from {source} where total_rentals is not null and {a} is not null and {b} is not null and {c} is not null),
d as (select *,
        s00 * (s11 * s22 - s12 * s12) - s01 * (s01 * s22 - s12 * s02) + s02 * (s01 * s12 - s11 * s02) as det,
        y0 * (s11 * s22 - s12 * s12) - s01 * (y1 * s22 - s12 * y2) + s02 * (y1 * s12 - s11 * y2) as d0,
        s00 * (y1 * s22 - s12 * y2) - y0 * (s01 * s22 - s12 * s02) + s02 * (s01 * y2 - y1 * s02) as d1,
        s00 * (s11 * y2 - y1 * s12) - s01 * (s01 * y2 - y1 * s02) + y0 * (s01 * s12 - s11 * s02) as d2
   from m),
b as (select *, case when n > 3 and s00 * s11 * s22 > 0 and abs(det / (s00 * s11 * s22)) > 1e-12
                     then true else false end as ok from d)
select case when ok then my - d0 / det * m0 - d1 / det * m1 - d2 / det * m2 end as intercept,
       case when ok then d0 / det end as coef_temp, case when ok then d1 / det end as coef_humidity,
       case when ok then d2 / det end as coef_windspeed,
       case when syy > 0 and ok then (d0 / det * y0 + d1 / det * y1 + d2 / det * y2) / syy end as r_squared
from b
"""


DESCRIBE_MEASURES_SQL = MODELS_SQL + " union all ".join(
    f"""select '{c}' as variable, count({c}) as count, avg({c}) as mean, stddev_samp({c}) as std,
              min({c})::double as min, quantile_cont({c}, 0.25) as q25, quantile_cont({c}, 0.5) as q50,
              quantile_cont({c}, 0.75) as q75, max({c})::double as max from af"""
    for c in DESCRIBED
)

KEY_STATISTICS_SQL = MODELS_SQL + """
select avg(total_rentals) as mean, quantile_cont(total_rentals, 0.5) as median,
       stddev_samp(total_rentals) as std, quantile_cont(total_rentals, 0.95) as p95
from af where total_rentals is not null
"""

CORRELATION_MATRIX_SQL = MODELS_SQL + " union all ".join(
    f"""select '{a}' as var1, '{b}' as var2,
              case when regr_sxx({a}, {b}) * regr_syy({a}, {b}) > 0
                   then regr_sxy({a}, {b}) / sqrt(regr_sxx({a}, {b}) * regr_syy({a}, {b})) end as correlation from af"""
    for a in CORRELATED for b in CORRELATED
)

STRONG_CORRELATIONS_SQL = MODELS_SQL + ", cm as (" + CORRELATION_MATRIX_SQL.replace(MODELS_SQL, "") + ")" + f"""
, pos(name, p) as (values {", ".join(f"('{c}', {i})" for i, c in enumerate(CORRELATED))})
select var1, var2, correlation from cm join pos p1 on p1.name = var1 join pos p2 on p2.name = var2
where p1.p < p2.p and abs(correlation) > 0.3 order by abs(correlation) desc
"""

WEEKEND_T_TEST_SQL = MODELS_SQL + """
, g as (select count(*) filter (where is_weekend = 1) as n1, avg(total_rentals) filter (where is_weekend = 1) as m1,
               var_samp(total_rentals) filter (where is_weekend = 1) as v1,
               count(*) filter (where is_weekend = 0) as n2, avg(total_rentals) filter (where is_weekend = 0) as m2,
               var_samp(total_rentals) filter (where is_weekend = 0) as v2
        from af where total_rentals is not null),
t as (select *, ((n1 - 1) * coalesce(v1, 0) + (n2 - 1) * coalesce(v2, 0)) / nullif(n1 + n2 - 2, 0) as s2 from g)
select m1 as weekend_mean, m2 as weekday_mean,
       case when n1 > 0 and n2 > 0 and s2 > 0 then (m1 - m2) / sqrt(s2 * (1.0 / n1 + 1.0 / n2)) end as t_statistic
from t
"""

SEASON_ANOVA_SQL = MODELS_SQL + """
, g as (select season_name, count(*) as n, avg(total_rentals) as m, var_samp(total_rentals) as v
        from af where season_name in ('Spring', 'Summer', 'Fall', 'Winter') and total_rentals is not null
        group by season_name),
t as (select count(*) as k, sum(n) as nn, sum(n * m) / sum(n) as gm from g),
s as (select k, nn, sum(n * (m - gm) * (m - gm)) as ssb, sum((n - 1) * coalesce(v, 0)) as ssw from g, t group by k, nn)
select case when k >= 2 and nn > k and ssw > 0 then (ssb / (k - 1)) / (ssw / (nn - k)) end as f_statistic,
       cast(k - 1 as bigint) as df_between, cast(nn - k as bigint) as df_within
from s
"""

WEATHER_REGRESSION_SQL = MODELS_SQL + _ols_sql("af", WEATHER_FEATURES)
HOURLY_WEATHER_REGRESSION_SQL = MODELS_SQL + _ols_sql("stg", HOURLY_FEATURES)

IQR_OUTLIERS_SQL = MODELS_SQL + """
, q as (select quantile_cont(total_rentals, 0.25) as q1, quantile_cont(total_rentals, 0.75) as q3 from af)
select af.* from af, q where total_rentals < q1 - 1.5 * (q3 - q1) or total_rentals > q3 + 1.5 * (q3 - q1)
"""

OUTLIER_SUMMARY_SQL = MODELS_SQL + """
, q as (select quantile_cont(total_rentals, 0.25) as q1, quantile_cont(total_rentals, 0.75) as q3 from af),
f as (select q1 - 1.5 * (q3 - q1) as lower_bound, q3 + 1.5 * (q3 - q1) as upper_bound from q)
select lower_bound, upper_bound,
       count(*) filter (where total_rentals < lower_bound or total_rentals > upper_bound) as outlier_count,
       count(*) filter (where total_rentals < lower_bound) as lower_count,
       count(*) filter (where total_rentals > upper_bound) as upper_count,
       (count(*) filter (where total_rentals < lower_bound or total_rentals > upper_bound))::double
         / nullif(count(*), 0) * 100 as outlier_percentage
from af, f group by lower_bound, upper_bound
"""
