"""Data-quality scoring: completeness, accuracy, timeliness and consistency.

All row-level measures come from **one** aggregation over the input (``measure``); every
view below is a projection of that one-row result.  Callers that combine views store the row first,
so that a quality run scans its input once however many columns it checks.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourwise.functions.numeric import round_half_even
from hourwise.functions.temporal import as_timestamp_literal, date_after, hours_since


@dataclass(frozen=True)
class QualityRules:
    """What to check and the pass thresholds.

    ``weights`` weigh the share of passed checks per dimension in the score.
    """

    date_column: str = "date"
    total_column: str = "total_rentals"
    part_columns: tuple = ("casual_users", "registered_users")
    consistency_check: str = "user_counts"
    completeness_threshold: float = 0.95  # a column passes with at most 5% NULLs
    consistency_threshold: float = 0.95  # at least 95% of rows must agree
    max_delay_hours: float = 24.0
    score_threshold: float = 90.0
    weights: dict = field(
        default_factory=lambda: {"completeness": 0.3, "accuracy": 0.3, "timeliness": 0.2, "consistency": 0.2}
    )


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]


def _shortest(c: Column) -> Column:
    """Print a number without a trailing '.0' (6.1, 26.5, 3)."""
    return F.regexp_replace(c.cast("string"), r"\.0$", "")


def measure(df: DataFrame, as_of, rules: QualityRules = QualityRules()) -> DataFrame:
    """One row of raw counts: rows, NULLs and negatives per column, future dates, latest
    date and inconsistent rows."""
    as_of_col = as_timestamp_literal(as_of)
    date = F.col(rules.date_column)
    total = F.col(rules.total_column)
    parts_sum = None
    for p in rules.part_columns:
        parts_sum = F.col(p) if parts_sum is None else parts_sum + F.col(p)
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"null__{c}") for c in df.columns]
    aggs += [F.count_if(F.col(c) < 0).alias(f"neg__{c}") for c in numeric_columns(df)]
    aggs += [
        F.count_if(F.coalesce(date_after(date, as_of_col), F.lit(False))).alias("future_dates"),
        F.max(date).alias("latest_date"),
        F.count_if(~F.coalesce(total == parts_sum, F.lit(False))).alias("inconsistent_rows"),
    ]
    return df.agg(*aggs).withColumn("as_of", as_of_col)


def completeness(m: DataFrame, columns: list[str], rules: QualityRules = QualityRules()) -> DataFrame:
    limit = round((1 - rules.completeness_threshold) * 100, 9)
    entries = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"`null__{c}`").alias("null_count")) for c in columns
    ]
    pct = F.try_divide(F.col("null_count").cast("double"), F.col("rows").cast("double")) * 100
    return m.select("rows", F.inline(F.array(*entries))).select(
        "column_name", "null_count",
        round_half_even(pct, 2).alias("null_percentage"),
        F.coalesce(pct <= F.lit(limit), F.lit(False)).alias("is_complete"),
    )


def negative_values(m: DataFrame, columns: list[str]) -> DataFrame:
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(f"`neg__{c}`").alias("negative_count")) for c in columns]
    return m.select(F.inline(F.array(*entries))).select(
        "column_name", "negative_count", (F.col("negative_count") == 0).alias("is_accurate")
    )


def future_dates(m: DataFrame) -> DataFrame:
    return m.select("future_dates", (F.col("future_dates") == 0).alias("is_accurate"))


def timeliness(m: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    delay = hours_since(F.col("latest_date"), F.col("as_of"))
    return m.select(
        "latest_date",
        round_half_even(delay, 2).alias("hours_delay"),
        F.coalesce(delay <= F.lit(rules.max_delay_hours), F.lit(False)).alias("is_timely"),
    )


def consistency(m: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    share = 1 - F.try_divide(F.col("inconsistent_rows").cast("double"), F.col("rows").cast("double"))
    return m.select(
        "inconsistent_rows",
        round_half_even(share * 100, 2).alias("consistency_percentage"),
        F.coalesce(share >= F.lit(rules.consistency_threshold), F.lit(False)).alias("is_consistent"),
    )


def check_results(m: DataFrame, columns: list[str], numeric: list[str], rules: QualityRules = QualityRules()) -> DataFrame:
    """Every check as ``(dimension, check_name, passed, message)`` in one long table."""
    comp = completeness(m, columns, rules).select(
        F.lit("completeness").alias("dimension"), F.col("column_name").alias("check_name"),
        F.col("is_complete").alias("passed"),
        F.format_string("%s: %s%% null values", F.col("column_name"),
                        F.coalesce(_shortest(F.col("null_percentage")), F.lit("n/a"))).alias("message"),
    )
    neg = negative_values(m, numeric).select(
        F.lit("accuracy").alias("dimension"), F.col("column_name").alias("check_name"),
        F.col("is_accurate").alias("passed"),
        F.format_string("%s: %s invalid values", F.col("column_name"), _shortest(F.col("negative_count"))).alias("message"),
    )
    fut = future_dates(m).select(
        F.lit("accuracy").alias("dimension"), F.lit(rules.date_column).alias("check_name"),
        F.col("is_accurate").alias("passed"),
        F.format_string("%s: %s invalid values", F.lit(rules.date_column), _shortest(F.col("future_dates"))).alias("message"),
    )
    tim = timeliness(m, rules).select(
        F.lit("timeliness").alias("dimension"), F.lit("timeliness").alias("check_name"),
        F.col("is_timely").alias("passed"),
        F.format_string("Data delay: %s hours", F.coalesce(_shortest(F.col("hours_delay")), F.lit("unknown"))).alias("message"),
    )
    con = consistency(m, rules).select(
        F.lit("consistency").alias("dimension"), F.lit(rules.consistency_check).alias("check_name"),
        F.col("is_consistent").alias("passed"),
        F.format_string("%s: %s inconsistent rows", F.lit(rules.consistency_check),
                        _shortest(F.col("inconsistent_rows"))).alias("message"),
    )
    return comp.unionByName(neg).unionByName(fut).unionByName(tim).unionByName(con)


def quality_score(checks: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Share of passed checks per dimension and the weighted score (0-100, two places)."""
    shares = checks.groupBy().agg(
        *[F.avg(F.when(F.col("dimension") == d, F.col("passed").cast("double"))).alias(d) for d in rules.weights]
    )
    weighted = None
    for d, w in rules.weights.items():
        term = F.coalesce(F.col(d), F.lit(0.0)) * F.lit(float(w))
        weighted = term if weighted is None else weighted + term
    return shares.select(*rules.weights, round_half_even(weighted * 100, 2).alias("score"))


def quality_issues(checks: DataFrame) -> DataFrame:
    return checks.where(~F.col("passed")).select("dimension", "check_name", "message")


def quality_alert(score: DataFrame, issues: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """One row when the score is strictly below the threshold: score, threshold, sorted issues."""
    messages = issues.agg(F.sort_array(F.collect_list("message")).alias("issues"))
    return (
        score.crossJoin(messages)
        .where(F.col("score") < F.lit(rules.score_threshold))
        .select("score", F.lit(float(rules.score_threshold)).alias("threshold"),
                F.coalesce("issues", F.array().cast("array<string>")).alias("issues"))
    )


def quality_report(m: DataFrame, columns: list[str], numeric: list[str], rules: QualityRules = QualityRules()) -> DataFrame:
    """One nested row: check time, score, every metric, issues and the thresholds.

    All parts are one-row projections of the same measurement, so the cross joins below
    combine single rows and add no work over the input.
    """
    checks = check_results(m, columns, numeric, rules)
    shares = quality_score(checks, rules).select(
        "score", F.struct(*[F.col(d) for d in rules.weights]).alias("dimension_scores")
    )
    comp = completeness(m, columns, rules).agg(F.map_from_entries(F.collect_list(
        F.struct("column_name", F.struct("null_count", "null_percentage", "is_complete"))
    )).alias("completeness"))
    neg = negative_values(m, numeric).agg(F.map_from_entries(F.collect_list(
        F.struct("column_name", F.struct("negative_count", "is_accurate"))
    )).alias("negative_values"))
    fut = future_dates(m).select(F.struct("future_dates", "is_accurate").alias("future_dates"))
    tim = timeliness(m, rules).select(F.struct("latest_date", "hours_delay", "is_timely").alias("timeliness"))
    con = consistency(m, rules).select(
        F.struct("inconsistent_rows", "consistency_percentage", "is_consistent").alias("consistency")
    )
    issues = quality_issues(checks).agg(F.sort_array(F.collect_list("message")).alias("issues"))
    thresholds = F.struct(
        F.lit(rules.completeness_threshold).alias("completeness"),
        F.lit(rules.consistency_threshold).alias("consistency"),
        F.lit(rules.max_delay_hours).alias("max_delay_hours"),
        F.lit(rules.score_threshold).alias("score"),
    )
    return (
        m.select(F.col("as_of").alias("timestamp"), F.col("rows").alias("total_records"))
        .crossJoin(shares).crossJoin(comp).crossJoin(neg).crossJoin(fut).crossJoin(tim).crossJoin(con)
        .crossJoin(issues)
        .select(
            "timestamp", "total_records", "score", "dimension_scores",
            F.struct("completeness", "negative_values", "future_dates", "timeliness", "consistency").alias("metrics"),
            "issues",
            (F.col("score") < F.lit(rules.score_threshold)).alias("alert"),
            thresholds.alias("thresholds"),
        )
    )
