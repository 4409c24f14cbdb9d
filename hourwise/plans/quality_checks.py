"""Quality run over the weather-joined fact: completeness of its 20 columns, accuracy of
its 13 numeric columns and of its dates, timeliness and consistency of the user counts."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from hourwise.operators import quality as Q
from hourwise.operators.joins import materialize
from hourwise.plans.models import MODELS_SQL
from hourwise.sources.sinks import export_json

RULES = Q.QualityRules()


class QualityRun:
    """All quality views of one joined frame.

    A view of one dimension is a projection of the measurement.  The score, issues, alert and report
    need it several times, so they read it from the one row that the first of them stores.
    """

    def __init__(self, joined: DataFrame, as_of, rules: Q.QualityRules = RULES):
        self.rules = rules
        self.columns = joined.columns
        self.numeric = Q.numeric_columns(joined)
        self.metrics = Q.measure(joined, as_of, rules)

    @cached_property
    def measured(self) -> DataFrame:
        return materialize(self.metrics)

    def completeness(self) -> DataFrame:
        return Q.completeness(self.metrics, self.columns, self.rules)

    def negative_values(self) -> DataFrame:
        return Q.negative_values(self.metrics, self.numeric)

    def future_dates(self) -> DataFrame:
        return Q.future_dates(self.metrics)

    def timeliness(self) -> DataFrame:
        return Q.timeliness(self.metrics, self.rules)

    def consistency(self) -> DataFrame:
        return Q.consistency(self.metrics, self.rules)

    def checks(self) -> DataFrame:
        return Q.check_results(self.measured, self.columns, self.numeric, self.rules)

    def score(self) -> DataFrame:
        return Q.quality_score(self.checks(), self.rules)

    def issues(self) -> DataFrame:
        return Q.quality_issues(self.checks())

    def alert(self) -> DataFrame:
        return Q.quality_alert(self.score(), self.issues(), self.rules)

    def report(self) -> DataFrame:
        return Q.quality_report(self.measured, self.columns, self.numeric, self.rules)

    def write_report(self, path: str, run_ts) -> str:
        """Append the nested report as JSON, one partition per run."""
        return export_json(self.report(), path, run_ts=run_ts)


def _sql_for(as_of: str) -> dict[str, str]:
    """DuckDB statements of the quality views for check time ``as_of`` (UTC)."""
    ts = f"timestamptz '{as_of}+00'"
    cols = ["record_id", "date", "hour", "season_id", "year", "month", "day_of_week", "is_holiday",
            "is_workingday", "weather_id", "casual_users", "registered_users", "total_rentals", "season_name",
            "day_name", "time_of_day", "weather_desc", "avg_temp_celsius", "avg_humidity_percent",
            "avg_windspeed_kmh"]
    numeric = ["record_id", "hour", "season_id", "year", "month", "day_of_week", "weather_id", "casual_users",
               "registered_users", "total_rentals", "avg_temp_celsius", "avg_humidity_percent", "avg_windspeed_kmh"]
    comp = " union all ".join(
        f"select '{c}' as column_name, count(*) filter (where {c} is null) as null_count, count(*) as r from jw"
        for c in cols
    )
    neg = " union all ".join(
        f"select '{c}' as column_name, count(*) filter (where {c} < 0) as negative_count from jw" for c in numeric
    )
    base = MODELS_SQL + f""",
comp as (select column_name, null_count,
                round_even(null_count::double / nullif(r, 0) * 100 * 100, 0) / 100 + 0e0 as null_percentage,
                coalesce(null_count::double / nullif(r, 0) * 100 <= 5, false) as is_complete
         from ({comp})),
neg as (select column_name, negative_count, negative_count = 0 as is_accurate from ({neg})),
fut as (select count(*) filter (where epoch_us(date::timestamp) > epoch_us({ts})) as future_dates from jw),
tim as (select max(date) as latest_date,
               (epoch_us({ts}) - epoch_us(max(date)::timestamp)) / 3.6e9 as delay from jw),
con as (select count(*) filter (where not coalesce(total_rentals = casual_users + registered_users, false)) as bad,
               count(*) as r from jw),
checks as (
  select 'completeness' as dimension, is_complete as passed from comp
  union all select 'accuracy', is_accurate from neg
  union all select 'accuracy', future_dates = 0 from fut
  union all select 'timeliness', coalesce(delay <= 24, false) from tim
  union all select 'consistency', coalesce(1 - bad::double / nullif(r, 0) >= 0.95, false) from con),
shares as (select avg(passed::int) filter (where dimension = 'completeness') as completeness,
                  avg(passed::int) filter (where dimension = 'accuracy') as accuracy,
                  avg(passed::int) filter (where dimension = 'timeliness') as timeliness,
                  avg(passed::int) filter (where dimension = 'consistency') as consistency from checks)
"""
    return {
        "completeness": base + "select * from comp",
        "negative_values": base + "select * from neg",
        "future_dates": base + "select future_dates, future_dates = 0 as is_accurate from fut",
        "timeliness": base + """select latest_date, round_even(delay * 100, 0) / 100 + 0e0 as hours_delay,
                                       coalesce(delay <= 24, false) as is_timely from tim""",
        "consistency": base + """select bad as inconsistent_rows,
                 round_even((1 - bad::double / nullif(r, 0)) * 100 * 100, 0) / 100 + 0e0 as consistency_percentage,
                 coalesce(1 - bad::double / nullif(r, 0) >= 0.95, false) as is_consistent from con""",
        "quality_score": base + """select completeness, accuracy, timeliness, consistency,
                 round_even((0.3 * completeness + 0.3 * accuracy + 0.2 * timeliness + 0.2 * consistency) * 100 * 100, 0)
                 / 100 + 0e0 as score from shares""",
    }


QUALITY_SQL_AS_OF = "2013-01-01 00:00:00"
_SQL = _sql_for(QUALITY_SQL_AS_OF)
COMPLETENESS_SQL = _SQL["completeness"]
NEGATIVE_VALUES_SQL = _SQL["negative_values"]
FUTURE_DATES_SQL = _SQL["future_dates"]
TIMELINESS_SQL = _SQL["timeliness"]
CONSISTENCY_SQL = _SQL["consistency"]
QUALITY_SCORE_SQL = _SQL["quality_score"]
