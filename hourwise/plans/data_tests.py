"""The 49 declared data tests of the rental models, and the raw-table validators.

Tests per relation: raw 4, staging 16, weather dimension 8, fact 21.  Staging and fact
rows are raw rows one to one with ``record_id = instant``, so the three unique tests on
the record index share one duplicate search over the raw table (a single shuffle).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourwise.functions.labels import DAY_NAMES, SEASON_NAMES, TIME_BAND_NAMES
from hourwise.operators import checks as C
from hourwise.plans import models
from hourwise.plans.models import MODELS_SQL
from hourwise.schema import RAW_RANGES
from hourwise.sources.tables import overwrite_table

ALLOWED_SEASON_IDS = (1, 2, 3, 4)
ALLOWED_WEATHER_IDS = (1, 2, 3, 4)
ALLOWED_HOURS = tuple(range(24))
ALLOWED_MONTHS = tuple(range(1, 13))
ALLOWED_WEEKDAYS = tuple(range(7))
SEASON_LABELS = tuple(SEASON_NAMES.values())
DAY_LABELS = tuple(DAY_NAMES.values())
TIME_BANDS = tuple(TIME_BAND_NAMES)

FACT_NOT_NULL = [c for c in models.FACT_COLUMNS if c not in {"year", "month", "day_of_week", "is_holiday", "is_workingday"}]


def rental_checks() -> list[C.Check]:
    """The 49 tests, in declaration order."""
    out = [C.Check("raw", "instant", "unique")]
    out += [C.Check("raw", c, "not_null") for c in ("instant", "dteday", "cnt")]
    out.append(C.Check("staging", "record_id", "unique"))
    out += [C.Check("staging", c, "not_null") for c in models.STAGING_COLUMNS[:10]]
    out += [
        C.Check("staging", "season_id", "accepted_values", ALLOWED_SEASON_IDS),
        C.Check("staging", "month", "accepted_values", ALLOWED_MONTHS),
        C.Check("staging", "hour", "accepted_values", ALLOWED_HOURS),
        C.Check("staging", "day_of_week", "accepted_values", ALLOWED_WEEKDAYS),
        C.Check("staging", "weather_id", "accepted_values", ALLOWED_WEATHER_IDS),
    ]
    out.append(C.Check("dim", "weather_id", "unique"))
    out += [C.Check("dim", c, "not_null") for c in models.DIM_COLUMNS]
    out.append(C.Check("dim", "weather_id", "accepted_values", ALLOWED_WEATHER_IDS))
    out.append(C.Check("fact", "record_id", "unique"))
    out += [C.Check("fact", c, "not_null") for c in FACT_NOT_NULL]
    out += [
        C.Check("fact", "hour", "accepted_values", ALLOWED_HOURS),
        C.Check("fact", "season_id", "accepted_values", ALLOWED_SEASON_IDS),
        C.Check("fact", "weather_id", "accepted_values", ALLOWED_WEATHER_IDS),
        C.Check("fact", "season_name", "accepted_values", SEASON_LABELS),
        C.Check("fact", "time_of_day", "accepted_values", TIME_BANDS),
        C.Check("fact", "day_name", "accepted_values", DAY_LABELS),
    ]
    out += [C.Check("fact", c, "expression", expression=">= 0") for c in ("casual_users", "registered_users", "total_rentals")]
    return out


# Raw columns under their staging names: staging and fact rows are raw rows one to one.
RAW_AS_STAGING = {"instant": "record_id", "dteday": "date", "cnt": "total_rentals"}
ROW_RELATIONS = ("raw", "staging", "fact")


def _shared_rows(raw: DataFrame):
    """One wide frame carrying every raw, staging and fact column, the checks on it, and the
    map from each original ``(relation, column, test)`` to its column in the wide frame.

    Row-level tests of the three relations then run as one aggregation over one scan, and
    tests that coincide (``hour`` in staging and in fact, say) are computed once.
    """
    stg = models.stage_rentals(raw)
    fact = models.fact_hourly_rentals(stg)
    labels = [c for c in fact.columns if c not in stg.columns]
    wide = models.add_labels(stg).select(*stg.columns, *labels)
    mapped, seen, mapping = [], {}, []
    for chk in rental_checks():
        if chk.relation not in ROW_RELATIONS or chk.test == "unique":
            continue
        column = RAW_AS_STAGING.get(chk.column, chk.column) if chk.relation == "raw" else chk.column
        key = (column, chk.test)
        if key in seen:
            assert seen[key] == (chk.values, chk.expression), key
        else:
            seen[key] = (chk.values, chk.expression)
            mapped.append(C.Check("rows", column, chk.test, chk.values, chk.expression))
        mapping.append((chk.relation, chk.column, chk.test, column))
    spark = raw.sparkSession
    # The map has one row per declared test (a fixed, small list), so it is broadcast.
    mapping_df = F.broadcast(spark.createDataFrame(
        mapping, "relation string, column_name string, test string, wide_column string"))
    return wide, mapped, mapping_df


def _remap(results: DataFrame, mapping_df: DataFrame) -> DataFrame:
    return mapping_df.join(
        results.drop("relation").withColumnRenamed("column_name", "wide_column"), ["wide_column", "test"], "inner"
    ).drop("wide_column")


def _dim_and_unique(raw: DataFrame):
    stg = models.stage_rentals(raw)
    dim_checks = [c for c in rental_checks() if c.relation == "dim"]
    unique_checks = [c for c in rental_checks() if c.relation in ROW_RELATIONS and c.test == "unique"]
    record_dups = C.duplicated_values(raw, "instant")
    shared = {(c.relation, c.column): record_dups for c in unique_checks}
    relations = {"dim": models.dim_weather(stg), "raw": raw, "staging": stg, "fact": models.fact_hourly_rentals(stg)}
    return relations, dim_checks + unique_checks, shared


def _ordered(df: DataFrame) -> DataFrame:
    order = {(c.relation, c.column, c.test): i for i, c in enumerate(rental_checks())}
    spark = df.sparkSession
    positions = F.broadcast(spark.createDataFrame(
        [(r, c, t, i) for (r, c, t), i in order.items()], "relation string, column_name string, test string, position int"))
    return df.join(positions, ["relation", "column_name", "test"]).orderBy("position").drop("position")


def _stored_relations(raw: DataFrame, stored: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {"raw": raw, "staging": models.stage_rentals(raw), **stored}


def run_data_tests(raw: DataFrame, stored: dict[str, DataFrame] | None = None) -> DataFrame:
    """One row per data test: relation, column, test, failures and whether it passed.

    ``stored`` has the written ``dim`` and ``fact``, which are then tested as they are.  Without it, the
    models are tested as ``raw`` would build them.
    """
    if stored:
        return _ordered(C.run_checks(_stored_relations(raw, stored), rental_checks()))
    wide, mapped, mapping_df = _shared_rows(raw)
    row_level = _remap(C.run_checks({"rows": wide}, mapped), mapping_df)
    relations, others, shared = _dim_and_unique(raw)
    rest = C.run_checks(relations, others, shared)
    return _ordered(row_level.select(*rest.columns).unionByName(rest))


def test_failures(raw: DataFrame, stored: dict[str, DataFrame] | None = None) -> DataFrame:
    """The offending values and rows of each failing data test; ``stored`` as in `run_data_tests`."""
    if stored:
        return C.check_failures(_stored_relations(raw, stored), rental_checks())
    wide, mapped, mapping_df = _shared_rows(raw)
    row_level = _remap(C.check_failures({"rows": wide}, mapped), mapping_df)
    relations, others, shared = _dim_and_unique(raw)
    rest = C.check_failures(relations, others, shared)
    return row_level.select(*rest.columns).unionByName(rest)


def store_failures(failures: DataFrame, path: str) -> str:
    """Publish failures as a new version of the table at ``path``, partitioned by test."""
    return overwrite_table(failures, path, partition_by=["test"])


def null_counts(raw: DataFrame) -> DataFrame:
    return C.null_counts(raw)


def range_violations(raw: DataFrame) -> DataFrame:
    return C.range_violations(raw, RAW_RANGES)


def duplicate_record_indexes(raw: DataFrame) -> DataFrame:
    return C.duplicate_keys(raw, "instant")


def null_date_rows(raw: DataFrame) -> DataFrame:
    return raw.where(F.col("dteday").isNull())


def unaccepted_labels(fact: DataFrame) -> DataFrame:
    return C.values_outside(
        fact, {"season_name": list(SEASON_LABELS), "day_name": list(DAY_LABELS), "time_of_day": list(TIME_BANDS)}
    )


def negative_count_rows(fact: DataFrame) -> DataFrame:
    return C.negative_rows(fact, "record_id", ["casual_users", "registered_users", "total_rentals"])


def _duck_list(values) -> str:
    return ", ".join(f"'{v}'" if isinstance(v, str) else str(v) for v in values)


def _data_tests_sql() -> str:
    """DuckDB statement of the 49 results (built from the same declarations)."""
    rel_sql = {"raw": "rental_hours", "staging": "stg", "dim": "dim", "fact": "fct"}
    parts = []
    for chk in rental_checks():
        src, col = rel_sql[chk.relation], chk.column
        if chk.test == "unique":
            q = f"select count(*) from (select {col} from {src} where {col} is not null group by {col} having count(*) > 1)"
        elif chk.test == "not_null":
            q = f"select count(*) from {src} where {col} is null"
        elif chk.test == "accepted_values":
            q = f"select count(distinct {col}) from {src} where {col} not in ({_duck_list(chk.values)})"
        else:
            q = f"select count(*) from {src} where not coalesce({col} {chk.expression}, true)"
        parts.append(
            f"select '{chk.relation}' as relation, '{col}' as column_name, '{chk.test}' as test, ({q}) as failures"
        )
    return MODELS_SQL + ", results as (" + "\nunion all\n".join(parts) + ")\nselect *, failures = 0 as passed from results"


RUN_DATA_TESTS_SQL = _data_tests_sql()

NULL_COUNTS_SQL = """
unpivot (select count(*) - count(instant) as instant, count(*) - count(dteday) as dteday,
   count(*) - count(season) as season, count(*) - count(yr) as yr, count(*) - count(mnth) as mnth,
   count(*) - count(hr) as hr, count(*) - count(holiday) as holiday, count(*) - count(weekday) as weekday,
   count(*) - count(workingday) as workingday, count(*) - count(weathersit) as weathersit,
   count(*) - count(temp) as temp, count(*) - count(atemp) as atemp, count(*) - count(hum) as hum,
   count(*) - count(windspeed) as windspeed, count(*) - count(casual) as casual,
   count(*) - count(registered) as registered, count(*) - count(cnt) as cnt,
   count(*) - count(loaded_at) as loaded_at from rental_hours)
on columns(*) into name column_name value null_count
"""
NULL_COUNTS_SQL = "select column_name, null_count from (" + NULL_COUNTS_SQL + ") where null_count > 0"

RANGE_VIOLATIONS_SQL = """
select 'season' as column_name, count(*) filter (where not coalesce(season between 1 and 4, false)) as violations from rental_hours
union all
select 'hr', count(*) filter (where not coalesce(hr between 0 and 23, false)) from rental_hours
union all
select 'weathersit', count(*) filter (where not coalesce(weathersit between 1 and 4, false)) from rental_hours
"""

DUPLICATE_RECORD_INDEXES_SQL = """
select instant, count(*) as occurrences,
       count(distinct (instant, dteday, season, yr, mnth, hr, holiday, weekday, workingday, weathersit,
                       temp, atemp, hum, windspeed, casual, registered, cnt, loaded_at)) as distinct_versions
from rental_hours where instant is not null group by instant having count(*) > 1
"""

NULL_DATE_ROWS_SQL = "select * from rental_hours where dteday is null"

UNACCEPTED_LABELS_SQL = MODELS_SQL + f"""
select 'season_name' as column_name, season_name as value, count(*) as rows from fct
  where season_name not in ({_duck_list(SEASON_LABELS)}) group by season_name
union all
select 'day_name', day_name, count(*) from fct where day_name not in ({_duck_list(DAY_LABELS)}) group by day_name
union all
select 'time_of_day', time_of_day, count(*) from fct where time_of_day not in ({_duck_list(TIME_BANDS)}) group by time_of_day
"""

NEGATIVE_COUNT_ROWS_SQL = MODELS_SQL + """
select record_id, 'casual_users' as column_name, casual_users as value from fct where casual_users < 0
union all select record_id, 'registered_users', registered_users from fct where registered_users < 0
union all select record_id, 'total_rentals', total_rentals from fct where total_rentals < 0
"""
