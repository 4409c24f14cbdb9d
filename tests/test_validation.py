import pytest
from pyspark.sql import functions as F

from hourwise.jobs import common
from hourwise.jobs import validation as jobs
from hourwise.plans import data_tests, models
from tests.duckdb_compare import assert_same, duck_rows

CASES = [
    ("run_data_tests", data_tests.RUN_DATA_TESTS_SQL),
    ("null_counts", data_tests.NULL_COUNTS_SQL),
    ("range_violations", data_tests.RANGE_VIOLATIONS_SQL),
    ("duplicate_record_indexes", data_tests.DUPLICATE_RECORD_INDEXES_SQL),
    ("null_date_rows", data_tests.NULL_DATE_ROWS_SQL),
    ("unaccepted_labels", data_tests.UNACCEPTED_LABELS_SQL),
    ("negative_count_rows", data_tests.NEGATIVE_COUNT_ROWS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("where", ["odd", "sf0.01"])
def test_validator_matches_sql(spark, name, sql, where, odd_dir, mid_dir):
    tables_dir = odd_dir if where == "odd" else mid_dir
    assert_same(getattr(jobs, name)(spark, tables_dir), sql, tables_dir)


def test_suite_has_49_tests(spark, odd_dir):
    results = jobs.run_data_tests(spark, odd_dir).collect()
    assert len(results) == 49
    per_relation = {}
    for r in results:
        per_relation[r.relation] = per_relation.get(r.relation, 0) + 1
    assert per_relation == {"raw": 4, "staging": 16, "dim": 8, "fact": 21}


def test_stored_failures_add_up(spark, odd_dir, workdir):
    results = {(r.relation, r.column_name, r.test): r.failures for r in jobs.run_data_tests(spark, odd_dir).collect()}
    failures = jobs.store_test_failures(spark, odd_dir)
    per_test = {
        (r.relation, r.column_name, r.test): r.n
        for r in failures.groupBy("relation", "column_name", "test").agg(F.count(F.lit(1)).alias("n")).collect()
    }
    for key, n in results.items():
        assert per_test.get(key, 0) == n, key
    path = data_tests.store_failures(failures, workdir + "/failures")
    back = spark.read.parquet(path)
    assert back.count() == failures.count()
    assert "test" in back.columns


def test_approx_distinct_is_close_and_exact_for_small_days(spark, mid_dir):
    got = {(r.scope, r.load_day): (r.rows, r.approx_unique) for r in jobs.approx_distinct_instants(spark, mid_dir).collect()}
    _, rows = duck_rows(
        """select cast(loaded_at at time zone 'UTC' as date) as d, count(*), count(distinct instant)
           from rental_hours group by d
           union all select null, count(*), count(distinct instant) from rental_hours""", mid_dir)
    assert len(rows) == len(got)
    for i, (day, n, exact) in enumerate(rows):
        scope = "all" if i == len(rows) - 1 else "day"
        g_rows, g_est = got[(scope, day)]
        assert g_rows == n
        if exact < 1000:
            assert g_est == exact
        else:
            assert abs(g_est - exact) <= 0.05 * exact


def test_approx_percentiles_within_rank_tolerance(spark, mid_dir):
    import math
    got = {r.hour: r for r in jobs.approx_rental_percentiles(spark, mid_dir).collect()}
    _, rows = duck_rows(
        "select hr, list(cnt order by cnt) from rental_hours where cnt is not null group by hr", mid_dir)
    for hour, values in rows:
        r = got[hour]
        n = len(values)
        assert r.n == n
        for name, q in (("p25", .25), ("p50", .5), ("p75", .75), ("p95", .95)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == getattr(r, name)]
            assert any(abs(rank - target) <= 0.01 * n for rank in ranks), (hour, name)


def test_missing_columns_and_stamp(spark):
    from hourwise.operators.checks import missing_columns
    from hourwise.sources.tables import stamp_loaded_at
    df = spark.createDataFrame([(1, "2011-01-01")], "instant long, dteday string")
    assert [r.column_name for r in missing_columns(df, ["instant", "cnt", "hr"]).collect()] == ["cnt", "hr"]
    stamped = stamp_loaded_at(df, "2013-01-01 00:00:00").collect()[0]
    import datetime as dt
    assert stamped.loaded_at == dt.datetime(2013, 1, 1)


def test_damaged_tables_fail_their_tests(spark, odd_dir):
    raw = common.raw_table(spark, odd_dir)
    stg = models.stage_rentals(raw)
    built = {"dim": models.dim_weather(stg), "fact": models.fact_hourly_rentals(stg)}
    found = [{(r.relation, r.column_name, r.test): r.failures for r in data_tests.run_data_tests(raw, tables).collect()}
             for tables in (None, built, built | {"fact": built["fact"].withColumn("day_name", F.lit("Someday"))})]
    assert found[0] == found[1]
    assert {k for k in found[1] if found[1][k] != found[2][k]} == {k for k in found[1] if k[:2] == ("fact", "day_name")}
