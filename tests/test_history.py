import datetime as dt

import pytest

from hourwise.jobs import common, loads
from hourwise.operators.sketches import frequent_values
from hourwise.plans import history
from hourwise.plans.loads import dedupe_raw
from hourwise.schema import RAW_TABLE_SCHEMA
from tests.duckdb_compare import assert_same


@pytest.mark.parametrize("where", ["odd", "sf0.01"])
def test_history_matches_sql(spark, where, odd_dir, mid_dir):
    tables_dir = odd_dir if where == "odd" else mid_dir
    found = loads.snapshot_record_history(spark, tables_dir)
    assert_same(found, history.RECORD_HISTORY_SQL, tables_dir)
    current = found.where("is_current").drop("version", "valid_from", "valid_to", "is_current")
    chosen = dedupe_raw(common.raw_table(spark, tables_dir)).select(current.columns)
    assert current.exceptAll(chosen).isEmpty() and chosen.exceptAll(current).isEmpty()


def _raw(spark, rows):
    empty = dict.fromkeys(RAW_TABLE_SCHEMA.names)
    return spark.createDataFrame([tuple((empty | dict(zip(("instant", "cnt", "loaded_at"), r))).values()) for r in rows], RAW_TABLE_SCHEMA)


def test_versions_stay_and_none_is_added_twice(spark, workdir):
    # Made-up deliveries of one record: a repeat, a correction, and the older value again.
    day = lambda n: dt.datetime(2012, 1, n)
    first = _raw(spark, [(1, 5, None), (1, 5, day(1)), (1, 7, day(2)), (1, 7, day(2)), (1, 5, day(3))])
    expected = [(1, 5, None, day(2), False), (2, 7, day(2), day(3), False), (3, 5, day(3), None, True)]
    read = lambda df: [tuple(r) for r in df.orderBy("version").select("version", "cnt", "valid_from", "valid_to", "is_current").collect()]
    assert read(history.update_history(first, workdir)) == expected
    assert read(history.update_history(first, workdir)) == expected
    later = _raw(spark, [(1, 9, day(4))])  # the raw table was rebuilt and has only the newest row
    assert read(history.update_history(later, workdir)) == expected[:2] + [(3, 5, day(3), day(4), False), (4, 9, day(4), None, True)]


def test_rows_are_shuffled_once(spark, mid_dir):
    plan = history.record_history(common.raw_table(spark, mid_dir))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_a_record_with_much_of_the_table(spark):
    # Made-up deliveries: record 1 comes 500 times with four load times, one of them null, the others once each.
    day = lambda n: dt.datetime(2012, 1, n) if n else None
    rows = [(1, n % 7, day(n % 4)) for n in range(500)] + [(n, None, None) for n in range(2, 2002)] + [(None, 5, day(1))]
    raw = _raw(spark, rows)
    assert frequent_values(raw, "instant") == [1]
    found = history.record_history(raw)
    assert [tuple(r) for r in found.where("instant = 1").orderBy("version").select("cnt", "valid_from").collect()] == [(6, None)]
    assert found.where("instant > 1 and cnt is null and valid_from is null and is_current").count() == 2000
    assert found.count() == 2001
    assert frequent_values(raw.where("instant > 1"), "instant") == []
    assert history.record_history(raw.limit(0)).isEmpty()
