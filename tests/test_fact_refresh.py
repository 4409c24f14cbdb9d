import datetime as dt
import os

import pytest

from hourwise.jobs import common, reports, runs
from hourwise.plans import fact_refresh
from hourwise.plans.reports import HOURLY_TRENDS_RANGE_SQL
from hourwise.sources.days import read_days, replace_days
from hourwise.sources.tables import latest_version, overwrite_table, read_path, retire_versions
from tests.duckdb_compare import assert_same

SINCE = "2012-12-01 00:00:00"


def _files(path):
    """When each data file was written, by day."""
    found = {}
    for folder, _, names in os.walk(path):
        day = os.path.basename(folder)
        if day.startswith("date="):
            found.setdefault(day, {}).update({os.path.join(folder, n): os.stat(os.path.join(folder, n)).st_mtime_ns for n in names})
    return found


def _same_rows(a, b):
    assert a.columns == b.columns and a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.fixture
def small_raw(spark, odd_dir):
    """Raw rows of a few months, with nulls, repeats and late loads."""
    return common.raw_table(spark, odd_dir).where("dteday IS NULL OR dteday > '2012-10-15'").cache()


def test_refresh_equals_a_full_build(spark, small_raw, workdir):
    path, is_new = workdir + "/fact", f"loaded_at >= '{SINCE}'"
    fact_refresh.ensure_fact(small_raw.where(f"NOT coalesce({is_new}, false)"), path)
    before = _files(path)
    changed = fact_refresh.refresh_fact(small_raw, path, SINCE).collect()
    _same_rows(fact_refresh.read_fact(small_raw, path), common.models.fact_hourly_rentals(common.models.stage_rentals(small_raw)))
    days = {f"date={r.date or '__HIVE_DEFAULT_PARTITION__'}" for r in changed}
    after = _files(path)
    assert 0 < len(days) < len(after)
    assert all(after[day] == files for day, files in before.items() if day not in days)
    again = fact_refresh.refresh_fact(small_raw, path, SINCE).collect()
    assert {r.date: (r.rows_before + r.rows_added, 0, r.rentals_after, r.rentals_after) for r in changed} == {
        r.date: (r.rows_before, r.rows_added, r.rentals_before, r.rentals_after) for r in again}
    _same_rows(fact_refresh.read_fact(small_raw, path), common.models.fact_hourly_rentals(common.models.stage_rentals(small_raw)))


def test_refresh_reports_changed_days(spark, mid_dir):
    assert_same(runs.refresh_fact_incrementally(spark, mid_dir), fact_refresh.FACT_REFRESH_SQL.format(since="2012-12-01"), mid_dir)


def test_range_reads_only_its_days(spark, small_raw, workdir):
    path = workdir + "/fact"
    fact_refresh.ensure_fact(small_raw, path)
    rows = fact_refresh.read_fact(small_raw, path, dt.date(2012, 11, 3), dt.date(2012, 11, 5))
    assert {os.path.basename(os.path.dirname(f)) for f in rows.inputFiles()} == {f"date=2012-11-0{d}" for d in (3, 4, 5)}
    assert fact_refresh.read_fact(small_raw, path, dt.date(2012, 11, 5), dt.date(2012, 11, 3)).isEmpty()


def test_trends_of_a_range(spark, odd_dir, workdir):
    fact, trends = workdir + "/fact", {}
    for first, last in [("2012-01-01", "2012-01-20"), ("2012-01-21", "2012-02-10"), ("2012-01-01", "2012-02-10")]:
        trends[first, last] = reports.hourly_trends_range(spark, odd_dir, first, last, fact, f"{workdir}/{first}-{last}")
        assert_same(trends[first, last], HOURLY_TRENDS_RANGE_SQL.format(first_day=first, last_day=last), odd_dir)
    one, two, both = trends.values()
    _same_rows(one.union(two), both)
    days = [r.date for r in both.collect()]
    assert days == sorted(days)


def test_unfinished_update_is_not_read(spark, workdir):
    rows = spark.createDataFrame([(1, dt.date(2012, 1, 1)), (2, dt.date(2012, 1, 2)), (3, None)], "n int, date date")
    replace_days(rows, workdir)
    update = replace_days(rows.where("n = 2").withColumn("n", rows.n * 10), workdir)
    assert sorted(r.n for r in read_days(spark, workdir, rows.schema).collect()) == [1, 3, 20]
    os.remove(update + "/_SUCCESS")
    assert sorted(r.n for r in read_days(spark, workdir, rows.schema).collect()) == [1, 2, 3]


def test_only_superseded_versions_are_retired(spark, workdir):
    rows = spark.range(5)
    old = overwrite_table(rows.limit(1), workdir)
    os.makedirs(workdir + "/v=0-elsewhere")  # as another process would leave it
    newest = overwrite_table(rows, workdir)
    unfinished = overwrite_table(rows.limit(2), workdir)
    os.remove(unfinished + "/_SUCCESS")
    found = [(r.folder, r.row_count, r.kept) for r in retire_versions(spark, workdir).collect()]
    assert found == [(workdir + "/v=0-elsewhere", None, True), (old, 1, False), (newest, 5, True), (unfinished, None, True)]
    assert latest_version(spark, workdir) == newest and read_path(spark, workdir).count() == 5
    assert not os.path.exists(old) and os.path.exists(unfinished)
    assert all(r.kept for r in retire_versions(spark, workdir).collect())
