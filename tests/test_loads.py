import gzip
import os

import pytest
from pyspark.sql import functions as F

from hourwise.jobs import loads as jobs
from hourwise.operators.joins import materialize
from hourwise.plans import loads, senders
from hourwise.sources import feed
from hourwise.sources.tables import read_path
from tests.duckdb_compare import assert_same

CASES = [
    ("parse_feed_lines", loads.PARSE_FEED_LINES_SQL),
    ("load_error_report", loads.LOAD_ERROR_REPORT_SQL),
    ("load_files_skip_bad_rows", loads.LOAD_FILES_SKIP_BAD_ROWS_SQL),
    ("reload_raw_full_refresh", loads.RELOAD_RAW_FULL_REFRESH_SQL),
    ("load_files_strict", loads.LOAD_FILES_STRICT_SQL),
    ("missing_header_columns", loads.MISSING_HEADER_COLUMNS_SQL),
    ("manifest_reconciliation", loads.MANIFEST_RECONCILIATION_SQL),
    ("load_reconciliation", loads.LOAD_RECONCILIATION_SQL),
    ("validate_raw_files", loads.VALIDATE_RAW_FILES_SQL),
    ("prepare_load_extract", loads.PREPARE_LOAD_EXTRACT_SQL),
    ("dedupe_raw_hours", loads.DEDUPE_RAW_HOURS_SQL),
    ("upsert_feed_into_raw", loads.UPSERT_FEED_INTO_RAW_SQL),
    ("late_loads", loads.LATE_LOADS_SQL),
    ("sender_reading_bias", senders.SENDER_READING_BIAS_SQL),
    ("sender_feed_quality", loads.SENDER_FEED_QUALITY_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("where", ["odd", "sf0.01"])
def test_load_matches_sql(spark, name, sql, where, odd_dir, mid_dir):
    tables_dir = odd_dir if where == "odd" else mid_dir
    assert_same(getattr(jobs, name)(spark, tables_dir), sql, tables_dir)


def _lines(spark, rows):
    # Made-up feed lines for the test: one file with a header and deliberately broken records.
    return spark.createDataFrame(
        [(i, "drops/f.csv", i + 1, line) for i, line in enumerate(rows)],
        "line_id long, file_name string, line_no long, line string",
    )


HEADER = "instant,dteday,season,yr,mnth,hr,holiday,weekday,workingday,weathersit,temp,atemp,hum,windspeed,casual,registered,cnt"
GOOD = "1,2011-01-01,1,0,1,0,0,6,0,1,0.24,0.2879,0.81,0,3,13,16"


def test_field_rules(spark):
    rows = [
        HEADER,
        GOOD + "\r",
        "2,2011-01-01,1,0,1",                       # short: padded
        GOOD.replace("1,2011", "3,2011") + ",x,y",  # long: truncated
        "4,2011-01-01,1,0,1,1,0,6,0,1,N/A,0.2879,0.81,0,3,13,16",  # null token
        "5,2011-01-01,x,0,1,1,0,6,0,1,0.2,0.2879,0.81,0,3,13,16",  # bad integer
        "6,2011-02-30,1,0,1,1,0,6,0,1,0.2,0.2879,0.81,0,3,13,NA",  # bad date and NA
        ' "7" ,2011-01-01,1.0,0,1,1,0,6,0,1,\t0.2,0.2879,0.81,0,3,13,16',
        "",
    ]
    got = {r.line_no: r for r in feed.parse_feed_lines(_lines(spark, rows)).collect()}
    assert set(got) == {2, 3, 4, 5, 6, 7, 8}
    assert got[2].cnt == 16 and got[2].bad_fields == 0 and got[2].field_count == 17
    assert got[3].field_count == 5 and got[3].temp is None and got[3].bad_fields == 0
    assert got[4].field_count == 19 and got[4].cnt == 16
    assert got[5].temp is None and got[5].bad_fields == 0
    assert got[6].season is None and got[6].bad_fields == 1
    assert got[7].dteday is None and got[7].cnt is None and got[7].bad_fields == 2
    assert got[8].instant == 7 and got[8].season == 1 and got[8].temp == 0.2 and got[8].bad_fields == 0


def test_writing_loads(spark, workdir):
    rows = [HEADER, GOOD, "5,2011-01-01,x,0,1,1,0,6,0,1,0.2,0.2879,0.81,0,3,13,16"]
    lines = _lines(spark, rows).unionByName(
        _lines(spark, [HEADER, GOOD]).withColumn("file_name", F.lit("drops/g.csv")))
    raw = workdir + "/raw"
    appended = loads.load_skip_bad_rows(lines, raw, "2013-01-01 00:00:00")
    assert appended.count() == 2 and read_path(spark, raw).count() == 2
    status = {r.file_name: r.loaded for r in loads.load_strict(lines, raw, "2013-01-02", workdir + "/errors").collect()}
    assert status == {"drops/f.csv": False, "drops/g.csv": True}
    assert read_path(spark, raw).count() == 3
    assert spark.read.parquet(workdir + "/errors").count() == 1
    loads.reload_full_refresh(lines, raw, "2013-01-03")
    again = read_path(spark, raw)
    assert again.count() == 3 and again.select("loaded_at").distinct().count() == 1


def test_read_plain_and_gzip_files(spark, workdir):
    os.makedirs(workdir + "/drops", exist_ok=True)
    with open(workdir + "/drops/a.csv", "w") as f:
        f.write("\n".join([HEADER, GOOD, GOOD.replace("1,2011", "2,2011")]) + "\n")
    with gzip.open(workdir + "/drops/b.csv.gz", "wt") as f:
        f.write("\n".join([HEADER, GOOD.replace("1,2011", "9,2011")]) + "\n")
    recs = feed.read_csv_records(spark, [workdir + "/drops/a.csv", workdir + "/drops/b.csv.gz"]).collect()
    assert sorted(r.instant for r in recs) == [1, 2, 9]
    assert all(r.bad_fields == 0 for r in recs)


def test_extract_is_headerless_iso(spark, workdir):
    rows = [HEADER, GOOD.replace("2011-01-01", "2011/01/05"), GOOD.replace("2011-01-01", "01/06/2011"), "x,bad"]
    summary, extract = loads.prepare_extract(_lines(spark, rows))
    s = summary.collect()[0]
    assert (s.records, s.bad_dates, str(s.earliest_date), str(s.latest_date)) == (3, 1, "2011-01-05", "2011-01-06")
    path = loads.write_extract(extract, workdir + "/extract")
    text = sorted(r.value for r in spark.read.text(path).collect())
    assert text[0].split(",")[1] == "2011-01-05" and not text[0].startswith("instant")


def test_upsert_replay_changes_nothing(spark, odd_dir):
    merged = jobs.upsert_feed_into_raw(spark, odd_dir)
    again = loads.upsert_records(merged, jobs.feed_lines(spark, odd_dir), jobs.feed_files(spark, odd_dir))
    assert sorted(map(tuple, merged.collect()), key=str) == sorted(map(tuple, again.collect()), key=str)


def test_inferred_types(spark, mid_dir):
    types = {r.column_name: r.inferred_type for r in loads.inferred_types(jobs.feed_lines(spark, mid_dir)).collect()}
    assert set(types) == set(feed.RAW_NAMES)
    df = jobs.infer_feed_schema(spark, mid_dir)
    assert df.count() > 0


def test_reconciliation_compares_whole_records(spark):
    # The same record as loaded, with another hour, with an index that isn't there, and one whose reading is null in both.
    without = GOOD.replace("0.2879", "")
    lines = _lines(spark, [HEADER, GOOD, GOOD, GOOD.replace(",1,0,1,0,", ",1,0,1,7,"), "9" + GOOD[1:], "2" + without[1:], "x" + GOOD[1:]])
    lines = lines.union(spark.createDataFrame([(99, "drops/empty.csv", 1, HEADER)], lines.schema))
    raw = loads.full_refresh(_lines(spark, [HEADER, GOOD, GOOD, "2" + without[1:]]), "2013-01-01")
    found = {r.file_name: tuple(r)[1:] for r in loads.load_reconciliation(lines, raw).collect()}
    assert found == {"drops/f.csv": (5, 3, 1, 1), "drops/empty.csv": (0, 0, 0, 0)}


def test_reconciliation_compares_values_not_texts(spark):
    # Made-up records: a negative zero and another notation are the same; a count that moved to the next column isn't.
    stored = [GOOD, "2" + GOOD[1:], "3" + GOOD[1:].replace(",3,13,", ",3,,")]
    sent = [GOOD.replace(",0,3,13", ",-0.0,3,13"), "2" + GOOD[1:].replace("0.24", "2.4e-1"), "3" + GOOD[1:].replace(",3,13,", ",,3,")]
    raw = loads.full_refresh(_lines(spark, [HEADER, *stored]), "2013-01-01")
    found = loads.load_reconciliation(_lines(spark, [HEADER, *sent]), raw)
    assert [tuple(r)[1:] for r in found.collect()] == [(3, 2, 1, 0)]
    assert [tuple(r)[1:] for r in loads.load_reconciliation(_lines(spark, [HEADER, *sent]), raw.limit(0)).collect()] == [(3, 0, 0, 3)]


def test_reconciliation_shuffles_each_side_once(spark, mid_dir, monkeypatch):
    plans = []

    def stored(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df)

    monkeypatch.setattr(loads, "materialize", stored)
    jobs.load_reconciliation(spark, mid_dir)
    joined = [p for p in plans if "SortMergeJoin" in p]
    assert [p.count("Exchange hashpartitioning") for p in joined] == [2]
