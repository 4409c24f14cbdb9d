"""Writes that are repeated, cut short or appended neither lose nor double rows."""

import os

import pytest
from pyspark.sql import functions as F

from hourwise.jobs import common
from hourwise.jobs.loads import feed_files, feed_lines
from hourwise.operators import stats
from hourwise.plans import daily_elt, loads
from hourwise.sources import feed, tables
from hourwise.streaming import jobs as streams

HEADER = ",".join(feed.RAW_NAMES)
# A made-up record.
RECORD = "1,2011-01-01,1,0,1,0,0,6,0,1,0.24,0.2879,0.81,0,3,13,16"


def test_append_keeps_the_rows_of_a_plain_table(spark, workdir):
    path = workdir + "/plain"
    spark.range(3).write.parquet(path)
    tables.append_to_table(spark.range(3, 4), path)
    assert sorted(r.id for r in tables.read_path(spark, path).collect()) == [0, 1, 2, 3]


def test_a_batch_cut_short_is_written_once(spark, workdir):
    root = workdir + "/sink"
    folder = streams.batch_folder(root, 0)
    schema = spark.range(1).schema
    # What a writer leaves behind that died while its files were being committed.
    spark.range(5).write.parquet(folder + "/v=00000000000000000001-dead")
    os.remove(folder + "/v=00000000000000000001-dead/_SUCCESS")
    os.makedirs(streams.batch_folder(root, 1) + "/v=00000000000000000002-dead/_temporary")
    assert streams.read_batches(spark, root, schema).count() == 0
    for _ in range(2):
        tables.write_once(spark.range(5), folder)
    assert sorted(r.id for r in streams.read_batches(spark, root, schema).collect()) == [0, 1, 2, 3, 4]


def test_landing_file_with_a_space_in_its_name(spark, workdir):
    landing = workdir + "/landing"
    os.makedirs(landing)
    for name, header in (("a b.csv", HEADER), ("c d.csv", HEADER.upper())):
        with open(f"{landing}/{name}", "w") as file:
            file.write(f"{header}\n{RECORD}\n")
    streams.ingest_dropped_files_stream(spark, landing, workdir + "/raw", workdir + "/log", workdir + "/ck")
    log = {os.path.basename(r.file_name): (r.passed, r.records_loaded) for r in streams.load_log(spark, workdir + "/log").collect()}
    assert log == {"a%20b.csv": (True, 1), "c%20d.csv": (False, 0)}
    assert streams.loaded_rows(spark, workdir + "/raw").count() == 1


def test_daily_run_that_failed_before_its_log_loads_once(spark, odd_dir, workdir):
    house = daily_elt.Warehouse(workdir)
    common.raw_table(spark, odd_dir).limit(7).write.parquet(daily_elt.run_folder(house, "unlogged"))
    assert daily_elt.loaded_rows(spark, house).count() == 0
    report = daily_elt.daily_elt(common.raw_table(spark, odd_dir), feed_lines(spark, odd_dir), feed_files(spark, odd_dir), house,
                                 "2013-01-01", raise_on_failure=False)
    assert daily_elt.loaded_rows(spark, house).count() == report.where("step = 'load'").first().rows > 0


@pytest.mark.parametrize("third", ["a + 1", "2 * a - b", "0"])
def test_r_squared_of_dependent_features(spark, third):
    rows = spark.range(40).selectExpr("id * 1.0 AS a", "(id * id) % 7 * 1.0 AS b").selectExpr("*", f"double({third}) AS c", "3 * a - b + 2 AS y")
    fit = stats.ols(rows, "y", ["a", "b", "c"]).first()
    assert fit.intercept is None and fit.coef_a is None
    assert fit.r_squared == pytest.approx(1.0)


@pytest.mark.parametrize("texts,kind", [(["9" * 20, "12345678901234567891"], "decimal(38,0)"), (["9" * 50, "12345678901234567891"], "string")])
def test_long_integers_keep_their_values(spark, texts, kind):
    rows = [(0, "f", 1, HEADER)] + [(i + 1, "f", i + 2, RECORD.replace("1,", t + ",", 1)) for i, t in enumerate(texts)]
    lines = spark.createDataFrame(rows, "line_id long, file_name string, line_no long, line string")
    assert loads.inferred_types(lines).where("column_name = 'instant'").first().inferred_type == kind
    assert {str(r.instant) for r in loads.read_with_inferred_types(lines).collect()} == set(texts)


def test_no_exchange_gathers_a_file(spark, workdir):
    # Broadcasts off, as for a manifest too large for them; one file holds most of the lines.
    lines = spark.range(30_000).selectExpr("id AS line_id", "concat('f', if(id < 20000, 0, id % 3000)) AS file_name", "id AS line_no",
                                           f"if(id < 3000, '{HEADER}', '{RECORD}') AS line")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        parsed = feed.parsed_records(lines)
        joined = loads.join_files(parsed, lines.select("file_name").distinct())
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" not in plan
        assert all("_share" in x or "line_no" in x for x in plan.splitlines() if "Exchange hashpartitioning(file_name" in x)
        assert joined.count() == 30_000 - lines.select("file_name").distinct().count()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
