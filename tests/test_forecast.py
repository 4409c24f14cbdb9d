import math

import pytest

from hourwise.jobs import analysis, common
from hourwise.plans import forecast, loads


@pytest.mark.parametrize("where", ["sf0.001", "odd", "sf0.01"])
def test_forecast_beats_the_mean(spark, where, small_dir, odd_dir, mid_dir, workdir):
    tables_dir = {"sf0.001": small_dir, "odd": odd_dir, "sf0.01": mid_dir}[where]
    found = analysis.forecast_hourly_demand(spark, tables_dir, model_path=workdir + "/model", error_path=workdir + "/error")
    rows = found.collect()
    hours = loads.dedupe_raw(common.raw_table(spark, tables_dir)).where("dteday IS NOT NULL AND cnt IS NOT NULL").collect()
    later = {r.instant: r for r in hours if str(r.dteday) >= "2012-12-01"}
    assert {r.record_id: (r.date, r.hour, r.total_rentals) for r in rows} == {i: (r.dteday, r.hr, r.cnt) for i, r in later.items()}
    earlier = [r.cnt for r in hours if r.instant not in later]
    mean = sum(earlier) / len(earlier)
    error = sum(abs(r.predicted_rentals - r.total_rentals) for r in rows) / len(rows)
    of_mean = sum(abs(mean - r.total_rentals) for r in rows) / len(rows)
    assert error <= 0.3 * of_mean
    [report] = spark.read.json(workdir + "/error").collect()
    assert (report.hours, report.mean_error, report.mean_error_of_mean) == (len(rows), pytest.approx(error), pytest.approx(of_mean))


def test_counts_do_not_change_predictions(spark, mid_dir, workdir):
    rows = common.raw_table(spark, mid_dir).where("dteday IS NOT NULL")
    model = forecast.fit_demand(rows.where("dteday < '2012-12-01'"))
    model.write().save(workdir + "/model")
    later = rows.where("dteday >= '2012-12-01'")
    other = later.selectExpr("* EXCEPT (casual, registered, cnt, loaded_at)", "7L AS cnt", "9L AS casual", "NULL AS registered", "NULL AS loaded_at")
    values = [sorted((r.record_id, r.predicted_rentals) for r in forecast.predict_demand(m, x).collect())
              for m, x in [(model, later), (forecast.load_model(workdir + "/model"), other)]]
    assert values[0] == values[1]


def test_unusual_readings_are_predicted(spark, small_dir):
    rows = common.raw_table(spark, small_dir)
    model = forecast.fit_demand(rows)
    # Made-up readings and codes that no sensor sends.
    odd = spark.sql("""
        SELECT 1L AS instant, date'2012-12-25' AS dteday, season, 5 AS yr, hr, workingday, 9 AS weathersit, temp, temp AS hum, NULL AS windspeed, 3L AS cnt
        FROM VALUES (NULL, NULL, NULL, NULL), (5, 24, 2, double('NaN')), (1, -1, NULL, double('Infinity')), (0, 99, 1, -1e300D) AS t(season, hr, workingday, temp)""")
    values = [r.predicted_rentals for r in forecast.predict_demand(model, odd).collect()]
    assert len(values) == 4 and all(math.isfinite(v) and v >= 0 for v in values)
    with pytest.raises(ValueError):
        forecast.fit_demand(rows.where("cnt IS NULL"))
