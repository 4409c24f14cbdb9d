import numpy as np
import pytest

from hourwise.jobs import analysis as jobs
from hourwise.operators import stats
from hourwise.plans import analysis
from tests.duckdb_compare import assert_same, duck_rows

CASES = [
    ("describe_measures", analysis.DESCRIBE_MEASURES_SQL, None),
    ("key_statistics", analysis.KEY_STATISTICS_SQL, None),
    ("correlation_matrix", analysis.CORRELATION_MATRIX_SQL, None),
    ("strong_correlations", analysis.STRONG_CORRELATIONS_SQL, None),
    ("weekend_t_test", analysis.WEEKEND_T_TEST_SQL, ["weekend_mean", "weekday_mean", "t_statistic"]),
    ("season_anova", analysis.SEASON_ANOVA_SQL, ["f_statistic", "df_between", "df_within"]),
    ("weather_regression", analysis.WEATHER_REGRESSION_SQL, None),
    ("hourly_weather_regression", analysis.HOURLY_WEATHER_REGRESSION_SQL, None),
    ("iqr_outliers", analysis.IQR_OUTLIERS_SQL, None),
    ("outlier_summary", analysis.OUTLIER_SUMMARY_SQL, None),
]


@pytest.mark.parametrize("name,sql,cols", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("where", ["odd", "sf0.01"])
def test_statistic_matches_sql(spark, name, sql, cols, where, odd_dir, mid_dir):
    tables_dir = odd_dir if where == "odd" else mid_dir
    df = getattr(jobs, name)(spark, tables_dir)
    if cols:
        df = df.select(*cols)
    assert_same(df, sql, tables_dir)


def test_t_test_known_answer(spark):
    df = spark.createDataFrame([(1.0, 1), (2.0, 1), (3.0, 1), (4.0, 0), (5.0, 0), (6.0, 0)], "v double, g int")
    r = stats.two_sample_t_test(df, "v", "g", 1, 0).collect()[0]
    assert r.t_statistic == pytest.approx(-3.674235, abs=1e-6)
    assert r.p_value == pytest.approx(0.021312, abs=1e-6)
    assert r.significant


def test_t_test_undefined_is_null(spark):
    df = spark.createDataFrame([(1.0, 1), (1.0, 1), (1.0, 0)], "v double, g int")
    r = stats.two_sample_t_test(df, "v", "g", 1, 0).collect()[0]
    assert r.t_statistic is None and r.p_value is None and r.significant is False


def test_anova_known_answer(spark):
    rows = [(float(v), s) for s, vals in zip("ABCD", [(1, 2, 3), (4, 5, 6), (7, 8, 9), (10, 11, 12)]) for v in vals]
    df = spark.createDataFrame(rows, "v double, s string")
    r = stats.one_way_anova(df, "v", "s", list("ABCD")).collect()[0]
    assert r.f_statistic == pytest.approx(45.0)
    assert (r.df_between, r.df_within) == (3, 8)
    assert r.p_value == pytest.approx(2.355965e-5, rel=1e-5)


def test_regression_exact_fit(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(50, 3))
    y = 5 + 2 * x[:, 0] - 3 * x[:, 1] + x[:, 2]
    df = spark.createDataFrame([(float(a), float(b), float(c), float(t)) for (a, b, c), t in zip(x, y)],
                               "a double, b double, c double, y double")
    r = stats.ols(df, "y", ["a", "b", "c"]).collect()[0]
    assert [r.intercept, r.coef_a, r.coef_b, r.coef_c, r.r_squared] == pytest.approx([5, 2, -3, 1, 1])


def test_regression_singular_gives_null(spark):
    df = spark.createDataFrame([(float(i), 2.0 * i, 1.0, float(i)) for i in range(10)], "a double, b double, c double, y double")
    r = stats.ols(df, "y", ["a", "b", "c"]).collect()[0]
    assert r.coef_a is None and r.intercept is None


def test_hourly_regression_matches_least_squares(spark, mid_dir):
    r = jobs.hourly_weather_regression(spark, mid_dir).collect()[0]
    _, rows = duck_rows("""select temp * 41, hum * 100, windspeed * 67, cnt from rental_hours
                           where temp is not null and hum is not null and windspeed is not null and cnt is not null""", mid_dir)
    a = np.array(rows, dtype=float)
    X = np.column_stack([np.ones(len(a)), a[:, :3]])
    beta, *_ = np.linalg.lstsq(X, a[:, 3], rcond=None)
    resid = a[:, 3] - X @ beta
    r2 = 1 - resid @ resid / ((a[:, 3] - a[:, 3].mean()) @ (a[:, 3] - a[:, 3].mean()))
    assert [r.intercept, r.coef_temp, r.coef_humidity, r.coef_windspeed, r.r_squared] == pytest.approx([*beta, r2], rel=1e-6)


def test_describe_quartiles(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (4,)], "x long")
    r = stats.describe(df, ["x"]).collect()[0]
    assert (r.q25, r.q50, r.q75) == (1.75, 2.5, 3.25)


def test_constant_column_correlation_is_null(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")
    rows = {(r.var1, r.var2): r.correlation for r in stats.correlation_matrix(df, ["a", "b"]).collect()}
    assert rows[("a", "b")] is None and rows[("a", "a")] == pytest.approx(1.0)


def test_value_on_fence_is_not_outlier(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4, 8.5, 8.6]], "x double")
    fences = stats.iqr_fences(df, "x").collect()[0]
    out = [r.x for r in stats.iqr_outliers(df, "x").collect()]
    assert all(v < fences.lower_bound or v > fences.upper_bound for v in out)


def test_insights_and_report(spark, odd_dir, workdir):
    ins = jobs.analysis_insights(spark, odd_dir).collect()
    assert len(ins) == 1
    manifest = {r.output: r.rows for r in jobs.statistical_analysis_report(spark, odd_dir, workdir + "/stats").collect()}
    assert set(manifest) == {"descriptive_statistics", "correlation_matrix", "hourly_profile", "weekday_profile",
                             "outliers", "insights"}
    assert manifest["correlation_matrix"] == 49 and manifest["weekday_profile"] == 7
    back = spark.read.option("header", True).csv(workdir + "/stats/correlation_matrix")
    assert back.count() == 49
