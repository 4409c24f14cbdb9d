"""Statistics as Spark aggregations.

Every test and fit reduces the data to a handful of moments in one distributed
aggregation (counts, means, variances, covariances, exact percentiles); the closed-form
finish then runs on that one-row result inside the same plan.  P-values use the
regularized incomplete beta function of Apache Commons Math, which ships with Spark,
through ``try_reflect``; no row ever reaches the Spark driver.

Undefined results (empty groups, zero variance, a singular design) are NULL, never an
error or NaN.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BETA_CLASS = "org.apache.commons.math3.special.Beta"


def regularized_beta(x: Column, a: Column, b: Column) -> Column:
    """I_x(a, b); NULL when any argument is NULL or the evaluation fails."""
    value = F.try_reflect(F.lit(BETA_CLASS), F.lit("regularizedBeta"),
                          x.cast("double"), a.cast("double"), b.cast("double"))
    return F.when(x.isNotNull() & a.isNotNull() & b.isNotNull(), value.cast("double"))


def student_t_two_sided_p(t: Column, dof: Column) -> Column:
    """Two-sided p-value of Student's t with ``dof`` degrees of freedom."""
    return regularized_beta(dof / (dof + t * t), dof / 2.0, F.lit(0.5))


def f_upper_tail_p(f: Column, d1: Column, d2: Column) -> Column:
    """P(F > f) for the F distribution with (d1, d2) degrees of freedom."""
    return regularized_beta(d2 / (d2 + d1 * f), d2 / 2.0, d1 / 2.0)


# --------------------------------------------------------------------------- describe


def describe(df: DataFrame, columns: list[str]) -> DataFrame:
    """Count, mean, sample deviation, min, linear-interpolated quartiles and max per column.

    One aggregation.  Quartiles are exact (Spark's ``percentile`` keeps a count per
    distinct value, which is small for counts and category means).
    """
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"{c}__count"), F.avg(x).alias(f"{c}__mean"), F.stddev_samp(x).alias(f"{c}__std"),
            F.min(x).alias(f"{c}__min"), F.percentile(x, [0.25, 0.5, 0.75]).alias(f"{c}__q"),
            F.max(x).alias(f"{c}__max"),
        ]
    entries = [
        F.struct(
            F.lit(c).alias("variable"), F.col(f"{c}__count").alias("count"), F.col(f"{c}__mean").alias("mean"),
            F.col(f"{c}__std").alias("std"), F.col(f"{c}__min").alias("min"),
            F.col(f"{c}__q")[0].alias("q25"), F.col(f"{c}__q")[1].alias("q50"), F.col(f"{c}__q")[2].alias("q75"),
            F.col(f"{c}__max").alias("max"),
        )
        for c in columns
    ]
    return df.agg(*aggs).select(F.inline(F.array(*entries)))


def key_statistics(df: DataFrame, column: str) -> DataFrame:
    """Mean, median, sample standard deviation and 95th percentile of one column."""
    x = F.col(column).cast("double")
    q = F.percentile(x, [0.5, 0.95])
    return df.agg(F.avg(x).alias("mean"), q.alias("q"), F.stddev_samp(x).alias("std")).select(
        "mean", F.col("q")[0].alias("median"), "std", F.col("q")[1].alias("p95")
    )


# ------------------------------------------------------------------------ correlation


def pearson(y: Column, x: Column) -> Column:
    """Pearson r over rows where both are non-NULL; NULL if undefined (constant or < 2 rows)."""
    return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))


def correlation_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pairwise-complete Pearson correlations, one row per ordered pair (var1, var2)."""
    pairs = list(itertools.combinations_with_replacement(range(len(columns)), 2))
    cast = {c: F.col(c).cast("double") for c in columns}
    aggs = [pearson(cast[columns[i]], cast[columns[j]]).alias(f"r_{i}_{j}") for i, j in pairs]
    entries = []
    for i, a in enumerate(columns):
        for j, b in enumerate(columns):
            lo, hi = min(i, j), max(i, j)
            entries.append(F.struct(F.lit(a).alias("var1"), F.lit(b).alias("var2"), F.col(f"r_{lo}_{hi}").alias("correlation")))
    return df.agg(*aggs).select(F.inline(F.array(*entries)))


def strong_correlations(matrix: DataFrame, columns: list[str], threshold: float = 0.3) -> DataFrame:
    """Upper-triangle pairs with |r| above ``threshold``, strongest first."""
    position = F.create_map(*itertools.chain.from_iterable((F.lit(c), F.lit(i)) for i, c in enumerate(columns)))
    return (
        matrix.where(
            (position[F.col("var1")] < position[F.col("var2")]) & (F.abs(F.col("correlation")) > threshold)
        )
        .orderBy(F.abs(F.col("correlation")).desc(), position[F.col("var1")], position[F.col("var2")])
        .select("var1", "var2", "correlation")
    )


# ------------------------------------------------------------------------------ tests


def two_sample_t_test(df: DataFrame, value: str, group: str, first, second) -> DataFrame:
    """Two-sided pooled-variance t-test of ``first`` minus ``second`` group means."""
    v = F.col(value).cast("double")
    g = F.col(group)
    m = df.where(v.isNotNull()).agg(
        F.count_if(g == first).alias("n1"), F.avg(F.when(g == first, v)).alias("m1"),
        F.var_samp(F.when(g == first, v)).alias("v1"),
        F.count_if(g == second).alias("n2"), F.avg(F.when(g == second, v)).alias("m2"),
        F.var_samp(F.when(g == second, v)).alias("v2"),
    )
    dof = F.col("n1") + F.col("n2") - 2
    pooled = F.try_divide(
        (F.col("n1") - 1) * F.coalesce("v1", F.lit(0.0)) + (F.col("n2") - 1) * F.coalesce("v2", F.lit(0.0)), dof
    )
    se = F.sqrt(pooled * (F.try_divide(F.lit(1.0), F.col("n1")) + F.try_divide(F.lit(1.0), F.col("n2"))))
    defined = (F.col("n1") > 0) & (F.col("n2") > 0) & (dof > 0) & (pooled > 0)
    t = F.when(defined, (F.col("m1") - F.col("m2")) / se)
    return m.select(
        F.col("m1").alias("mean_1"), F.col("m2").alias("mean_2"), t.alias("t_statistic"),
        F.when(defined, student_t_two_sided_p(t, dof.cast("double"))).alias("p_value"),
    ).withColumn("significant", F.coalesce(F.col("p_value") < 0.05, F.lit(False)))


def one_way_anova(df: DataFrame, value: str, group: str, levels: list) -> DataFrame:
    """One-way ANOVA of ``value`` across the ``levels`` of ``group`` (empty levels left out).

    First a per-group aggregation (count, mean, variance; one row per level), then a
    second aggregation over those few rows.
    """
    v = F.col(value).cast("double")
    groups = (
        df.where(F.col(group).isin(levels) & v.isNotNull())
        .groupBy(group)
        .agg(F.count(F.lit(1)).alias("n"), F.avg(v).alias("m"), F.var_samp(v).alias("var"))
    )
    grand = groups.agg(
        F.count(F.lit(1)).alias("k"), F.sum("n").alias("total_n"),
        F.try_divide(F.sum(F.col("n") * F.col("m")), F.sum("n")).alias("grand_mean"),
    )
    sums = groups.crossJoin(grand).groupBy("k", "total_n").agg(
        F.sum(F.col("n") * (F.col("m") - F.col("grand_mean")) ** 2).alias("ssb"),
        F.sum((F.col("n") - 1) * F.coalesce("var", F.lit(0.0))).alias("ssw"),
    )
    d1, d2 = F.col("k") - 1, F.col("total_n") - F.col("k")
    defined = (F.col("k") >= 2) & (d2 > 0) & (F.col("ssw") > 0)
    f = F.when(defined, (F.col("ssb") / d1) / (F.col("ssw") / d2))
    out = grand.select("k", "total_n").join(sums, ["k", "total_n"], "left").select(
        f.alias("f_statistic"),
        F.when(F.col("k") >= 1, d1).cast("long").alias("df_between"),
        F.when(F.col("k") >= 1, d2).cast("long").alias("df_within"),
        F.when(defined, f_upper_tail_p(f, d1.cast("double"), d2.cast("double"))).alias("p_value"),
    )
    return out.withColumn("significant", F.coalesce(F.col("p_value") < 0.05, F.lit(False)))


# ------------------------------------------------------------------------- regression


def _det(m: list[list[Column]]) -> Column:
    """Determinant by cofactor expansion (for the small systems of a regression)."""
    if len(m) == 1:
        return m[0][0]
    if len(m) == 2:
        return m[0][0] * m[1][1] - m[0][1] * m[1][0]
    total = None
    for j in range(len(m)):
        minor = [row[:j] + row[j + 1:] for row in m[1:]]
        term = m[0][j] * _det(minor)
        total = term if total is None else (total + term if j % 2 == 0 else total - term)
    return total


SINGULAR_TOLERANCE = 1e-12
# A feature of which no more than this share of its variance is left depends on the earlier ones.
DEPENDENT_TOLERANCE = 1e-9


def ols(df: DataFrame, label: str, features: list[str], names: list[str] | None = None) -> DataFrame:
    """Least squares with intercept, no regularization, and the in-sample R².

    Uses rows where the label and all features are non-NULL.  One aggregation collects
    means, variances and covariances (merged stably across tasks); the normal equations
    on the centred data are solved by Cramer's rule.  When the centred feature matrix is
    singular -- its correlation determinant is below ``SINGULAR_TOLERANCE`` -- the
    solution is not unique and every coefficient is NULL.  The fitted values are unique all the
    same, and so is R² = 1 - SSE/SST: features that depend on earlier ones add nothing to it.
    R² is NULL only when the label is constant.
    """
    names = names or [f"coef_{f}" for f in features]
    p = len(features)
    cols = {c: F.col(c).cast("double") for c in [label, *features]}
    rows = df.where(_all_not_null(list(cols.values())))
    aggs = [F.count(F.lit(1)).alias("n"), F.avg(cols[label]).alias("my"), F.var_samp(cols[label]).alias("syy")]
    for i, fi in enumerate(features):
        aggs += [F.avg(cols[fi]).alias(f"mx{i}"), F.covar_samp(cols[fi], cols[label]).alias(f"sxy{i}")]
        for j in range(i, p):
            aggs.append(F.covar_samp(cols[fi], cols[features[j]]).alias(f"s{i}_{j}"))
    m = rows.agg(*aggs)

    def s(i, j):
        return F.col(f"s{min(i, j)}_{max(i, j)}")

    matrix = [[s(i, j) for j in range(p)] for i in range(p)]
    det = _det(matrix)
    diag = None
    for i in range(p):
        diag = s(i, i) if diag is None else diag * s(i, i)
    unique = (F.col("n") > p) & (diag > 0) & (F.abs(F.try_divide(det, diag)) > SINGULAR_TOLERANCE)
    coefs = []
    for i in range(p):
        replaced = [[F.col(f"sxy{r}") if c == i else matrix[r][c] for c in range(p)] for r in range(p)]
        coefs.append(F.when(unique, _det(replaced) / det))
    m = m.select("*", *[c.alias(f"b{i}") for i, c in enumerate(coefs)])
    intercept = F.col("my")
    explained = F.lit(0.0)
    for i in range(p):
        intercept = intercept - F.col(f"b{i}") * F.col(f"mx{i}")
        # What feature i adds once the earlier ones are taken out of it: r{k}_{i} is the covariance
        # of feature i with what is left of feature k, and w{i} one over the variance left of i.
        for k in range(i):
            left = s(k, i)
            for j in range(k):
                left = left - F.col(f"r{j}_{k}") * F.col(f"r{j}_{i}") * F.col(f"w{j}")
            m = m.withColumn(f"r{k}_{i}", left)
        variance, with_label = s(i, i), F.col(f"sxy{i}")
        for j in range(i):
            variance = variance - F.col(f"r{j}_{i}") ** 2 * F.col(f"w{j}")
            with_label = with_label - F.col(f"r{j}_{i}") * F.col(f"c{j}") * F.col(f"w{j}")
        new = variance > s(i, i) * DEPENDENT_TOLERANCE
        m = m.withColumns({f"w{i}": F.when(new, F.try_divide(F.lit(1.0), variance)).otherwise(0.0), f"c{i}": with_label})
        explained = explained + F.col(f"c{i}") ** 2 * F.col(f"w{i}")
    r2 = F.when(F.col("syy") > 0, F.least(explained / F.when(F.col("syy") > 0, F.col("syy")), F.lit(1.0)))
    return m.select(
        F.when(unique, intercept).alias("intercept"),
        *[F.col(f"b{i}").alias(name) for i, name in enumerate(names)],
        r2.alias("r_squared"),
    )


def _all_not_null(cols: list[Column]) -> Column:
    cond = None
    for c in cols:
        cond = c.isNotNull() if cond is None else cond & c.isNotNull()
    return cond


# ---------------------------------------------------------------------------- outliers


def iqr_fences(df: DataFrame, column: str, k: float = 1.5) -> DataFrame:
    """One row: first and third quartiles (linear interpolation) and the two fences."""
    q = df.agg(F.percentile(F.col(column).cast("double"), [0.25, 0.75]).alias("q"))
    q1, q3 = F.col("q")[0], F.col("q")[1]
    return q.select(
        q1.alias("q1"), q3.alias("q3"),
        (q1 - F.lit(k) * (q3 - q1)).alias("lower_bound"), (q3 + F.lit(k) * (q3 - q1)).alias("upper_bound"),
    )


def iqr_outliers(df: DataFrame, column: str, k: float = 1.5) -> DataFrame:
    """Whole rows strictly outside the fences; values on a fence and NULLs are kept out.

    The fences are a one-row frame, so broadcasting them costs nothing and the input is
    filtered where it lies.
    """
    fences = F.broadcast(iqr_fences(df, column, k).select("lower_bound", "upper_bound"))
    x = F.col(column)
    return df.crossJoin(fences).where((x < F.col("lower_bound")) | (x > F.col("upper_bound"))).select(*df.columns)


def outlier_summary(df: DataFrame, column: str, k: float = 1.5) -> DataFrame:
    """Fences, outlier counts below and above, and the share of all rows in percent.

    One pass over the rows against the broadcast one-row fences.
    """
    fences = F.broadcast(iqr_fences(df, column, k).select("lower_bound", "upper_bound"))
    x = F.col(column)
    counts = df.crossJoin(fences).agg(
        F.max("lower_bound").alias("lower_bound"), F.max("upper_bound").alias("upper_bound"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(x < F.col("lower_bound")).alias("lower_count"),
        F.count_if(x > F.col("upper_bound")).alias("upper_count"),
    )
    outliers = F.col("lower_count") + F.col("upper_count")
    return counts.select(
        "lower_bound", "upper_bound", outliers.alias("outlier_count"), "lower_count", "upper_count",
        (F.try_divide(outliers.cast("double"), F.col("rows").cast("double")) * 100).alias("outlier_percentage"),
    )
