"""Declarative data tests: unique, not_null, accepted_values and expression.

A suite evaluates in a few passes per relation, not one pass per test:

* every not_null and expression test of a relation is one ``count_if`` in a single
  aggregation;
* accepted_values tests emit ``(column, value)`` pairs only for violating rows, so the
  shuffle carries the rare violations, not the table;
* a unique test is a ``groupBy`` on its column with partial aggregation.

Failure semantics: unique counts one failure per duplicated non-NULL value; not_null one
per NULL row; accepted_values one per distinct non-NULL value outside the list (NULL
passes); expression one per row where the predicate is false (NULL passes).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RESULT_SCHEMA = "relation string, column_name string, test string, failures bigint, passed boolean"
FAILURE_SCHEMA = "relation string, column_name string, test string, value string, rows bigint"


@dataclass(frozen=True)
class Check:
    relation: str
    column: str
    test: str  # unique | not_null | accepted_values | expression
    values: tuple = field(default=())
    expression: str | None = None  # SQL predicate over the column, e.g. '>= 0'

    def predicate(self) -> Column:
        return F.expr(f"`{self.column}` {self.expression}")


class DataTestFailure(RuntimeError):
    """Raised when a run's data tests find failures."""


def _as_text(c: Column) -> Column:
    return c.cast("string")


def _row_level_counts(df: DataFrame, relation: str, checks: list[Check]) -> DataFrame | None:
    row_checks = [c for c in checks if c.test in ("not_null", "expression")]
    if not row_checks:
        return None
    aggs = []
    for i, chk in enumerate(row_checks):
        if chk.test == "not_null":
            cond = F.col(chk.column).isNull()
        else:
            cond = ~F.coalesce(chk.predicate(), F.lit(True))
        aggs.append(F.count_if(cond).alias(f"f{i}"))
    counts = df.agg(*aggs)
    entries = [
        F.struct(F.lit(chk.column).alias("column_name"), F.lit(chk.test).alias("test"), F.col(f"f{i}").alias("failures"))
        for i, chk in enumerate(row_checks)
    ]
    return counts.select(F.inline(F.array(*entries))).select(
        F.lit(relation).alias("relation"), "column_name", "test", "failures"
    )


def _accepted_violations(df: DataFrame, checks: list[Check]) -> DataFrame | None:
    """``(column_name, value, rows)`` per distinct non-NULL value outside its list."""
    acc = [c for c in checks if c.test == "accepted_values"]
    if not acc:
        return None
    pairs = [
        F.when(
            F.col(chk.column).isNotNull() & ~F.col(chk.column).isin(list(chk.values)),
            F.struct(F.lit(chk.column).alias("column_name"), _as_text(F.col(chk.column)).alias("value")),
        )
        for chk in acc
    ]
    return (
        df.select(F.explode(F.filter(F.array(*pairs), lambda p: p.isNotNull())).alias("p"))
        .groupBy("p.column_name", "p.value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def duplicated_values(df: DataFrame, column: str) -> DataFrame:
    """``(value, rows)`` per non-NULL value of ``column`` that occurs more than once."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("v"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
        .select(_as_text(F.col("v")).alias("value"), "rows")
    )


def run_checks(
    relations: dict[str, DataFrame],
    checks: list[Check],
    duplicates: dict[tuple[str, str], DataFrame] | None = None,
) -> DataFrame:
    """Evaluate ``checks`` on ``relations``; one result row per check.

    ``duplicates`` may supply precomputed :func:`duplicated_values` frames keyed by
    ``(relation, column)``, letting relations that share a key share one shuffle.
    """
    parts = []
    spark = next(iter(relations.values())).sparkSession
    for relation, df in relations.items():
        mine = [c for c in checks if c.relation == relation]
        rows = _row_level_counts(df, relation, mine)
        if rows is not None:
            parts.append(rows)
        violations = _accepted_violations(df, mine)
        if violations is not None:
            per_column = violations.groupBy("column_name").agg(F.count(F.lit(1)).alias("failures"))
            wanted = spark.createDataFrame(
                [(c.column,) for c in mine if c.test == "accepted_values"], "column_name string"
            )
            parts.append(
                F.broadcast(wanted).join(per_column, "column_name", "left").select(
                    F.lit(relation).alias("relation"), "column_name", F.lit("accepted_values").alias("test"),
                    F.coalesce("failures", F.lit(0).cast("long")).alias("failures"),
                )
            )
        for chk in (c for c in mine if c.test == "unique"):
            dups = (duplicates or {}).get((relation, chk.column))
            if dups is None:
                dups = duplicated_values(df, chk.column)
            parts.append(
                dups.agg(F.count(F.lit(1)).alias("failures")).select(
                    F.lit(relation).alias("relation"), F.lit(chk.column).alias("column_name"),
                    F.lit("unique").alias("test"), "failures",
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("failures") == 0)


def check_failures(
    relations: dict[str, DataFrame],
    checks: list[Check],
    duplicates: dict[tuple[str, str], DataFrame] | None = None,
) -> DataFrame:
    """The offending values and rows of every failing check, one row per failure.

    unique and accepted_values give one row per offending value with its row count;
    not_null gives one row per NULL row (value NULL); expression one row per failing row
    with its value.  Per check, the number of rows equals its ``failures``.
    """
    parts = []
    for relation, df in relations.items():
        mine = [c for c in checks if c.relation == relation]
        row_checks = [c for c in mine if c.test in ("not_null", "expression")]
        if row_checks:
            entries = []
            for chk in row_checks:
                if chk.test == "not_null":
                    bad = F.col(chk.column).isNull()
                    value = F.lit(None).cast("string")
                else:
                    bad = ~F.coalesce(chk.predicate(), F.lit(True))
                    value = _as_text(F.col(chk.column))
                entries.append(
                    F.when(bad, F.struct(F.lit(chk.column).alias("column_name"), F.lit(chk.test).alias("test"),
                                         value.alias("value")))
                )
            parts.append(
                df.select(F.explode(F.filter(F.array(*entries), lambda e: e.isNotNull())).alias("e")).select(
                    F.lit(relation).alias("relation"), "e.column_name", "e.test", "e.value",
                    F.lit(1).cast("long").alias("rows"),
                )
            )
        violations = _accepted_violations(df, mine)
        if violations is not None:
            parts.append(violations.select(
                F.lit(relation).alias("relation"), "column_name", F.lit("accepted_values").alias("test"), "value", "rows"
            ))
        for chk in (c for c in mine if c.test == "unique"):
            dups = (duplicates or {}).get((relation, chk.column))
            if dups is None:
                dups = duplicated_values(df, chk.column)
            parts.append(dups.select(
                F.lit(relation).alias("relation"), F.lit(chk.column).alias("column_name"),
                F.lit("unique").alias("test"), "value", "rows",
            ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def raise_on_failures(results: DataFrame) -> DataFrame:
    """Raise :class:`DataTestFailure` naming every failed test; return ``results`` otherwise."""
    failed = results.where(~F.col("passed")).orderBy("relation", "column_name", "test").collect()
    if failed:
        names = ", ".join(f"{r.relation}.{r.column_name} {r.test} ({r.failures})" for r in failed)
        raise DataTestFailure(f"{len(failed)} data tests failed: {names}")
    return results


def null_counts(df: DataFrame) -> DataFrame:
    """``(column_name, null_count)`` for every column holding at least one NULL."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("null_count")) for c in df.columns]
    return counts.select(F.inline(F.array(*entries))).where(F.col("null_count") > 0)


def range_violations(df: DataFrame, ranges: dict[str, tuple[int, int]]) -> DataFrame:
    """Rows per column whose value lies outside its inclusive range or is NULL."""
    aggs = [
        F.count_if(~F.coalesce(F.col(c).between(lo, hi), F.lit(False))).alias(c) for c, (lo, hi) in ranges.items()
    ]
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("violations")) for c in ranges]
    return df.agg(*aggs).select(F.inline(F.array(*entries)))


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Keys occurring in more than one row, with row and distinct-row counts.

    Exact copies collapse first (partially on each map task), then the per-key counts are
    summed, so a key carried by a huge number of identical rows costs no more than one.
    """
    versions = df.where(F.col(key).isNotNull()).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
    return (
        versions.groupBy(key)
        .agg(F.sum("copies").alias("occurrences"), F.count(F.lit(1)).alias("distinct_versions"))
        .where(F.col("occurrences") > 1)
    )


def values_outside(df: DataFrame, accepted: dict[str, list]) -> DataFrame:
    """``(column_name, value, rows)`` per distinct non-NULL value outside its accepted list."""
    checks = [Check("", c, "accepted_values", tuple(v)) for c, v in accepted.items()]
    return _accepted_violations(df, checks)


def negative_rows(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """One row per input row and column whose value is below zero (NULL passes)."""
    entries = [
        F.when(F.col(c) < 0, F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))) for c in columns
    ]
    return df.select(key, F.explode(F.filter(F.array(*entries), lambda e: e.isNotNull())).alias("e")).select(
        key, "e.column_name", "e.value"
    )


def missing_columns(df: DataFrame, required: list[str]) -> DataFrame:
    """``(column_name)`` for every required column the frame lacks (a schema check, no scan)."""
    missing = [c for c in required if c not in df.columns]
    return df.sparkSession.createDataFrame([(c,) for c in missing], "column_name string")
