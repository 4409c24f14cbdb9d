"""Approximate aggregates for very large tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the HyperLogLog++ estimate (2^14 registers per group).
DEFAULT_RSD = 0.01

# A value is frequent if more than one in this many rows has it.
FREQUENT_ONE_IN = 1000


def frequent_values(df: DataFrame, column: str) -> list:
    """Values of ``column`` that each fill more than a thousandth of the rows and occur more than once.

    One scan with a sketch of fixed size finds them.  Values close to that share may be missed or added, so use the
    list to plan work, not for results.  It has at most `FREQUENT_ONE_IN` values, however large the table is.
    """
    top = F.expr(f"approx_top_k({column}, {FREQUENT_ONE_IN}, {10 * FREQUENT_ONE_IN})")
    found = df.agg(F.count(column).alias("rows"), top.alias("top")).first()
    return [t["item"] for t in found["top"] if t["count"] > max(1, found["rows"] / FREQUENT_ONE_IN)]


def reduce_frequent(df: DataFrame, column: str, reduce: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``df`` with the rows of its frequent values of ``column`` replaced by what ``reduce`` makes of them.

    For rows that are shuffled by ``column`` next: the copies of a frequent value then don't all travel to one task,
    and the other rows needn't be grouped for its sake.
    """
    frequent = frequent_values(df, column)
    if not frequent:
        return df
    is_frequent = F.coalesce(F.col(column).isin(frequent), F.lit(False))
    return df.where(~is_frequent).unionByName(reduce(df.where(is_frequent)))


def approx_distinct_by_group(
    df: DataFrame,
    value: str,
    group: Column,
    group_name: str,
    exact_below: int = 1000,
    rsd: float = DEFAULT_RSD,
) -> DataFrame:
    """Row count and distinct-value estimate per group, plus one whole-table row.

    Output ``scope, <group_name>, rows, approx_unique``: ``scope`` is ``'day'`` for group
    rows and ``'all'`` (group NULL) for the table.  Estimates come from HyperLogLog++
    sketches merged across tasks.  Groups whose estimate is below ``2 * exact_below`` are
    recounted exactly from their own rows, so small groups are exact while large ones cost
    one sketch of fixed size; the recount shuffles only distinct ``(group, value)`` pairs
    of those small groups.
    """
    margin = 2 * exact_below
    base = df.select(group.alias(group_name), F.col(value).alias("v"))
    per_group = base.groupBy(group_name).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("v", rsd).alias("approx"),
    )
    small = per_group.where(F.col("approx") < margin).select(F.col(group_name).alias("g"))
    small_rows = base.join(small, base[group_name].eqNullSafe(small["g"]), "inner").select(group_name, "v")
    exact_small = small_rows.groupBy(group_name).agg(F.count_distinct("v").alias("exact"))
    days = (
        per_group.join(exact_small, per_group[group_name].eqNullSafe(exact_small[group_name]), "left")
        .select(
            F.lit("day").alias("scope"),
            per_group[group_name].alias(group_name),
            "rows",
            F.coalesce("exact", "approx").alias("approx_unique"),
        )
    )
    overall = base.agg(F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("v", rsd).alias("approx"))
    large_groups = per_group.where(F.col("approx") >= margin).agg(F.count(F.lit(1)).alias("large"))
    exact_all = small_rows.agg(F.count_distinct("v").alias("exact"))
    whole = overall.crossJoin(large_groups).crossJoin(exact_all).select(
        F.lit("all").alias("scope"),
        F.lit(None).cast(per_group.schema[group_name].dataType).alias(group_name),
        "rows",
        F.when((F.col("large") == 0) & (F.col("approx") < margin), F.col("exact"))
        .otherwise(F.col("approx"))
        .alias("approx_unique"),
    )
    return days.unionByName(whole)


def approx_percentiles_by_group(
    df: DataFrame, value: str, group: str, percentiles: dict[str, float], accuracy: int = 10_000
) -> DataFrame:
    """Exact count and approximate percentiles of ``value`` per group.

    Uses Spark's mergeable quantile summaries; rank error is at most ``n / accuracy``.
    """
    probs = list(percentiles.values())
    agg = (
        df.where(F.col(value).isNotNull())
        .groupBy(group)
        .agg(F.count(F.lit(1)).alias("n"), F.percentile_approx(value, probs, accuracy).alias("q"))
    )
    return agg.select(group, "n", *[F.col("q")[i].alias(name) for i, name in enumerate(percentiles)])
