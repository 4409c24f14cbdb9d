"""Mixing sources to target weights.

Tokens (words) are summed per source, each source gets a target from its weight, and every
document is repeated ``floor(rate)`` times plus once more with probability ``rate - floor(rate)``,
where ``rate`` is target over source size.  The draw is a hash of the document's key, so a rerun
emits the same copies.

The documents are never shuffled by source.  Sizes reach the exchange as one partial sum per task
and source, and the table of rates (one row per source) is stored first, so that the planner joins
it by its true size: as a broadcast while it is small, else as a shuffle join that adaptive
execution splits at a hot source.

Defined results for unusual input: a null text has size 0; a null source is a source of its own,
placed last; a source of size 0 has target 0 and its documents are not taken; an empty table gives
an empty mix.  Repeated rows are taken or left together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourwise.llm.storage import stored
from hourwise.llm.text import unit_hash, word_count

WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MAX_REPEATS = 2.0


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                   max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Target size of each source: one row per source in, and out.

    ``sizes`` has ``source`` and ``source_size``.  Sources in code-point order (null last) take
    ``weights`` in turn and divide ``share`` times the total size by weight.  No target exceeds
    ``max_repeats`` times its source's size; what is cut off is divided among the others by weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    everywhere = Window.partitionBy()
    turn = ((F.row_number().over(by_name) - 1) % len(weights)).cast("int")
    cap = F.col("source_size") * F.lit(float(max_repeats))
    # A source is full once the level (target per unit of weight) reaches cap / weight.  With the
    # sources in the order in which they fill up, the level is the first one that leaves its own
    # source short of full.
    filling = Window.orderBy("_full_at", F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    onward = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return (
        sizes.withColumn("_weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn))
        .withColumn("_full_at", cap / F.col("_weight"))
        .withColumn("_total", F.sum("source_size").over(everywhere) * F.lit(float(share)))
        .withColumn("_level", (F.col("_total") - F.coalesce(F.sum(cap).over(before), F.lit(0.0)))
                    / F.sum("_weight").over(onward))
        .withColumn("_place", F.row_number().over(filling))
        .withColumn("_level", F.min(F.when(F.col("_full_at") >= F.col("_level"),
                                           F.struct("_place", "_level"))).over(everywhere)["_level"])
        .select("source", "source_size",
                F.least(cap, F.coalesce(F.col("_level") * F.col("_weight"), cap)).alias("target"))
    )


def with_copies(docs: DataFrame, size: Column | None = None, key: str = "doc_id", seed: int = 42,
                **targets) -> DataFrame:
    """``docs`` plus a column ``_mix``: ``size``, ``source_size``, ``target`` and ``copies``.

    ``size`` defaults to the number of words in ``text``.  ``targets`` goes to `source_targets`.
    """
    size = word_count(docs["text"]) if size is None else size
    sizes = docs.groupBy("source").agg(F.coalesce(F.sum(size), F.lit(0)).alias("source_size"))
    rates = stored(source_targets(sizes, **targets), "mix-targets").select(
        F.col("source").alias("_mix_source"), F.struct("source_size", "target").alias("_mix_target"))
    joined = docs.withColumn("_mix_size", size).join(
        rates, F.col("source").eqNullSafe(F.col("_mix_source")), "left")
    rate = F.when(F.col("_mix_target.source_size") > 0,
                  F.col("_mix_target.target") / F.col("_mix_target.source_size")).otherwise(F.lit(0.0))
    extra = (unit_hash(F.col(key), seed=seed) < rate - F.floor(rate)).cast("int")
    return joined.select(*docs.columns, F.struct(
        F.col("_mix_size").alias("size"), F.col("_mix_target.source_size").alias("source_size"),
        F.col("_mix_target.target").alias("target"), (F.floor(rate) + extra).cast("int").alias("copies"),
    ).alias("_mix"))


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: rows of ``docs``, each as often as the mix takes it."""
    counted = with_copies(docs, **options)
    return counted.select(*docs.columns, F.explode(F.array_repeat(F.lit(0), F.col("_mix.copies"))).alias("_copy")).drop("_copy")
