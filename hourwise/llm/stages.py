"""Stages of a corpus pipeline: ``(spark, docs, tables_dir)`` to a DataFrame.

A filtering stage returns rows of ``docs`` as they are.  Whatever decides on them is computed from the
documents that the stage gets, all of them.  In every stage a null text counts as an empty one, an empty
table gives an empty result, and documents without a ``doc_id`` are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourwise.llm import decontamination, jobs, mixing, simhash
from hourwise.llm.storage import stored
from hourwise.sources.tables import read_table


def _without(docs: DataFrame, rejected: DataFrame, name: str) -> DataFrame:
    """``docs`` whose ``doc_id`` isn't in ``rejected``, which is stored so that the join knows its size."""
    return docs.join(stored(rejected.select("doc_id"), name), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity scores don't reject.

    Only a document that resembles labelled examples can be rejected, so without usable labels all stay.  Rows
    that repeat a document go or stay together.
    """
    rejected = jobs.scored_documents(spark, docs, tables_dir).where((F.col("predicted") == 1) & (F.size("evidence") > 0))
    return _without(docs, rejected, "toxic")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, the one with the smallest id, of each group of near duplicates.

    If several rows have that id, one of them stays.
    """
    single = _without(docs, simhash.near_duplicates(docs).where("doc_id <> component_id"), "near-duplicates")
    repeated = stored(single.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    if repeated.isEmpty():
        return single
    copies = single.join(repeated, "doc_id", "left_semi").select(docs.columns)
    # The first one by its other columns, whatever the order in which tasks end.
    others = F.struct(*(c for c in docs.columns if c != "doc_id"))
    first = copies.groupBy("doc_id").agg(F.min(others).alias("row")).select("doc_id", "row.*").select(docs.columns)
    return _without(single, repeated, "repeated-documents").union(first)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark; rows that repeat a document go or stay together."""
    hits = decontamination.benchmark_hits(docs, read_table(spark, tables_dir, "benchmark"))
    return _without(docs, hits.where(F.size("spans") > 0), "contaminated")


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it; a null source is a source, and a repeated row a document."""
    return mixing.mix_sources(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token files of all documents, repeated ones included, and a report per document of what they hold."""
    return jobs.token_report(spark, docs)
