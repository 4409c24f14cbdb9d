"""Dropping template lines that recur across documents.

Lines are parsed as log lines are, by a tree of fixed depth: first by their number of tokens, then by
their leading tokens.  Lines in one leaf differ in fields such as dates, names and numbers.  A token with
a digit is always a field.  Any other token is a field where fewer than ``min_docs`` lines of the leaf
have it at its position.  With fields written as ``<*>``, a line becomes its *template*.

A template recurs if documents have at least ``min_docs`` lines of it, equal lines of one document counting
once, and at least half of its tokens are fixed.  The document with the smallest key keeps its lines; all
others lose theirs.  Lines of fewer than `MIN_TOKENS` tokens, and lines that are mostly fields, have too
little in common with others for a template.  They recur if at least ``min_docs`` documents have the same
line, white space aside.

Each text is parsed once, into a stored table of lines.  Lines whose leaf is rare go no further, and equal
lines are counted once, so a line that many documents share costs one row per task.  A leaf has no task of
its own: its tokens are counted, and its lines rebuilt, spread by token and by line.  Everything runs as
DataFrame operations.

Defined results for unusual input: a null text stays null; empty lines stay; a repeated line within one
document counts once; rows that repeat a key share their lines; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourwise.llm.storage import stored

MIN_DOCS = 5
MIN_TOKENS = 5
LEADING_TOKENS = 3
FIXED_SHARE = 0.5
FIELD = "<*>"
# White space within a line, but for single spaces.
SPACING = r"[\x20\x09\x0B-\x0D]{2,}|[\x09\x0B-\x0D]"
# A token with a digit, in a line whose tokens are parted by single spaces.
NUMBERED = r"(?<![^ ])[^ 0-9]*+[0-9][^ ]*+"


def _occurrences(text: Column, part: str) -> Column:
    return (F.octet_length(text) - F.octet_length(F.replace(text, F.lit(part), F.lit("")))) / len(part)


def _lines(docs: DataFrame, key: str) -> DataFrame:
    """Lines that aren't blank: ``_key``, ``line_no``, ``size``, ``leaf`` and ``line``.

    ``leaf`` is null for a line without a template; in the others, numbered tokens are written as fields.
    """
    spaced = F.concat(F.lit(" "), F.replace("masked", F.lit(" "), F.lit("  ")), F.lit(" "))
    templated = (F.col("size") >= MIN_TOKENS) & (F.col("size") - F.col("fields") >= FIXED_SHARE * F.col("size"))
    return (
        docs.select(F.col(key).alias("_key"), F.posexplode(F.split(F.regexp_replace("text", SPACING, " "), "\n")).alias("line_no", "raw"))
        .select("_key", "line_no", F.trim("raw").alias("plain")).where(F.col("plain") != "")
        .withColumn("masked", F.when(F.col("plain").rlike("[0-9]"), F.regexp_replace("plain", NUMBERED, FIELD)).otherwise(F.col("plain")))
        .withColumn("size", (_occurrences(F.col("masked"), " ") + 1).cast("int"))
        .withColumn("fields", F.when(F.contains("masked", F.lit(FIELD)), _occurrences(spaced, f" {FIELD} ")).otherwise(0))
        .withColumn("leaf", F.when(templated, F.xxhash64("size", F.substring_index("masked", " ", LEADING_TOKENS))))
        .select("_key", "line_no", "size", "leaf", F.when(F.col("leaf").isNull(), F.col("plain")).otherwise(F.col("masked")).alias("line"))
    )


def _name(line: str = "line") -> Column:
    """128 bits that stand for a line where only its identity matters."""
    return F.struct(F.xxhash64(line).alias("a"), F.xxhash64(F.lit(1), line).alias("b")).alias("name")


def _counted(lines: DataFrame, *more: str) -> DataFrame:
    """Each different line once: ``docs``, the number of documents that have it, and ``first``, the smallest."""
    return lines.groupBy("line", *more, "_key").agg(F.lit(1)).groupBy("line", *more).agg(
        F.count("*").alias("docs"), F.min("_key").alias("first"))


def _with_templates(distinct: DataFrame, min_docs: int) -> DataFrame:
    """The lines of ``distinct`` that are fixed enough: ``name``, ``leaf``, ``docs``, ``first`` and ``template``."""
    tokens = distinct.select(_name(), "leaf", "size", "docs", "first", F.posexplode(F.split("line", " ")).alias("at", "token")).where(
        F.col("token") != FIELD)
    frequent = stored(tokens.groupBy("leaf", "at", "token").agg(F.sum("docs").alias("n")).where(F.col("n") >= min_docs).drop("n"),
                      "fixed-tokens")
    fixed = (tokens.join(frequent, ["leaf", "at", "token"]).groupBy("name", "leaf", "size", "docs", "first")
             .agg(F.array_sort(F.collect_list(F.struct("at", "token"))).alias("fixed"))
             .where(F.size("fixed") >= FIXED_SHARE * F.col("size")))

    def fields_before(token: Column, i: Column) -> Column:
        return token["at"] - F.when(i == 0, 0).otherwise(F.get("fixed", i - 1)["at"] + 1)

    parts = F.transform("fixed", lambda t, i: F.concat(F.repeat(F.lit(FIELD + " "), fields_before(t, i)), t["token"]))
    rest = F.repeat(F.lit(" " + FIELD), F.col("size") - F.element_at("fixed", -1)["at"] - 1)
    return fixed.select("name", "leaf", "docs", "first", F.concat(F.array_join(parts, " "), rest).alias("template"))


def recurring_lines(docs: DataFrame, key: str = "doc_id", min_docs: int = MIN_DOCS) -> DataFrame:
    """The lines to drop: ``key``, ``line_no`` and ``template``."""
    lines = stored(_lines(docs, key), "lines")
    plain = lines.where(F.col("leaf").isNull())
    same = _counted(plain).where(F.col("docs") >= min_docs).select(_name(), F.col("first").alias("keeper"), F.col("line").alias("template"))
    leaves = stored(lines.where(F.col("leaf").isNotNull()).groupBy("leaf").count().where(F.col("count") >= min_docs).select("leaf"),
                    "template-leaves")
    distinct = stored(_counted(lines.join(leaves, "leaf", "left_semi"), "leaf", "size"), "template-lines")
    parsed = stored(_with_templates(distinct, min_docs), "line-templates")
    recurring = parsed.groupBy("leaf", "template").agg(F.sum("docs").alias("docs"), F.min("first").alias("keeper")).where(
        F.col("docs") >= min_docs)
    known = parsed.join(recurring.select("leaf", "template", "keeper"), ["leaf", "template"]).select("name", "keeper", "template")
    # A line without a template can read like a masked one, so the two kinds are matched apart.
    drops = stored(known.withColumn("templated", F.lit(True)).union(same.withColumn("templated", F.lit(False))), "templates")
    return (lines.select("_key", "line_no", _name(), F.col("leaf").isNotNull().alias("templated")).join(drops, ["name", "templated"])
            .where(F.col("_key") != F.col("keeper")).select(F.col("_key").alias(key), "line_no", "template"))


def without_templates(docs: DataFrame, key: str = "doc_id", min_docs: int = MIN_DOCS) -> DataFrame:
    """``docs`` with recurring lines taken out of ``text``, plus ``dropped_lines``, their number."""
    dropped = stored(recurring_lines(docs, key, min_docs).groupBy(F.col(key).alias("_drop_key")).agg(
        F.collect_set("line_no").alias("_drop")), "template-drops")
    kept = F.array_join(F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("_drop", i)), "\n")
    # The list of drops grows with the corpus, so texts and drops meet by key at every size.
    joined = docs.join(dropped.hint("merge"), docs[key] == F.col("_drop_key"), "left")
    return joined.withColumn("text", F.when(F.col("_drop").isNull(), F.col("text")).otherwise(kept)).withColumn(
        "dropped_lines", F.coalesce(F.size("_drop"), F.lit(0))).drop("_drop_key", "_drop")
