"""Quality rules as a short-circuit cascade.

`measured` adds the figures that the rules read.  `cascade` times each rule and counts what it
rejects on a bounded sample, then tests the rules in order of rejections per second: a document
stops at the first rule that rejects it.  The order changes the time, never the verdict.

All work on a document happens inside its row, so no document or word is shuffled.  Repeated
three-word windows are found by sorting one array of numbers per document, each holding a window's
hash above its position; equal neighbours are checked against the words themselves.

Defined results for unusual input: a null or empty text has zero for every figure and fails the base
rules; repeated rows are judged alike; an empty table gives an empty result.
"""

from __future__ import annotations

import time
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourwise.llm.storage import stored
from hourwise.llm.text import unit_hash, words

SYMBOLS = "#*$%&|<>"
SPACE = "\x20\t\n\x0b\x0c\r"
SAMPLE_ROWS = 2000

# Conditions on the figures of `measured`, and on the text itself, under which a document is rejected.
RULES = {
    "many symbols": "figures.n_symbols > 0.1 * figures.n_words",
    "many repeated lines": "figures.n_lines >= 4 AND figures.n_dup_lines > 0.3 * figures.n_lines",
    "odd word length": "figures.word_chars < 2 * figures.n_words OR figures.word_chars > 15 * figures.n_words",
    "few letters": r"regexp_count(text, '\\p{L}') < 0.6 * figures.word_chars",
}


def _without(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def _position(window: str) -> str:
    return f"cast({window} & (shiftleft(1L, _bits) - 1) AS int)"


def _same_window(a: str, b: str) -> str:
    words = " AND ".join(f"get(_words, {_position(a)} + {k}) = get(_words, {_position(b)} + {k})" for k in range(3))
    return f"shiftright({a}, _bits) = shiftright({b}, _bits) AND {words}"


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` plus a struct ``figures`` with the figures that rules read, all longs.

    ``n_words``; ``word_chars``, code points in words; ``n_symbols``; ``n_lines``, lines with a word;
    ``n_dup_lines``, those equal to an earlier line; ``n_repeat_words``, words in three-word windows
    that occur twice or more.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return (
        docs.withColumn("_words", words(F.col(text))).withColumn("_lines", lines)
        # Bits that a position takes.
        .withColumn("_bits", F.length(F.bin(F.size("_words"))).cast("int"))
        .withColumn("_windows", F.sort_array(F.expr("""
            if(size(_words) < 3, array(), transform(sequence(0, size(_words) - 3),
               i -> shiftleft(xxhash64(get(_words, i), get(_words, i + 1), get(_words, i + 2)), _bits) | i))""")))
        .withColumn("_twice", F.expr(f"""
            transform(filter(_windows, (x, i) ->
                (i > 0 AND {_same_window('x', 'get(_windows, i - 1)')})
                OR (i < size(_windows) - 1 AND {_same_window('x', 'get(_windows, i + 1)')})),
              x -> {_position('x')})"""))
        .withColumn("figures", F.struct(
            F.size("_words").cast("long").alias("n_words"),
            F.length(F.translate(body, SPACE, "")).cast("long").alias("word_chars"),
            _without(body, SYMBOLS).cast("long").alias("n_symbols"),
            F.size("_lines").cast("long").alias("n_lines"),
            (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
            F.expr("size(array_distinct(flatten(transform(_twice, p -> array(p, p + 1, p + 2)))))")
            .cast("long").alias("n_repeat_words"),
        ))
        .drop("_words", "_lines", "_bits", "_windows", "_twice")
    )


def base_failed(figures: str = "figures") -> Column:
    """Too short, or more than half of the words lie in repeated windows."""
    f = F.col(figures)
    return (f["n_words"] < 50) | (100 * f["n_repeat_words"] > 50 * f["n_words"])


def rule_order(sample: DataFrame, rules: Mapping[str, str] = RULES) -> list[str]:
    """Names of ``rules`` by documents rejected per second on ``sample``, best first."""
    rate = {}
    for name, rule in rules.items():
        began = time.perf_counter()
        rejected = sample.agg(F.count_if(F.expr(rule))).first()[0]
        rate[name] = rejected / (time.perf_counter() - began)
    return sorted(rules, key=lambda name: -rate[name])


def cascade(docs: DataFrame, key: str = "doc_id", rules: Mapping[str, str] = RULES,
            sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``docs`` plus ``figures``, ``base_failed`` and ``kept``.

    About ``sample_rows`` documents, drawn by the hash of ``key``, decide the order of the rules.
    """
    share = min(1.0, sample_rows / max(1, docs.count()))
    sample = stored(measured(docs.select(key, "text").where(unit_hash(F.col(key)) < share)), "quality-sample")
    rejected = F.when(F.col("base_failed"), True)
    for name in rule_order(sample, rules):
        rejected = rejected.when(F.expr(rules[name]), True)
    return measured(docs).withColumn("base_failed", base_failed()).withColumn("kept", ~rejected.otherwise(False))
