"""SimHash near-duplicates by covering locality-sensitive hashing.

A document's 64-bit fingerprint has a bit set if more than half of its word shingles' hashes have
it.  Documents whose fingerprints differ in at most ``max_bits`` bits are linked, and linked
documents form a group.

The *covering* tables find all links.  Every bit position i has a non-zero vector m(i) of
``max_bits + 1`` bits, and table v keeps the positions where m(i) and v have an odd number of common
bits.  Any ``max_bits`` positions leave some v with which none of them has: in that table the two
fingerprints agree.  So a pair within the distance always shares a bucket, and a fingerprint that is
alone in all its buckets has no link.

Fingerprints with company are linked by meeting points instead of by comparing all pairs of a bucket:
two fingerprints differ in at most 2r bits exactly if some value lies within r bits of both.  The
number of values around one fingerprint is fixed, and so is the number of fingerprints around a
value, so large groups need neither caps nor quadratic work.  For an odd distance the last bit is
covered by comparing with the members of the meeting point that are close enough.

Exact copies fall together before anything is compared.  Defined results for unusual input: a text
with fewer words than a shingle is one shingle; a text without words, empty or null, has fingerprint
0 and is linked like any other; repeated rows are copies; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourwise.llm.arrow import slices
from hourwise.llm.components import components
from hourwise.llm.storage import stored

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
BITS = 64
PIECE = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS, seed: int = SEED) -> int:
    """The fingerprint of one text, as an unsigned number."""
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    ones, total = np.zeros(BITS, np.int64), max(1, len(found) - shingle_words + 1)
    digest = xxhash.xxh64_intdigest
    for start in range(0, total, PIECE):
        part = found[start:min(start + PIECE, total) + shingle_words - 1]
        shingles = map(b" ".join, zip(*(part[k:] for k in range(shingle_words)))) if len(part) >= shingle_words else [b" ".join(part)]
        hashes = np.array([digest(s, seed) for s in shingles], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, key: str = "doc_id", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row per document: ``key`` and ``fingerprint`` (a long with the 64 bits)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            prints = np.array([fingerprint(t, shingle_words) for t in batch.column("text").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("_key"), pa.array(prints.view(np.int64))], ["_key", "fingerprint"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("_key"), "text").mapInArrow(run, f"_key {kind}, fingerprint long").withColumnRenamed("_key", key)


def covering_masks(max_bits: int = MAX_BITS) -> list[int]:
    """Bit masks such that any two values within ``max_bits`` bits agree under one of them."""
    vectors = (1 << (max_bits + 1)) - 1
    masks = [sum(1 << i for i in range(BITS) if ((1 + i % vectors) & v).bit_count() % 2) for v in range(1, vectors + 1)]
    return [_signed(m) for m in masks]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def links(classes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (``a``, ``b``) that join all ``node`` of ``classes`` within ``max_bits`` bits.

    ``classes`` has distinct ``fingerprint`` values, each with its ``node``.  Every pair within the
    distance is connected by the links, though not always directly.
    """
    tables = F.array(*[F.struct(F.lit(k).alias("table"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits"))
                       for k, m in enumerate(covering_masks(max_bits))])
    placed = classes.select("fingerprint", "node", F.explode(tables).alias("bucket"))
    shared = placed.groupBy("bucket").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low <> high")
    company = stored(placed.join(shared.select("bucket"), "bucket", "left_semi").select("fingerprint", "node").distinct(),
                     "simhash-company")
    reach = (max_bits + 1) // 2
    flips = [_signed(sum(1 << i for i in c)) for k in range(reach + 1) for c in combinations(range(BITS), k)]
    around = company.select("fingerprint", "node", F.explode(F.transform(
        F.array(*map(F.lit, flips)), lambda f: f.bitwiseXOR(F.col("fingerprint")))).alias("near"))
    met = around.groupBy("near").agg(F.collect_set(F.struct("node", "fingerprint")).alias("members")).where(F.size("members") > 1)
    if max_bits % 2 == 0:
        # All members are within the distance of each other, so links to the first join them all.
        return met.select(F.array_min("members")["node"].alias("a"), F.explode("members.node").alias("b")).where("a <> b").distinct()
    pairs = met.select(F.explode("members").alias("x"), "members").select("x", F.explode("members").alias("y"))
    close = F.bit_count(F.col("x.fingerprint").bitwiseXOR(F.col("y.fingerprint"))) <= max_bits
    return pairs.where((F.col("x.node") < F.col("y.node")) & close).select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct()


def near_duplicates(docs: DataFrame, key: str = "doc_id", shingle_words: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: ``key``, ``fingerprint`` and ``component_id``, its group's smallest key."""
    prints = stored(fingerprints(docs, key, shingle_words), "simhash-fingerprints")
    classes = stored(prints.groupBy("fingerprint").agg(F.min(key).alias("node")), "simhash-classes")
    groups = components(links(classes, max_bits))
    named = classes.join(groups, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "fingerprint").select(key, "fingerprint", "component_id")
