"""Finding benchmark passages in documents by a prefix-filtered join.

An item's windows are its runs of ``window_words`` words; a shorter item is one window.  A document
holds a window only if it holds all of the window's shingles, so it is enough to look for one of them:
the *prefix* of a window is its rarest shingle, by counts over all documents.

1. Count the benchmark's shingles in the documents, and order each window's shingles by that count.
2. Look for the prefixes.  Where one is found, the window has to begin as many words before it as in
   the item (positional bound) and to end within the document (length bound).
3. Join what is left with the windows, and verify the whole window.

Steps 1 and 2 read the documents in place and send on only shingles that pass a bit table of the
benchmark's shingles.  The table's size is fixed, so what is broadcast doesn't grow with the
benchmark; a fuller table only lets more shingles through to the join.

Words are compared without regard to the case of A-Z: runs of ASCII letters and digits and of any
characters beyond ASCII.  Defined results for unusual input: null and empty texts have no words and
no windows; an item without words is never found; repeated items are all found; repeated rows of a
document are reported each; empty tables give empty or clean results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourwise.llm.arrow import slices
from hourwise.llm.hashing import FOLDED, mix, name_words, signed, texts_of, whole, window_names
from hourwise.llm.storage import stored

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
TABLE_BITS = 24


def _shingles(names: np.ndarray, words: int) -> np.ndarray:
    # The length is part of the name, so that short items' shingles stay apart.
    return mix(window_names(names, words) + np.uint64(words))


def benchmark_windows(items: DataFrame, window_words: int = WINDOW_WORDS, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row per window and shingle: ``item_id``, ``window`` (word names), ``shingle``, ``size``
    (its words) and ``lead``, the words before it in the window."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = name_words(*texts_of(batch.column("text")), FOLDED)
            rows = []
            for item, a, b in zip(batch.column("item_id").to_pylist(), words.first, words.first[1:]):
                names = words.names[a:b]
                length, size = min(window_words, len(names)), min(shingle_words, len(names))
                if length:
                    shingles = _shingles(names, size).view(np.int64).tolist()
                    listed = names.view(np.int64).tolist()
                    rows += [(item, listed[s:s + length], shingles[s + lead], size, lead)
                             for s in range(len(names) - length + 1) for lead in range(length - size + 1)]
            columns = list(zip(*rows)) or [[]] * 5
            kinds = (batch.schema.field("item_id").type, pa.list_(pa.int64()), pa.int64(), pa.int32(), pa.int32())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             ["item_id", "window", "shingle", "size", "lead"])

    kind = items.schema["item_id"].dataType.simpleString()
    return items.select("item_id", "text").mapInArrow(
        run, f"item_id {kind}, window array<long>, shingle long, size int, lead int")


class _BitTable:
    """A table of ``2**TABLE_BITS`` bits that holds every shingle it was made from."""

    def __init__(self, shingles: DataFrame):
        place = F.shiftrightunsigned("shingle", 64 - TABLE_BITS)
        filled = (shingles.select(F.shiftright(place, 3).alias("at"), (place % 8).cast("int").alias("bit"))
                  .groupBy("at").agg(F.expr("bit_or(shiftleft(1, bit))").alias("bits")).toArrow())
        bits = np.zeros(1 << (TABLE_BITS - 3), np.uint8)
        bits[filled["at"].to_numpy()] = filled["bits"].to_numpy()
        self.bits = shingles.sparkSession.sparkContext.broadcast(bits)

    def holding(self, names: np.ndarray) -> np.ndarray:
        """Positions of the names that may be in the table."""
        place = (names >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
        return np.flatnonzero((self.bits.value[place >> 3] >> (place & 7).astype(np.uint8)) & 1)


def _found(batch: pa.RecordBatch, sizes: list[int], table: _BitTable):
    """The words of a batch, and for each shingle size the names and positions in the table."""
    words = name_words(*texts_of(batch.column("text")), FOLDED)
    found = []
    for size in sizes:
        names = _shingles(words.names, size)
        at = table.holding(names)
        found.append((size, names, at[whole(words.first, size, len(names))[at]]))
    return words, found


def _frequencies(docs: DataFrame, sizes: list[int], table: _BitTable) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            _, found = _found(batch, sizes, table)
            names, counts = np.unique(np.concatenate([names[at] for _, names, at in found] or [np.zeros(0, np.uint64)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([signed(names), pa.array(counts)], ["shingle", "times"])

    return docs.select("text").mapInArrow(run, "shingle long, times long").groupBy("shingle").agg(F.sum("times").alias("times"))


def _candidates(docs: DataFrame, key: str, sizes: list[int], table: _BitTable, window_words: int) -> DataFrame:
    """Per document, its number of words, and each prefix found with the words around it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, found = _found(batch, sizes, table)
            hits = [[] for _ in range(batch.num_rows)]
            listed = words.names.view(np.int64)
            for size, names, at in found:
                rows = np.searchsorted(words.first, at, "right") - 1
                for i, row in zip(at.tolist(), rows.tolist()):
                    low = max(int(words.first[row]), i - window_words + size)
                    high = min(int(words.first[row + 1]), i + window_words)
                    hits[row].append({"shingle": int(names[i].view(np.int64)), "at": i - int(words.first[row]),
                                      "before": i - low, "around": listed[low:high].tolist()})
            hit = pa.struct([("shingle", pa.int64()), ("at", pa.int64()), ("before", pa.int32()), ("around", pa.list_(pa.int64()))])
            yield pa.RecordBatch.from_arrays(
                [batch.column("_key"), pa.array(np.diff(words.first)), pa.array(hits, pa.list_(hit))], ["_key", "n_words", "hits"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("_key"), "text").mapInArrow(
        run, f"_key {kind}, n_words long, hits array<struct<shingle:long,at:long,before:int,around:array<long>>>")


def benchmark_hits(docs: DataFrame, items: DataFrame, key: str = "doc_id", window_words: int = WINDOW_WORDS,
                   shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Per document: ``key``, ``n_words``, ``spans`` and ``items``.

    ``spans`` are the found windows (first word, word after the last) in order, and ``items`` the
    sorted ids of the items they belong to.
    """
    windows = stored(benchmark_windows(items, window_words, shingle_words), "benchmark-windows")
    sizes = sorted(r.size for r in windows.select("size").distinct().collect())  # shingle_words values at most
    times = _frequencies(docs, sizes, _BitTable(windows))
    rarest = F.min_by(F.struct("shingle", "size", "lead"), F.struct(F.coalesce("times", F.lit(0)), "shingle", "lead"))
    prefixes = stored(windows.join(times, "shingle", "left").groupBy("item_id", "window").agg(rarest.alias("p"))
                      .select("item_id", "window", "p.*"), "benchmark-prefixes")
    scanned = stored(_candidates(docs, key, sizes, _BitTable(prefixes), window_words).withColumn("_row", F.monotonically_increasing_id()),
                     "benchmark-candidates")
    hit = scanned.select("_row", F.explode("hits").alias("hit")).select("_row", "hit.*")
    start, length = F.col("before") - F.col("lead"), F.size("window")
    fits = (start >= 0) & (start + length <= F.size("around"))
    same = F.slice("around", F.greatest(start, F.lit(0)) + 1, length) == F.col("window")
    spans = (hit.join(prefixes, "shingle").where(fits & same)
             .select("_row", "item_id", F.struct((F.col("at") - F.col("lead")).alias("first"),
                                                 (F.col("at") - F.col("lead") + length).alias("end")).alias("span"))
             .groupBy("_row").agg(F.sort_array(F.collect_set("span")).alias("spans"),
                                  F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items")))
    return scanned.select("_row", "_key", "n_words").join(spans, "_row", "left").select(
        F.col("_key").alias(key), "n_words", F.coalesce("spans", F.array().cast("array<struct<first:bigint,end:bigint>>")).alias("spans"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def covered_words(spans: Column) -> Column:
    """Number of words in any of the ordered ``spans``."""
    start = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("words"))
    return F.aggregate(spans, start, lambda s, x: F.struct(
        F.greatest(s["end"], x["end"]).alias("end"),
        (s["words"] + F.greatest(x["end"] - F.greatest(s["end"], x["first"]), F.lit(0))).alias("words")), lambda s: s["words"])
