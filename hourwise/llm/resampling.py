"""Importance resampling: drawing the documents of a corpus that look most like a target corpus.

A document's features are its word n-grams, hashed to a fixed number of buckets.  A bucket's *gain* is
the logarithm of how much more often the target texts use it than the corpus does; the gains are one array,
which scores a document by the mean over its features.  Gumbel noise drawn from the hash of the key is added,
so that taking the highest scores draws without replacement, in proportion to the weights.

The highest scores are found without sorting the corpus.  A distributed quickselect draws random pivots, counts
exactly how many candidates lie below, at and above each, and goes on between the two pivots that enclose
the last winner.  Only the winners are sorted and ranked.  The driver sees counts and pivots, never
scores of all documents.

Defined results for unusual input: a null text has no features and the weight 0; equally high scores go to
the smaller key, and rows that repeat a key are drawn one by one; a null key ranks before the others; without
target texts all gains come from the corpus alone; an empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourwise.llm.arrow import slices
from hourwise.llm.storage import stored

BUCKETS = 10_000
LONGEST = 1
LEAST_WORDS = 20
PERCENT = 10
SEED = 2024
PIVOTS = 63
# Words are runs of ASCII letters and digits and of all characters beyond ASCII; A-Z count as a-z.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def _features(text: str | None, longest: int) -> tuple[int, np.ndarray]:
    """The number of words, and the hash of each run of up to ``longest`` words."""
    words = (text or "").encode().translate(_FOLD).split()
    runs = list(map(crc32, words))
    for size in range(2, longest + 1):
        runs += [crc32(b" ".join(words[i:i + size])) for i in range(len(words) - size + 1)]
    return len(words), np.array(runs, np.int64)


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS, longest: int = LONGEST) -> np.ndarray:
    """How many features of all ``texts`` fall into each bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in slices(batches):
            for text in batch.column("text"):
                counts += np.bincount(_features(text.as_py(), longest)[1] % buckets, minlength=buckets)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), pa.array(counts)], ["bucket", "n"])

    found = texts.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(buckets, np.int64)
    counts[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of the smoothed shares of each bucket, rounded down."""
    s, t = corpus.astype(float), target.astype(float)
    ratio = (t + 1) * (s.sum() + len(s)) / ((s + 1) * (t.sum() + len(t)))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def scored(docs: DataFrame, gains: np.ndarray, key: str = "doc_id", longest: int = LONGEST, seed: int = SEED) -> DataFrame:
    """One row per document: ``key``, ``n_words``, ``n_features``, ``weight`` and ``score``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for text in batch.column("text"):
                n_words, runs = _features(text.as_py(), longest)
                rows.append((n_words, len(runs), int(gains[runs % len(gains)].sum()) // len(runs) if len(runs) else 0))
            # The first 32 bits of the digest, as a number strictly between 0 and 1.
            draws = [(int(h[:8], 16) + 0.5) / 4294967296 for h in batch.column("digest").to_pylist()]
            noise = [math.floor(-1000 * math.log(-math.log(u))) for u in draws]
            columns = np.array(rows, np.int64).T
            yield pa.RecordBatch.from_arrays([batch.column("_key"), *map(pa.array, (*columns, columns[2] + noise))],
                                             ["_key", "n_words", "n_features", "weight", "score"])

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    read = docs.select(F.col(key).alias("_key"), "text", digest.alias("digest"))
    kind = read.schema["_key"].dataType.simpleString()
    return read.mapInArrow(run, f"_key {kind}, n_words long, n_features long, weight long, score long").withColumnRenamed("_key", key)


def key_literal(key: str, rows: DataFrame) -> Column:
    return F.from_json(F.lit(key), rows.schema["rank_key"].dataType)


def last_winner(candidates: DataFrame, count: int, pivots: int = PIVOTS) -> str | None:
    """The ``count``-th smallest ``rank_key`` among ``candidates``, a struct that no two rows share, as JSON."""
    if not count:
        return None
    below, low, high, turn = 0, None, None, 0
    while True:
        left = candidates
        if low is not None:
            left = left.where(F.col("rank_key") > key_literal(low, candidates))
        if high is not None:
            left = left.where(F.col("rank_key") < key_literal(high, candidates))
        drawn = left.orderBy(F.xxhash64(F.lit(turn), "rank_key")).limit(pivots).orderBy("rank_key")
        drawn = [r[0] for r in drawn.select(F.to_json("rank_key")).collect()]
        # An even place lies between two pivots, an odd one at a pivot.
        keys = F.array(*(key_literal(key, candidates) for key in drawn))
        place = F.aggregate(keys, F.lit(0), lambda n, p: n + (F.col("rank_key") > p).cast("int") + (F.col("rank_key") >= p).cast("int"))
        counts = dict(left.groupBy(place.alias("place")).count().collect())
        reached = list(accumulate((counts.get(i, 0) for i in range(2 * len(drawn) + 1)), initial=below))
        at = next(i for i in range(len(reached) - 1) if reached[i + 1] >= count)
        if at % 2:
            return drawn[at // 2]
        below, turn = reached[at], turn + 1
        low, high = drawn[at // 2 - 1] if at else low, drawn[at // 2] if at // 2 < len(drawn) else high


def ranked(rows: DataFrame, order: str) -> DataFrame:
    """``rows`` with ``rank``, from 1 on, in the order of a column; no task sees more than a range of it."""
    parts = stored(rows.orderBy(order).withColumn("_part", F.spark_partition_id()), "ranges")
    sizes = sorted(parts.groupBy("_part").count().collect())
    before = [(part, n) for (part, _), n in zip(sizes, accumulate((n for _, n in sizes), initial=0))]
    # One row for each partition.
    starts = F.broadcast(rows.sparkSession.createDataFrame(before, "_part int, _before long"))
    own = F.row_number().over(Window.partitionBy("_part").orderBy(order))
    return parts.withColumn("rank", own).join(starts, "_part").withColumn("rank", F.col("_before") + F.col("rank")).drop("_part", "_before")


def resample(docs: DataFrame, target: DataFrame, key: str = "doc_id", percent: int = PERCENT, least_words: int = LEAST_WORDS,
             buckets: int = BUCKETS, longest: int = LONGEST, seed: int = SEED) -> DataFrame:
    """One row per document: ``key``, ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank``, null if not drawn.

    Of the documents with ``least_words`` words or more, ``percent`` of a hundred are drawn, rounded down.
    """
    gains = bucket_gains(bucket_counts(docs, buckets, longest), bucket_counts(target, buckets, longest))
    # The row number tells rows with the same key apart; it is stored, so it stays as it is.
    own = F.struct(F.negate("score").alias("score"), F.col(key).alias("key"), F.monotonically_increasing_id().alias("row"))
    every = stored(scored(docs, gains, key, longest, seed).withColumn("rank_key", own), "scores")
    candidates = every.where(F.col("n_words") >= least_words)
    last = last_winner(candidates, percent * candidates.count() // 100)
    if last is None:
        return every.withColumn("rank", F.lit(None).cast("long")).drop("rank_key")
    won = (F.col("n_words") >= least_words) & (F.col("rank_key") <= key_literal(last, every))
    others = every.where(~won).withColumn("rank", F.lit(None).cast("long"))
    return ranked(every.where(won), "rank_key").union(others).drop("rank_key")
