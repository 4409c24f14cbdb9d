"""Exact duplicates, found with an index of live digests that texts can join and leave.

The index is split into shares by digest.  A share holds the digests of its live texts, with the number of
documents that have each and the document that stays, and a cuckoo filter over them: two possible buckets
of four slots for each digest, a slot being 16 bits of the digest and the place where the whole digest is
stored.  A digest without a match in its buckets is new.  A match is compared with the stored digest, so a chance
match is never taken for a copy.  When no slot can be freed, the filter is rebuilt with twice the buckets from
the stored digests.

`add_documents` and `remove_documents` return the next state of an index.  Copies are counted before they
travel, so a text that a third of all documents share sends one record per task.  The documents of an
index are kept as keys and digests, and are only read again for texts whose staying document left.

Defined results for unusual input: a null text is an empty one; of equal texts the document with the largest
key stays, and a null key is the smallest; rows that repeat both key and text are one document; other columns
are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourwise.llm.storage import stored

SLOTS = 4
MOST_MOVES = 200
SHARE_ROWS = 500_000
# A text that more than this part of all documents have is a frequent one; there can't be more than 10,000 of them.
FREQUENT = 1e-4
NO_KEY = -(1 << 63)
_MIX = np.uint64(0x9E3779B97F4A7C15)
# Digests are rows of four numbers.  A row of this kind is a share of the index, or a change to one, in packed arrays.
STATE = {"digests": np.uint64, "keepers": np.int64, "counts": np.int64, "marks": np.uint16, "places": np.int32}
STATE_SCHEMA = "share int, " + ", ".join(f"{name} binary" for name in STATE)
ARROW_SCHEMA = pa.schema([("share", pa.int32()), *((name, pa.binary()) for name in STATE)])


class CuckooIndex:
    """Live digests with a keeper and a count each, found through a cuckoo filter."""

    def __init__(self, digests: np.ndarray, keepers: np.ndarray, counts: np.ndarray, marks: np.ndarray | None = None, places: np.ndarray | None = None):
        self.digests, self.keepers, self.counts = digests.reshape(-1, 4), keepers.copy(), counts.copy()
        if marks is None:
            self._rebuild(1)
        else:
            self.marks, self.places = marks.reshape(-1, SLOTS).copy(), places.reshape(-1, SLOTS).copy()

    def _rebuild(self, buckets: int) -> None:
        """File all stored digests into an empty filter, with more buckets until they fit."""
        while buckets * SLOTS < len(self.digests):
            buckets *= 2
        while True:
            self.marks, self.places = np.zeros((buckets, SLOTS), np.uint16), np.zeros((buckets, SLOTS), np.int32)
            if self._file(np.arange(len(self.digests))):
                return
            buckets *= 2

    def _homes(self, digests: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The mark of each digest and its two buckets."""
        marks = np.maximum(digests[:, 0].astype(np.uint16), 1)
        first = (digests[:, 1] % np.uint64(len(self.marks))).astype(np.int64)
        return marks, first, self._other(first, marks)

    def _other(self, buckets: np.ndarray, marks: np.ndarray) -> np.ndarray:
        jump = (marks.astype(np.uint64) * _MIX) >> np.uint64(32)
        return buckets ^ (jump % np.uint64(len(self.marks))).astype(np.int64)

    def _file(self, places: np.ndarray) -> bool:
        """Give the stored digests at ``places`` a slot each; False if some found none."""
        marks, buckets, _ = self._homes(self.digests[places])
        for turn in range(MOST_MOVES):
            if not len(places):
                return True
            order = np.argsort(buckets, kind="stable")
            marks, buckets, places = marks[order], buckets[order], places[order]
            nth = np.arange(len(buckets)) - np.searchsorted(buckets, buckets)
            free = np.argsort(self.marks[buckets] != 0, axis=1, kind="stable")
            fits = nth < np.count_nonzero(self.marks[buckets] == 0, axis=1)
            slots = free[np.flatnonzero(fits), nth[fits]]
            self.marks[buckets[fits], slots], self.places[buckets[fits], slots] = marks[fits], places[fits]
            marks, buckets, places, nth = marks[~fits], buckets[~fits], places[~fits], nth[~fits]
            # The first one that waits at a full bucket takes a slot there, and what it drives out moves on with the others.
            takes = np.flatnonzero(np.r_[True, buckets[1:] != buckets[:-1]][:len(buckets)])
            slot = (places[takes] + turn) % SLOTS
            at = buckets[takes], slot
            out = self.marks[at], self.places[at]
            self.marks[at], self.places[at] = marks[takes], places[takes]
            marks[takes], places[takes] = out
            buckets = self._other(buckets, marks)
        return False

    def find(self, digests: np.ndarray) -> np.ndarray:
        """Where each digest is stored, or -1."""
        marks, *homes = self._homes(digests)
        found = np.full(len(digests), -1, np.int64)
        for buckets in homes:
            asked, slots = np.nonzero(self.marks[buckets] == marks[:, None])
            places = self.places[buckets[asked], slots]
            same = (self.digests[places] == digests[asked]).all(axis=1)
            found[asked[same]] = places[same]
        return found

    def insert(self, digests: np.ndarray, keepers: np.ndarray, counts: np.ndarray) -> None:
        """Add documents: each of the different ``digests`` has so many new ones, the last of which is its keeper."""
        at = self.find(digests)
        old, new = at >= 0, np.flatnonzero(at < 0)
        self.keepers[at[old]] = np.maximum(self.keepers[at[old]], keepers[old])
        self.counts[at[old]] += counts[old]
        first = len(self.digests)
        self.digests = np.concatenate([self.digests, digests[new]])
        self.keepers, self.counts = np.r_[self.keepers, keepers[new]], np.r_[self.counts, counts[new]]
        if not self._file(np.arange(first, len(self.digests))):
            self._rebuild(2 * len(self.marks))

    def delete(self, digests: np.ndarray) -> None:
        """Take out digests that no document has any more."""
        marks, *homes = self._homes(digests)
        gone = self.find(digests)
        for buckets in homes:
            asked, slots = np.nonzero((self.places[buckets] == gone[:, None]) & (self.marks[buckets] != 0))
            self.marks[buckets[asked], slots] = 0
        left = np.ones(len(self.digests), bool)
        left[gone[gone >= 0]] = False
        if len(left):
            self.places = (np.cumsum(left) - 1).astype(np.int32)[self.places]
        self.digests, self.keepers, self.counts = self.digests[left], self.keepers[left], self.counts[left]


@dataclass(frozen=True)
class DigestIndex:
    """An index on storage: the ``_key`` and ``digest`` of its documents, and a row for each share."""

    documents: DataFrame
    shares: DataFrame
    n_shares: int

    def groups(self) -> DataFrame:
        """One row per live text: ``digest``, ``keeper`` and ``count``."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for row in (row for batch in batches for row in batch.to_pylist()):
                digests, keepers, counts = _unpack(row)[:3]
                yield pa.RecordBatch.from_arrays([_digest_column(digests), pa.array(keepers), pa.array(counts)], ["digest", "keeper", "count"])

        return self.shares.mapInArrow(run, "digest binary, keeper long, count long")


def _unpack(row: dict) -> list[np.ndarray]:
    return [np.frombuffer(row[name], kind) for name, kind in STATE.items() if row[name] is not None]


def _pack(share: int, *arrays: np.ndarray) -> dict:
    return {"share": share, **{name: a.tobytes() for name, a in zip(STATE, arrays)}}


def _digest_column(digests: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.binary(32), digests.size // 4, [None, pa.py_buffer(digests.tobytes())]).cast(pa.binary())


def _counted(digests: np.ndarray, keepers: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One entry per digest, with the largest keeper and the sum of the counts."""
    if not len(digests):
        return digests, keepers, counts
    order = np.lexsort(digests.T)
    digests, keepers, counts = digests[order], keepers[order], counts[order]
    first = np.flatnonzero(np.r_[True, (digests[1:] != digests[:-1]).any(axis=1)])
    return digests[first], np.maximum.reduceat(keepers, first), np.add.reduceat(counts, first)


def _changes(documents: DataFrame, n_shares: int) -> DataFrame:
    """``documents`` (``digest``, ``keeper``, ``count``) as packed changes, equal digests of a batch counted as one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests = np.frombuffer(b"".join(batch.column("digest").to_pylist()), np.uint64).reshape(-1, 4)
            changed = _counted(digests, *(batch.column(c).to_numpy() for c in ("keeper", "count")))
            share = (changed[0][:, 2] % np.uint64(n_shares)).astype(np.int32)
            yield pa.RecordBatch.from_pylist([_pack(n, *(x[share == n] for x in changed)) for n in np.unique(share).tolist()], ARROW_SCHEMA)

    return documents.mapInArrow(run, STATE_SCHEMA)


def _changed(index: DigestIndex, changes: DataFrame) -> DataFrame:
    """The shares of ``index`` after ``changes``; a digest with the count 0 leaves before others join."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        live, changes, share = None, [], None
        for row in (row for batch in batches for row in batch.to_pylist()):
            share = row["share"]
            if row["marks"] is not None:
                live = CuckooIndex(*_unpack(row))
            else:
                changes.append(_unpack(row))
        if share is None:
            return
        live = live or CuckooIndex(*(np.zeros(0, kind) for kind in list(STATE.values())[:3]))
        if changes:
            digests, keepers, counts = map(np.concatenate, zip(*changes))
            digests = digests.reshape(-1, 4)
            live.delete(_counted(digests[counts == 0], keepers[counts == 0], counts[counts == 0])[0])
            live.insert(*_counted(digests[counts > 0], keepers[counts > 0], counts[counts > 0]))
        row = _pack(share, live.digests, live.keepers, live.counts, live.marks, live.places)
        yield pa.RecordBatch.from_pylist([row], ARROW_SCHEMA)

    # Each share has a partition of its own.
    return index.shares.union(changes).repartitionById(index.n_shares, F.col("share")).mapInArrow(run, STATE_SCHEMA)


def empty_index(spark: SparkSession, expected_documents: int, key_type: str = "long") -> DigestIndex:
    """An index without documents, split so that a share gets some `SHARE_ROWS` of those expected."""
    n_shares = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-expected_documents // SHARE_ROWS))
    return DigestIndex(spark.createDataFrame([], f"_key {key_type}, digest binary"), spark.createDataFrame([], STATE_SCHEMA), n_shares)


def add_documents(index: DigestIndex, docs: DataFrame, key: str = "doc_id") -> DigestIndex:
    """``index`` with ``docs`` (``key``, an integer, and ``text``); those that it has already change nothing."""
    digest = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest")
    own = docs.select(F.col(key).cast("long").alias("_key"), digest).distinct()
    known = index.documents.withColumnsRenamed({"_key": "_known", "digest": "_same"})
    new = stored(own.join(known, F.equal_null("_key", "_known") & (F.col("digest") == F.col("_same")), "left_anti"), "digests")
    joined = new.select("digest", F.coalesce("_key", F.lit(NO_KEY)).alias("keeper"), F.lit(1).cast("long").alias("count"))
    shares = stored(_changed(index, _changes(joined, index.n_shares)), "digest-index")
    return DigestIndex(index.documents.union(new), shares, index.n_shares)


def remove_documents(index: DigestIndex, gone: DataFrame, key: str = "doc_id") -> DigestIndex:
    """``index`` without the documents whose keys are in ``gone``."""
    keys = gone.select(F.col(key).cast("long").alias("_key")).distinct()
    left = stored(index.documents.join(keys, "_key", "left_anti"), "digests")
    touched = stored(index.documents.join(keys, "_key", "left_semi").select("digest").distinct(), "touched-digests")
    again = left.join(touched, "digest", "left_semi").groupBy("digest").agg(
        F.max(F.coalesce("_key", F.lit(NO_KEY))).alias("keeper"), F.count("*").alias("count"))
    none = touched.select("digest", F.lit(NO_KEY).alias("keeper"), F.lit(0).cast("long").alias("count"))
    shares = stored(_changed(index, _changes(none.union(again), index.n_shares)), "digest-index")
    return DigestIndex(left, shares, index.n_shares)


def copies(index: DigestIndex) -> DataFrame:
    """One row per document: ``_key``, ``digest``, ``keeper`` (the document that stays) and ``count`` (of equal texts)."""
    shared = stored(index.groups().where("count > 1"), "copied-digests")
    most = FREQUENT * index.documents.count()
    frequent = F.broadcast(shared.where(F.col("count") > most))
    rare = index.documents.join(frequent, "digest", "left_anti").join(shared.where(F.col("count") <= most), "digest", "left")
    return index.documents.join(frequent, "digest").unionByName(rare).select(
        "_key", "digest", F.coalesce("keeper", "_key").alias("keeper"), F.coalesce("count", F.lit(1)).alias("count"))


def exact_duplicates(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """`copies` of the texts in ``docs``."""
    return copies(add_documents(empty_index(docs.sparkSession, docs.count()), docs, key)).withColumnRenamed("_key", key)
