"""Removing repeated byte strings, found at sampled anchors.

A string of ``length`` bytes is repeated if it also starts at an earlier place: in a document with a
smaller key, or earlier in the same one.  Every byte in a repeated string goes.

Strings are compared by hashes.  Two things keep their number small:

* Of all 32-byte strings within a string of ``length`` bytes, the one with the smallest hash is its *anchor*.
  Equal strings have equal anchors, so only strings around equal anchors can be copies.  About one position in 35
  is an anchor.
* Neighbouring strings with the same anchor form a *run*, which is compared as a whole by the hashes of its first
  and last string.  Of equal runs, all but the earliest go without a look at their strings.  Single strings
  are compared only where an anchor has different runs, which happens where copies begin, end or differ.

Spark deals the runs and strings to tasks by their hashes; within a task, numpy sorts them.

Defined results for unusual input: null and empty texts have no bytes; repeated rows of one key count
as earlier and later text of the same document; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourwise.llm.hashing import PLAIN, join_names, mix, second, short, texts_of
from hourwise.llm.packed import RECORDS, check_places, parts, read_parts, send, settle, shares, unlike
from hourwise.llm.passages import WINDOW as STRING
from hourwise.llm.passages import later_places
from hourwise.llm.storage import stored

LENGTH = 100
ANCHOR_BYTES = 32
CHUNK = 1 << 18
# A run: the rank of its anchor and its own, and its first string's place and number of strings.
RUN = np.dtype([("anchor", "<u8"), ("run", "<u8"), ("key", "<i8"), ("at", "<u4"), ("count", "<u4")])
# What a part learns about places: 0 to rank the strings there, else the strings there are repeated.
NOTE = np.dtype([("at", "<u4"), ("count", "<u4"), ("repeated", "u1")])
_BASE = 0x9FB21C651E98DF25
_FORWARD = np.cumprod(np.r_[np.uint64(1), np.full(CHUNK + 1024, _BASE, np.uint64)])
_BACK = np.cumprod(np.r_[np.uint64(1), np.full(CHUNK + 1024, pow(_BASE, -1, 1 << 64), np.uint64)])


def _first_ranks(data: np.ndarray) -> np.ndarray:
    """Ranks of all strings of `ANCHOR_BYTES` bytes in ``data``, which is at most a chunk long."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(PLAIN.coefficients[data] * _FORWARD[:len(data)], out=sums[1:])
    return mix((sums[ANCHOR_BYTES:] - sums[:-ANCHOR_BYTES]) * _BACK[:len(data) - ANCHOR_BYTES + 1])


def _ranks(first: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """Ranks of the strings of ``length`` bytes at ``at``, by pairs of ranks at growing offsets."""
    if length <= 2 * ANCHOR_BYTES:
        return join_names(first[at], first[at + length - ANCHOR_BYTES])
    half = ANCHOR_BYTES
    while 2 * half < length:
        half *= 2
    return join_names(_ranks(first, at, half), _ranks(first, at + length - half, half))


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least value in each window of ``width`` neighbours."""
    done, size = values, 1
    while 2 * size <= width:
        done, size = np.minimum(done[:-size], done[size:]), 2 * size
    return np.minimum(done[:len(values) - width + 1], done[width - size:][:len(values) - width + 1])


def _chunks(offsets: np.ndarray, length: int) -> Iterator[tuple[int, int]]:
    """Ranges of bytes that together hold each string of every text once, and none of two texts."""
    for a, b in zip(offsets, offsets[1:]):
        while b - a >= length:
            yield int(a), int(min(b, a + CHUNK))
            a += CHUNK - length + 1


def _bytes(batches: Iterator[pa.RecordBatch], dtype: np.dtype) -> Iterator[tuple]:
    """For each batch of a part: part, notes, documents, their bytes and offsets, and the bytes before."""
    part, before = None, 0
    for at, notes, batch in read_parts(batches, dtype):
        if at != part:
            part, before = at, 0
        data, offsets = texts_of(batch.column("text"))
        check_places(before + len(data))
        yield part, notes, batch, data, offsets, before
        before += len(data)


def _joined(pieces: list[np.ndarray], dtype: np.dtype) -> np.ndarray:
    return np.concatenate(pieces) if pieces else np.zeros(0, dtype)


def _runs(docs: DataFrame, key: str, length: int) -> DataFrame:
    """Notes on runs: repeated as a whole, or to be looked at string by string."""
    count = shares(docs.sparkSession)

    def runs_of(data: np.ndarray, doc: int) -> np.ndarray:
        first = _first_ranks(data)
        # The low bits hold the position, so that the leftmost of equal strings is the anchor.
        low = np.uint64((1 << 20) - 1)
        anchor = (_least((mix(first) & ~low) | np.arange(len(first), dtype=np.uint64), length - ANCHOR_BYTES + 1) & low).astype(np.int64)
        begin = np.r_[0, np.flatnonzero(np.diff(anchor)) + 1]
        end = np.r_[begin[1:], len(anchor)] - 1
        out = np.empty(len(begin), RUN)
        out["anchor"] = first[anchor[begin]]
        shape = ((anchor[begin] - begin) << 32) + (end - begin)
        out["run"] = join_names(join_names(_ranks(first, begin, length), _ranks(first, end, length)), shape.astype(np.uint64))
        out["key"], out["at"], out["count"] = doc, begin, end - begin + 1
        return out

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _, batch, data, offsets, before in _bytes(batches, NOTE):
            keys, found = batch.column("_key").to_numpy(), []
            for a, b in _chunks(offsets, length):
                found.append(runs_of(data[a:b], keys[np.searchsorted(offsets, a, "right") - 1]))
                found[-1]["at"] += a + before
            runs = _joined(found, RUN)
            _, first = np.unique(runs["run"], return_index=True)
            sent = runs[first]
            yield send(part, count, sent["anchor"], sent, _notes(np.delete(runs, first), True))

    def compare(records: np.ndarray, from_parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = np.lexsort((records["at"], records["key"], records["run"], records["anchor"]))
        records, from_parts = records[order], from_parts[order]
        group = np.r_[0, np.cumsum(np.diff(records["anchor"]) != 0)][:len(records)]
        copy = np.r_[False, (np.diff(group) == 0) & (np.diff(records["run"]) == 0)][:len(records)]
        mixed = np.bincount(group, ~copy)[group] > 1 if len(records) else copy
        look = mixed & ~copy
        return (np.r_[from_parts[copy], from_parts[look]],
                np.r_[_notes(records[copy], True), _notes(records[look], False)])

    return settle(parts(docs, key).mapInArrow(run, RECORDS), RUN, compare)


def _notes(records: np.ndarray, repeated: bool) -> np.ndarray:
    out = np.empty(len(records), NOTE)
    out["at"], out["repeated"] = records["at"], repeated
    out["count"] = records["count"] if "count" in records.dtype.names else 1
    return out


def _places(notes: np.ndarray, before: int, size: int) -> np.ndarray:
    """Marks on the places that ``notes`` cover among ``size`` bytes after ``before``."""
    begin = np.clip(notes["at"].astype(np.int64) - before, 0, size)
    end = np.clip(notes["at"].astype(np.int64) + notes["count"] - before, 0, size)
    change = np.bincount(begin, minlength=size + 1) - np.bincount(end, minlength=size + 1)
    return np.cumsum(change[:-1]) > 0


def _strings(docs: DataFrame, key: str, length: int, runs: DataFrame) -> DataFrame:
    """Notes on all repeated strings: those in copied runs, and those found one by one."""
    count = shares(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, notes, batch, data, offsets, before in _bytes(batches, NOTE):
            keys, records = batch.column("_key").to_numpy(), []
            look = _places(notes[notes["repeated"] == 0], before, len(data))
            for a, b in _chunks(offsets, length):
                at = np.flatnonzero(look[a:b - length + 1])
                if len(at):
                    ranks = _first_ranks(data[a:b])
                    records.append(np.empty(len(at), STRING))
                    records[-1]["name"], records[-1]["at"] = _ranks(ranks, at, length), at + a + before
                    records[-1]["check"] = short(_ranks(second(ranks), at, length))
                    records[-1]["key"] = keys[np.searchsorted(offsets, a, "right") - 1]
            strings = _joined(records, STRING)
            new = unlike(strings["name"], strings["check"])
            copied = notes[(notes["repeated"] == 1) & (notes["at"] >= before) & (notes["at"] < before + len(data))]
            yield send(part, count, strings["name"][new], strings[new],
                       np.r_[copied, _notes(strings[~new], True)])

    def compare(records: np.ndarray, from_parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        to, at = later_places(records, from_parts)
        order = np.lexsort((at, to))
        to, at = to[order], at[order].astype(np.int64)
        # Neighbouring strings share a note.
        begin = np.flatnonzero(np.r_[True, (np.diff(to) != 0) | (np.diff(at) != 1)][:len(at)])
        notes = np.empty(len(begin), NOTE)
        notes["at"], notes["count"], notes["repeated"] = at[begin], np.diff(np.r_[begin, len(at)]), 1
        return to[begin], notes

    return settle(parts(docs, key, runs).mapInArrow(run, RECORDS), STRING, compare)


def without_repeats(docs: DataFrame, key: str = "doc_id", length: int = LENGTH) -> DataFrame:
    """One row per document: ``key``, ``n_bytes``, ``removed`` (``first`` byte and ``end`` of each run of
    removed bytes) and ``kept``, the other bytes."""
    if length < 2 * ANCHOR_BYTES:
        raise ValueError(f"strings need at least {2 * ANCHOR_BYTES} bytes")
    span = pa.struct([("first", pa.int64()), ("end", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, notes, batch, data, offsets, before in _bytes(batches, NOTE):
            begun = np.r_[0, np.cumsum(_places(notes, before, len(data)))]
            ends = np.arange(1, len(data) + 1)
            gone = begun[ends] > begun[np.maximum(ends - length, 0)]
            spans, kept = [], []
            for a, b in zip(offsets, offsets[1:]):
                edges = np.flatnonzero(np.diff(np.r_[False, gone[a:b], False]))
                spans.append([{"first": int(x), "end": int(y)} for x, y in edges.reshape(-1, 2)])
                kept.append((data[a:b][~gone[a:b]] if len(edges) else data[a:b]).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("_key"), pa.array(np.diff(offsets)), pa.array(spans, pa.list_(span)),
                                              pa.array(kept, pa.binary())], ["_key", "n_bytes", "removed", "kept"])

    runs = stored(_runs(docs, key, length), "string-runs")
    strings = stored(_strings(docs, key, length, runs), "string-repeats")
    return parts(docs, key, strings).mapInArrow(
        run, "_key long, n_bytes long, removed array<struct<first:long,end:long>>, kept binary").withColumnRenamed("_key", key)
