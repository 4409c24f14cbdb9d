"""Removing repeated word passages, found at difference-cover anchors.

A window of ``window`` words is repeated if its words also stand, in the same order, at an earlier place:
in a document with a smaller key, or earlier in the same one.  Every word in a repeated window goes.

Names are compared at a few positions only.  The positions of a document are taken modulo 13, and those
in the difference cover {0, 1, 3, 9} are anchors.  For any two places, within 13 steps both are at an
anchor together.  So two equal windows share an anchor at the same distance from their starts, followed
by at least ``window - 12`` equal words.

1. Name those words at each anchor.  Anchors whose name occurs once are dropped.
2. Extend: name all windows that hold an anchor left over, and find the earliest of equal ones.
3. Remove the words of the others.

Anchors are compared by 64-bit hashes, and windows, which decide what goes, by 96 bits.  Defined results for unusual input: null and empty texts have no words;
repeated rows of one key count as earlier and later text of the same document; an empty table gives an
empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourwise.llm.hashing import PLAIN, Words, name_words, second, short, texts_of, whole, window_names
from hourwise.llm.packed import RECORDS, check_places, parts, read_parts, send, settle, shares, unlike
from hourwise.llm.storage import stored

WINDOW_WORDS = 20
PERIOD, COVER = 13, (0, 1, 3, 9)
PLACE = np.dtype("<u4")
ANCHOR = np.dtype([("name", "<u8"), ("at", "<u4")])
WINDOW = np.dtype([("name", "<u8"), ("check", "<u4"), ("key", "<i8"), ("at", "<u4")])


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, pa.RecordBatch, Words, int]]:
    """For each batch of a part: part, notes, documents, their words, and the part's words before them."""
    part, before = None, 0
    for at, notes, batch in read_parts(batches, PLACE):
        if at != part:
            part, before = at, 0
        words = name_words(*texts_of(batch.column("text")), PLAIN)
        check_places(before + len(words.names))
        yield part, notes, batch, words, before
        before += len(words.names)


def _within(notes: np.ndarray, before: int, count: int) -> np.ndarray:
    """Marks at the places in ``notes`` among ``count`` words after ``before``."""
    marks = np.zeros(count, bool)
    marks[notes[(notes >= before) & (notes < before + count)].astype(np.int64) - before] = True
    return marks


def _anchors(docs: DataFrame, key: str, window: int) -> DataFrame:
    """Notes with the anchors whose following words occur more than once."""
    count, length = shares(docs.sparkSession), window - PERIOD + 1
    cover = np.isin(np.arange(PERIOD), COVER)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _, _, words, before in _words(batches):
            names = window_names(words.names, length)
            own = np.arange(len(names)) - np.repeat(words.first[:-1], np.diff(words.first))[:len(names)]
            at = np.flatnonzero(cover[own % PERIOD] & whole(words.first, length, len(names)))
            found, first, inverse, times = np.unique(names[at], return_index=True, return_inverse=True, return_counts=True)
            # A name that this batch has twice is sent twice, which tells the receiver enough.
            extra = np.flatnonzero(times[inverse] > 1)
            extra = extra[extra != first[inverse[extra]]]
            second = extra[np.unique(inverse[extra], return_index=True)[1]]
            sent = at[np.r_[first, second]]
            settled = np.setdiff1d(at[extra], at[second], assume_unique=True)
            records = np.empty(len(sent), ANCHOR)
            records["name"], records["at"] = names[sent], sent + before
            yield send(part, count, names[sent], records, (settled + before).astype(PLACE))

    def repeated(records: np.ndarray, from_parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(records["name"])
        same = np.diff(records["name"][order]) == 0
        found = order[np.r_[same, False] | np.r_[False, same]] if len(order) else order
        return from_parts[found], records["at"][found]

    return settle(parts(docs, key).mapInArrow(run, RECORDS), ANCHOR, repeated)


def _windows(docs: DataFrame, key: str, window: int, anchors: DataFrame) -> DataFrame:
    """Notes with the starts of windows that also stand at an earlier place."""
    count = shares(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, notes, batch, words, before in _words(batches):
            names = window_names(words.names, window)
            live = np.r_[0, np.cumsum(_within(notes, before, len(words.names)))]
            starts = np.arange(len(names))
            at = np.flatnonzero((live[starts + PERIOD] > live[starts]) & whole(words.first, window, len(names)))
            checks = short(window_names(second(words.names), window)[at])
            new = unlike(names[at], checks)
            sent, later = at[new], at[~new]
            records = np.empty(len(sent), WINDOW)
            records["name"], records["check"], records["at"] = names[sent], checks[new], sent + before
            records["key"] = batch.column("_key").to_numpy()[np.searchsorted(words.first, sent, "right") - 1]
            yield send(part, count, names[sent], records, (later + before).astype(PLACE))

    return settle(parts(docs, key, anchors).mapInArrow(run, RECORDS), WINDOW, later_places)


def later_places(records: np.ndarray, from_parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All but the earliest of the records with equal names."""
    order = np.lexsort((records["at"], records["key"], records["check"], records["name"]))
    found = order[1:][(np.diff(records["name"][order]) == 0) & (np.diff(records["check"][order]) == 0)]
    return from_parts[found], records["at"][found]


def without_repeats(docs: DataFrame, key: str = "doc_id", window: int = WINDOW_WORDS) -> DataFrame:
    """One row per document: ``key``, ``n_words``, ``n_removed`` and ``kept``, the words left with one
    space between them."""
    if window < PERIOD:
        raise ValueError(f"a window needs at least {PERIOD} words")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, notes, batch, words, before in _words(batches):
            starts = _within(notes, before, len(words.names))
            begun = np.r_[0, np.cumsum(starts)]
            ends = np.arange(1, len(starts) + 1)
            gone = begun[ends] > begun[np.maximum(ends - window, 0)]
            kept, removed = [], []
            for text, a, b in zip(batch.column("text").to_pylist(), words.first, words.first[1:]):
                left = (text or "").encode().split()
                removed.append(int(np.count_nonzero(gone[a:b])))
                kept.append(b" ".join(compress(left, (~gone[a:b]).tolist()) if removed[-1] else left).decode())
            yield pa.RecordBatch.from_arrays([batch.column("_key"), pa.array(np.diff(words.first)), pa.array(removed, pa.int64()),
                                              pa.array(kept, pa.string())], ["_key", "n_words", "n_removed", "kept"])

    anchors = stored(_anchors(docs, key, window), "passage-anchors")
    windows = stored(_windows(docs, key, window, anchors), "passage-windows")
    return parts(docs, key, windows).mapInArrow(run, "_key long, n_words long, n_removed long, kept string").withColumnRenamed("_key", key)
