"""Shuffling many small records as packed arrays.

Operators that compare every few bytes of a corpus move far more records than documents.  They keep
them in numpy arrays: a task sends one row per receiver with all records for it, and a receiver sorts
the arrays of its share.  Spark places, sorts, retries and spills these rows like any others.

There are two kinds of share.  *Parts* split the documents by the hash of their key, and a record names
a place in its part by a 32-bit position in the part's texts, taken in order of their keys.  *Receivers*
split records by the hash of what is compared.  What a receiver finds goes back to the parts as notes,
and each part reads its notes and then its documents.  There are as many of each as
``spark.sql.shuffle.partitions``, which should leave some ten MB of text to a part.

A record whose value is frequent would load one receiver.  So a task compares its own records first and
sends each value once; the places that this already settles travel as notes, which are spread by part.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourwise.llm.arrow import slices

PLACES = 1 << 32
NOTES = "part int, note binary"
RECORDS = "receiver int, part int, records binary, note binary"


def shares(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def parts(docs: DataFrame, key: str, notes: DataFrame | None = None) -> DataFrame:
    """Each part in a partition: first its notes, then its documents by key."""
    count = shares(docs.sparkSession)
    rows = docs.select(F.pmod(F.xxhash64(key), F.lit(count)).cast("int").alias("part"), F.lit(None).cast("binary").alias("note"),
                       F.col(key).cast("long").alias("_key"), "text")
    if notes is not None:
        rows = notes.select("part", "note", F.lit(None).cast("long").alias("_key"), F.lit(None).cast("string").alias("text")).union(rows)
    return rows.repartitionById(count, F.col("part")).sortWithinPartitions("part", F.col("note").isNull(), "_key", "text")


def check_places(count: int) -> None:
    """Raise an error if a part has more places than positions can name."""
    if count > PLACES:
        raise ValueError("a part of the documents is too large; raise spark.sql.shuffle.partitions")


def unlike(names: np.ndarray, checks: np.ndarray) -> np.ndarray:
    """Marks on the first of the records with equal names, and on those that only look like it."""
    _, first, inverse = np.unique(names, return_index=True, return_inverse=True)
    marks = checks != checks[first][inverse]
    marks[first] = True
    return marks


def read_parts(batches: Iterator[pa.RecordBatch], dtype: np.dtype) -> Iterator[tuple[int, np.ndarray, pa.RecordBatch]]:
    """Part, its notes (an array of ``dtype``) and documents, for each batch of documents in `parts`."""
    part, notes, held = None, None, []
    for batch in batches:
        numbers, noted = batch.column("part").to_numpy(), batch.column("note").is_valid().to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero((np.diff(numbers) != 0) | (np.diff(noted.astype(np.int8)) != 0)) + 1
        for a, b in zip(np.r_[0, cuts], np.r_[cuts, len(numbers)]):
            if b == a:
                continue
            if numbers[a] != part:
                part, notes, held = int(numbers[a]), None, []
            piece = batch.slice(a, b - a)
            if noted[a]:
                held += piece.column("note").to_pylist()
                continue
            if notes is None:
                notes, held = np.frombuffer(b"".join(held), dtype), []
            for small in slices([piece]):
                yield part, notes, small


def _rows(field: str, target: np.ndarray, records: np.ndarray) -> list[dict]:
    order = np.argsort(target, kind="stable")
    target, records = target[order], records[order]
    cuts = np.flatnonzero(np.diff(target)) + 1
    return [{field: int(target[a]), "data": records[a:b].tobytes()}
            for a, b in zip(np.r_[0, cuts], np.r_[cuts, len(target)]) if b > a]


def send(part: int, count: int, names: np.ndarray, records: np.ndarray, settled: np.ndarray) -> pa.RecordBatch:
    """Rows that take ``records`` to the receivers of their ``names``, and ``settled`` to its part."""
    rows = [{"receiver": r["receiver"], "part": part, "records": r["data"]}
            for r in _rows("receiver", (names >> np.uint64(20)) % np.uint64(count), records)]
    if len(settled):
        rows.append({"receiver": part, "part": part, "note": settled.tobytes()})
    kinds = {"receiver": pa.int32(), "part": pa.int32(), "records": pa.binary(), "note": pa.binary()}
    return pa.RecordBatch.from_arrays([pa.array([r.get(k) for r in rows], kind) for k, kind in kinds.items()], list(kinds))


def settle(sent: DataFrame, dtype: np.dtype, find: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """Notes from what was sent: ``find`` gets a receiver's records and their parts, and returns the
    parts and the notes to send there."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[tuple[int, bytes]]] = {}
        for batch in batches:
            for row in batch.to_pylist():
                if row["note"] is not None:
                    yield pa.RecordBatch.from_arrays([pa.array([row["part"]], pa.int32()), pa.array([row["note"]])], ["part", "note"])
                else:
                    held.setdefault(row["receiver"], []).append((row["part"], row["records"]))
        for receiver in list(held):
            rows = held.pop(receiver)
            records = np.frombuffer(b"".join(r for _, r in rows), dtype)
            from_parts = np.repeat(np.array([p for p, _ in rows], np.int32), [len(r) // dtype.itemsize for _, r in rows])
            del rows
            to, notes = find(records, from_parts)
            found = _rows("part", to, notes)
            yield pa.RecordBatch.from_arrays([pa.array([r["part"] for r in found], pa.int32()),
                                              pa.array([r["data"] for r in found], pa.binary())], ["part", "note"])

    return sent.repartitionById(shares(sent.sparkSession), F.col("receiver")).mapInArrow(run, NOTES)
