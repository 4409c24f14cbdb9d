r"""Repairing the structure of conversations with the cheapest edits.

In a sound conversation an optional system turn comes first, then user and assistant take turns, and
the assistant has the last word: the first letters of the roles read ``(s?(ua)+)?``.  The edits, each
named by its first letter, are

* ``D``\ elete a turn, for 3; a blank turn and a repeated one must go;
* ``I``\ nsert an empty turn of the role that is due, for 2;
* ``K``\ eep a turn as it is, for nothing;
* ``R``\ erole a turn to the role that is due, for 2.

A turn that breaks off in mid-sentence and stays costs 1 more.  `cheapest_edits` finds the edits by
iterative-deepening A*: a depth-first search that tries the edits in the order above under a growing
bound on the cost, and remembers with which bound each state has failed.  So the first path that it
accepts is the cheapest one, and among equally cheap ones the first in ASCII order.  Long conversations
are searched in blocks, the last one first, so a search never looks beyond the next block.

The turns of a conversation have to be read in order, so one task reads them all, but it never holds
them: the search gets one letter a turn, and the edits are applied while the turns pass by again.

Defined results for unusual input: turns with equal numbers are ordered by role and then by the text's
digest, those without a number come first; a null role or text is an empty one; rows without a key are
one conversation; repeated rows are repeated turns; other columns are ignored; an empty table gives an
empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from hourwise.llm.arrow import BATCH_BYTES

BLOCK = 32
DELETE, INSERT, REROLE, CUT_OFF = 3, 2, 2, 1
# The role that is due after nothing, a system turn, a user turn and an assistant turn.
DUE = {"": "u", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
SOUND_PAIRS = ("su", "ua", "au")
# A letter for each turn: the role's first letter, a capital if the text breaks off, or this one if the turn must go.
GONE = "-"
FAULTS = ("gaps", "blank", "duplicate", "truncated", "illegal")


def _moves(turn: str, last: str) -> Iterator[tuple[str, int, int, str]]:
    """What can be done at ``turn`` after a turn of role ``last``: edit, cost, turns taken and the new last role."""
    due, role = DUE[last], turn.lower()
    if turn:
        yield "D", DELETE, 1, last
    yield "I", INSERT, 0, due
    if turn and turn != GONE:
        extra = CUT_OFF if turn != role else 0
        if role == due or role == "s" and not last:
            yield "K", extra, 1, role
        yield "R", REROLE + extra, 1, due


@lru_cache(1 << 16)
def cheapest_edits(turns: str) -> tuple[int, str]:
    """The least cost of repairing ``turns`` (a letter each), and the first of the cheapest edits in ASCII order."""
    solved: dict[tuple[int, str], int] = {}  # what the rest costs from the start of each block
    failed: dict[tuple[int, str], int] = {}
    rest = [0] * (len(turns) + 1)  # a bound on what the rest costs at least

    def search(at: int, last: str, budget: int, stop: int) -> tuple[str, str, int] | None:
        """The first edits that lead to ``stop`` and leave enough of ``budget`` for the rest."""
        if at == stop and at < len(turns):
            return ("", last, budget) if solved[at, last] <= budget else None
        if at == len(turns) and last in ("", "a"):
            return "", last, budget
        if budget < rest[at] or failed.get((at, last), -1) >= budget:
            return None
        for edit, cost, taken, role in _moves(turns[at:at + 1], last):
            if cost <= budget and (found := search(at + taken, role, budget - cost, stop)):
                return edit + found[0], found[1], found[2]
        failed[at, last] = budget
        return None

    starts = range(0, max(len(turns), 1), BLOCK)
    for start in reversed(starts):
        stop = min(start + BLOCK, len(turns))
        rest[stop] = min((solved[stop, last] for last in DUE), default=0) if stop < len(turns) else 0
        for at in range(stop - 1, start - 1, -1):
            rest[at] = rest[at + 1] + (DELETE if turns[at] == GONE else CUT_OFF if turns[at].isupper() else 0)
        for last in DUE if start else [""]:
            bound = rest[start]
            while search(start, last, bound, stop) is None:
                bound += 1
            solved[start, last] = bound
    last, budget, audit = "", solved[0, ""], []
    for start in starts:
        edits, last, budget = search(start, last, budget, min(start + BLOCK, len(turns)))
        audit.append(edits)
    return solved[0, ""], "".join(audit)


def _turns(turns: DataFrame, key: str) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return turns.select(F.col(key).alias("_key"), F.col("turn").cast("long").alias("turn"),
                        F.coalesce("role", F.lit("")).alias("role"), text.alias("text"), F.unhex(F.md5(text)).alias("digest"))


def _faults(text: Column) -> Column:
    """``blank`` or ``truncated``, or null for a text without these faults."""
    return F.when(~text.rlike(r"[^\x20\x09-\x0D]"), "blank").when(~text.rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")


def plan_repairs(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """One row per conversation: ``key``, its faults, and the ``cost`` and ``audit`` of the cheapest edits.

    ``turns`` has ``key``, ``turn``, ``role`` and ``text``.  A turn is ``blank``, or else a ``duplicate`` of an
    earlier one, or else ``truncated``.  ``gaps`` are turn numbers that are absent, and ``illegal`` counts neighbours
    whose roles don't follow each other in a sound conversation.
    """
    earlier = F.row_number().over(Window.partitionBy("_key", "role", "digest").orderBy("turn")) > 1
    fault = _faults(F.col("text"))
    read = _turns(turns, key).select("_key", "turn", "role", "digest", fault.alias("fault")).withColumn(
        "fault", F.when(F.col("fault") == "blank", "blank").when(earlier, "duplicate").otherwise(F.col("fault")))
    result = T.StructType([read.schema["_key"], *(T.StructField(c, T.LongType()) for c in (*FAULTS, "cost")), T.StructField("audit", T.StringType())])

    def plan(turns: Iterator[dict]) -> Iterator[dict]:
        for conversation, rows in groupby(turns, itemgetter("_key")):
            found, letters, before = dict.fromkeys(FAULTS, 0), [], None
            first = number = None
            for row in rows:
                role, fault = row["role"][:1], row["fault"]
                found["illegal"] += before is not None and before + role not in SOUND_PAIRS
                before = role
                if row["turn"] is not None and row["turn"] != number:
                    # What lies between this number and the one before is absent.
                    found["gaps"] += 0 if number is None else row["turn"] - number - 1
                    number = row["turn"]
                if fault:
                    found[fault] += 1
                role = role if role in ("s", "u", "a") else "x"
                letters.append(GONE if fault in ("blank", "duplicate") else role.upper() if fault else role)
            cost, audit = cheapest_edits("".join(letters))
            yield {"_key": conversation, **found, "cost": cost, "audit": audit}

    ordered = read.repartition("_key").sortWithinPartitions("_key", "turn", "role", "digest")
    return ordered.mapInArrow(_by_row(plan, result), result).withColumnRenamed("_key", key)


def _by_row(change: Callable[[Iterator[dict]], Iterator[dict]], result: T.StructType) -> Callable:
    """An Arrow function that passes all rows of a partition through ``change``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema, held, size = to_arrow_schema(result), [], 0
        for row in change(row for batch in batches for row in batch.to_pylist()):
            held.append(row)
            size += 100 + len(row.get("text", ""))
            if size > BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(held, schema)
                held, size = [], 0
        yield pa.RecordBatch.from_pylist(held, schema)

    return run


def repaired_turns(turns: DataFrame, plans: DataFrame, key: str = "conv_id") -> DataFrame:
    """The turns after the edits in ``plans``: ``key``, ``place`` (from 0), ``role``, ``text`` and ``edit``.

    The turns of a conversation stand in one partition, one after the other.
    """
    rows = _turns(turns, key).withColumn("audit", F.lit(None).cast("string"))
    edits = plans.select(F.col(key).alias("_key"), "audit")
    both = rows.unionByName(edits, allowMissingColumns=True)
    result = T.StructType([rows.schema["_key"], T.StructField("place", T.LongType()),
                           *(T.StructField(c, T.StringType()) for c in ("role", "text", "edit"))])

    def repair(turns: Iterator[dict]) -> Iterator[dict]:
        for conversation, found in groupby(turns, itemgetter("_key")):
            last, place = "", 0
            for edit in next(found)["audit"]:
                turn = next(found) if edit != "I" else {"text": ""}
                if edit == "D":
                    continue
                role = turn["role"] if edit == "K" else ROLES[DUE[last]]
                yield {"_key": conversation, "place": place, "role": role, "text": turn["text"], "edit": edit}
                last, place = role[0], place + 1

    ordered = both.repartition("_key").sortWithinPartitions("_key", F.col("audit").isNull(), "turn", "role", "digest")
    return ordered.mapInArrow(_by_row(repair, result), result).withColumnRenamed("_key", key)


def conversation_digests(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """``key`` and ``sha256``, the digest of the lines ``role:text``, for each conversation in `repaired_turns`."""
    rows = turns.select(F.col(key).alias("_key"), "role", "text")
    result = T.StructType([rows.schema["_key"], T.StructField("sha256", T.StringType())])

    def digest(turns: Iterator[dict]) -> Iterator[dict]:
        for conversation, found in groupby(turns, itemgetter("_key")):
            digest = hashlib.sha256()
            for place, turn in enumerate(found):
                digest.update(f"{chr(10) if place else ''}{turn['role']}:{turn['text']}".encode())
            yield {"_key": conversation, "sha256": digest.hexdigest()}

    return rows.mapInArrow(_by_row(digest, result), result).withColumnRenamed("_key", key)
