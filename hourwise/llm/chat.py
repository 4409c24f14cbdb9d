r"""Chat formatting: heterogeneous conversation layouts to one canonical, reversible text.

A record's *fingerprint* is the hash of its nested field paths, counting only columns that hold a
value.  It selects one of the declared layouts, whose mapping turns the record into canonical turns
(``role``, ``text``).  A table may mix layouts row by row, as tables read from mixed JSON do.

`format_chats` writes the turns with a template in which an assistant turn is ``text</s>`` and any
other turn ``[INST]role\ntext[/INST]``.  Where these control strings occur inside a role or a text,
a backslash goes behind their first character (``<\/s>``), and one more if backslashes stand there
already.  So the markers of the output are always markers, and `read_turns` gives the texts back.

Defined results for unusual input: a null text or role is an empty one; turns with equal numbers
are ordered by role and text; repeated rows are repeated turns; columns that no layout names are
ignored; a record that fits no layout has null turns, a null layout and its fingerprint, and is
left out of the formatted chats; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TURNS = "array<struct<role:string,text:string>>"
CONTROL = r"([<\[])(\\*)(/?s>|/?INST\])"
ESCAPED = r"([<\[])\\(\\*)(/?s>|/?INST\])"
ASSISTANT = "assistant"


@dataclass(frozen=True)
class Layout:
    """A declared record layout: the field paths it has, and the SQL that makes its turns.

    Columns in ``optional`` may be null in a record of this layout.
    """

    name: str
    paths: tuple[str, ...]
    turns: str
    optional: tuple[str, ...] = ()

    def fingerprints(self) -> list[str]:
        """The fingerprints of all records of this layout."""
        return [
            _hash(p for p in self.paths if p.split("[")[0].split(".")[0] not in absent)
            for k in range(len(self.optional) + 1)
            for absent in combinations(self.optional, k)
        ]


def _said(role: str, text: str) -> str:
    return f"named_struct('role', {role}, 'text', {text})"


_SPEAKERS = "CASE m.from WHEN 'human' THEN 'user' WHEN 'gpt' THEN 'assistant' ELSE m.from END"

LAYOUTS = (
    Layout("turn rows", ("turn", "role", "text"), f"array({_said('role', 'text')})", ("turn", "role", "text")),
    Layout("messages", ("messages[].content", "messages[].role"),
           f"transform(messages, m -> {_said('m.role', 'm.content')})"),
    Layout("speakers", ("conversations[].from", "conversations[].value"),
           f"transform(conversations, m -> {_said(_SPEAKERS, 'm.value')})"),
    Layout("prompt and response", ("prompt", "response"),
           f"array({_said(chr(39) + 'user' + chr(39), 'prompt')}, {_said(chr(39) + ASSISTANT + chr(39), 'response')})",
           ("response",)),
    Layout("instruction", ("instruction", "input", "output"),
           f"array({_said(chr(39) + 'user' + chr(39), 'concat_ws(chr(10), instruction, input)')}, "
           f"{_said(chr(39) + ASSISTANT + chr(39), 'output')})", ("input", "output")),
)


def _hash(paths) -> str:
    return hashlib.md5("\n".join(sorted(paths)).encode()).hexdigest()


def field_paths(kind: T.DataType, prefix: str = "") -> list[str]:
    """The paths of all leaves below a column, as in ``messages[].role``."""
    if isinstance(kind, T.ArrayType):
        return field_paths(kind.elementType, prefix + "[]")
    if isinstance(kind, T.StructType):
        return [p for f in kind.fields for p in field_paths(f.dataType, f"{prefix}.{f.name}" if prefix else f.name)]
    return [prefix.replace("[].", "[].")]


def fingerprint(df: DataFrame, layouts: Sequence[Layout] = LAYOUTS) -> Column:
    """Hash of the paths that a row has, among the columns that any of ``layouts`` names."""
    known = {p.split("[")[0].split(".")[0] for layout in layouts for p in layout.paths}
    present = [
        F.when(df[f.name].isNotNull(), F.lit(path))
        for f in df.schema.fields if f.name in known
        for path in field_paths(f.dataType, f.name)
    ]
    return F.md5(F.array_join(F.sort_array(F.array_compact(F.array(*present or [F.lit(None).cast("string")]))), "\n"))


def canonical_turns(records: DataFrame, key: str, layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """One row per conversation: ``key``, ``fingerprint``, ``layout`` and ``turns``.

    Records that hold one turn each are gathered by ``key``; a conversation has to fit in one row,
    as its formatted text does.
    """
    columns = set(records.columns)
    usable = [x for x in layouts if {p.split("[")[0].split(".")[0] for p in x.paths} <= columns]
    marked = records.withColumn("_print", fingerprint(records, layouts))
    turns, name = F.lit(None).cast(TURNS), F.lit(None).cast("string")
    for layout in usable:
        chosen = F.col("_print").isin(layout.fingerprints())
        turns = F.when(chosen, F.expr(layout.turns).cast(TURNS)).otherwise(turns)
        name = F.when(chosen, F.lit(layout.name)).otherwise(name)
    found = marked.select(F.col(key).alias("_key"), F.col("_print"), name.alias("_layout"), turns.alias("_turns"),
                          (F.col("turn") if "turn" in columns else F.lit(None)).cast("long").alias("_turn"))
    plain = F.transform("_turns", lambda t: F.struct(F.coalesce(t["role"], F.lit("")).alias("role"),
                                                     F.coalesce(t["text"], F.lit("")).alias("text")))
    found = found.withColumn("_turns", plain)
    if any(x.name == "turn rows" for x in usable):
        found = found.groupBy("_key", "_layout").agg(
            F.min("_print").alias("_print"), F.sort_array(F.collect_list(F.struct("_turn", "_turns"))).alias("_rows"),
        ).withColumn("_turns", F.when(F.col("_layout").isNotNull(), F.flatten(F.col("_rows._turns"))))
    return found.select(F.col("_key").alias(key), F.col("_print").alias("fingerprint"),
                        F.col("_layout").alias("layout"), F.col("_turns").alias("turns"))


def _escape(text: Column) -> Column:
    return F.regexp_replace(text, CONTROL, r"$1\\$2$3")


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, "$1$2$3")


def format_chats(chats: DataFrame) -> DataFrame:
    """Add ``segments`` (text, and whether the loss counts it) and ``formatted``, their whole text."""
    def written(turn: Column) -> Column:
        text = _escape(turn["text"])
        # A role stands on one line; "%" keeps its line breaks apart from the one that ends it.
        role = _escape(F.replace(F.replace(turn["role"], F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))
        return F.when(turn["role"] == ASSISTANT, F.array(_segment(text, True), _segment(F.lit("</s>"), False))).otherwise(
            F.array(_segment(F.concat(F.lit("[INST]"), role, F.lit("\n"), text, F.lit("[/INST]")), False)))

    return (chats.where(F.col("turns").isNotNull())
            .withColumn("segments", F.flatten(F.transform("turns", written)))
            .withColumn("formatted", F.array_join(F.col("segments.text"), "")))


def _segment(text: Column, loss: bool) -> Column:
    return F.struct(text.alias("text"), F.lit(loss).alias("loss"))


def read_turns(formatted: Column) -> Column:
    """The turns (``role``, ``text``) that `format_chats` wrote into ``formatted``."""
    def turn(piece: Column) -> Column:
        body = F.regexp_extract(piece, r"(?s)^\[INST\](.*)\[/INST\]$", 1)
        role = F.replace(F.replace(F.substring_index(body, "\n", 1), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))
        return F.when(F.endswith(piece, F.lit("</s>")), F.struct(
            F.lit(ASSISTANT).alias("role"), _unescape(F.regexp_replace(piece, "</s>$", "")).alias("text"))).otherwise(
            F.struct(_unescape(role).alias("role"), _unescape(F.regexp_replace(body, "^[^\n]*\n", "")).alias("text")))

    pieces = F.filter(F.split(formatted, r"(?<=</s>|\[/INST\])"), lambda p: p != "")
    return F.transform(pieces, turn)


def loss_text(segments: Column) -> Column:
    """All text that the loss counts, as it was before escaping."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: _unescape(s["text"])), "")
