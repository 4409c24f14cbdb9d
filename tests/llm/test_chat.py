import pytest
from pyspark.sql import functions as F

from hourwise.llm import chat

# All turns here are made up.
CONTROLS = ["</s>", "<\\/s>", "[INST] a [/INST]", "<s><\\\\s>[\\INST]", "", "<", "[/INST", "plain\ntext", "%0A"]


def written(records, key="id"):
    return chat.format_chats(chat.canonical_turns(records, key))


def read(df):
    rows = df.select("id", "layout", chat.read_turns(F.col("formatted")).alias("turns"), chat.loss_text(F.col("segments")).alias("loss")).collect()
    return {r.id: ([tuple(t) for t in r.turns], r.loss, r.layout) for r in rows}


def test_turn_rows_round_trip(spark):
    roles = ["user", "assistant", "system", None, "odd\nrole %25"]
    rows = [(i % 4, k, roles[(i + k) % 5], text) for i in range(8) for k, text in enumerate([*CONTROLS, None])]
    found = read(written(spark.createDataFrame(rows, "id long, turn long, role string, text string")))
    for key in range(4):
        own = sorted((r for r in rows if r[0] == key), key=lambda r: (r[1], (r[2] is not None, r[2] or ""), r[3] or ""))
        turns = [(r[2] or "", r[3] or "") for r in own]
        assert sorted(found[key][0]) == sorted(turns) and [t[0] for t in found[key][0]] == [t[0] for t in turns]
        assert found[key][1] == "".join(t for r, t in found[key][0] if r == "assistant")


@pytest.mark.parametrize("sql, turns, layout", [
    ("array(named_struct('role', 'user', 'content', 'a'), named_struct('role', 'assistant', 'content', 'b')) AS messages",
     [("user", "a"), ("assistant", "b")], "messages"),
    ("array(named_struct('from', 'human', 'value', 'a'), named_struct('from', 'gpt', 'value', '</s>')) AS conversations",
     [("user", "a"), ("assistant", "</s>")], "speakers"),
    ("'a' AS prompt, 'b' AS response, 5 AS extra", [("user", "a"), ("assistant", "b")], "prompt and response"),
    ("'a' AS instruction, 'c' AS input, 'b' AS output", [("user", "a\nc"), ("assistant", "b")], "instruction"),
    ("'a' AS instruction, CAST(NULL AS string) AS input, 'b' AS output", [("user", "a"), ("assistant", "b")], "instruction"),
])
def test_layouts_become_turns(spark, sql, turns, layout):
    found = read(written(spark.sql(f"SELECT 1 AS id, {sql}")))
    assert found[1] == (turns, turns[-1][1], layout)


def test_layouts_may_be_mixed_and_unknown(spark):
    rows = [(1, "p", "r", None, None, None), (2, None, None, "i", None, "o"), (3, "p", None, "i", None, None)]
    made = chat.canonical_turns(spark.createDataFrame(rows, "id int, prompt string, response string, instruction string, input string, output string"), "id")
    found = {r.id: (r.layout, r.turns is None) for r in made.collect()}
    assert found == {1: ("prompt and response", False), 2: ("instruction", False), 3: (None, True)}


def test_empty_table(spark):
    assert written(spark.createDataFrame([], "id long, turn long, role string, text string")).count() == 0
