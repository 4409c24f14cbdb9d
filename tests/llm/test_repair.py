import hashlib
import heapq
import itertools
import random
import re

import pytest

from hourwise.llm import jobs, repair
from tests.llm.conftest import by_key

SOUND = re.compile("(s?(ua)+)?")


def _cheapest(turns: str) -> tuple[int, str]:
    """By trying all edits in the order of cost and then of their letters, up to a few inserted turns."""
    queue = [(0, "", 0, "")]
    while True:
        cost, edits, at, roles = heapq.heappop(queue)
        if at == len(turns) and SOUND.fullmatch(roles):
            return cost, edits
        if not SOUND.fullmatch(roles) and not SOUND.fullmatch(roles + "a") and roles != "s":
            continue
        heapq.heappush(queue, (cost + 2, edits + "I", at, roles + "u"))
        heapq.heappush(queue, (cost + 2, edits + "I", at, roles + "a"))
        if at < len(turns):
            turn = turns[at]
            heapq.heappush(queue, (cost + 3, edits + "D", at + 1, roles))
            if turn != repair.GONE:
                extra = turn.isupper()
                heapq.heappush(queue, (cost + extra, edits + "K", at + 1, roles + turn.lower()))
                for role in "ua":
                    heapq.heappush(queue, (cost + extra + 2, edits + "R", at + 1, roles + role))


@pytest.mark.parametrize("length", range(5))
def test_edits_match_trying_all(length):
    for turns in itertools.product("suaUSx-", repeat=length):
        assert repair.cheapest_edits("".join(turns)) == _cheapest("".join(turns)), turns


def test_blocks_do_not_change_the_edits(monkeypatch):
    rng = random.Random(4)
    every = ["".join(rng.choices("suaUAx-", [1, 9, 9, 2, 2, 1, 2], k=rng.randint(1, 40))) for _ in range(300)]
    whole = [repair.cheapest_edits.__wrapped__(turns) for turns in every]
    monkeypatch.setattr(repair, "BLOCK", 3)
    assert [repair.cheapest_edits.__wrapped__(turns) for turns in every] == whole


def test_long_conversations_are_repaired():
    cost, audit = repair.cheapest_edits("suau" * 20_000)
    assert cost > 0 and len(audit.replace("I", "")) == 80_000


def test_repaired_conversations(spark):
    # Made-up chat turns with a fault each.
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
        (2, 5, "user", "One."), (2, 5, "user", "One."), (2, 7, "user", "Two"), (2, 9, "assistant", " \t"),
        (3, None, None, "?"), (3, 1, "assistant", None),
        (4, 1, "user", ""),
        (None, 1, "user", "No key."), (None, 2, "assistant", "None.\n"),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").selectExpr("*", "'x' AS audit", "1 AS edit")
    found = by_key(jobs.repaired_chats(turns), "conv_id")
    digest = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    names = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256")
    assert {k: tuple(r[c] for c in names) for k, r in found.items()} == {
        1: (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be brief.", "user:Hi!", "assistant:Hello.")),
        2: (2, 1, 1, 1, 2, 9, "KDRD", digest("user:One.", "assistant:Two")),
        3: (0, 1, 0, 0, 1, 6, "DD", digest()),
        4: (0, 1, 0, 0, 0, 3, "D", digest()),
        None: (0, 0, 0, 0, 0, 0, "KK", digest("user:No key.", "assistant:None.\n")),
    }
    assert jobs.repaired_chats(turns.limit(0)).count() == 0
