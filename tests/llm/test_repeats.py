import numpy as np
import pytest

from hourwise.llm import decontamination, packed, passages, substrings
from tests.llm.conftest import by_key


def covered(pieces, size, seen):
    """Positions of ``pieces`` in windows of ``size`` that ``seen`` or an earlier place has."""
    marks = np.zeros(len(pieces), bool)
    for i in range(len(pieces) - size + 1):
        window = tuple(pieces[i:i + size])
        if window in seen:
            marks[i:i + size] = True
        seen.add(window)
    return marks


def test_passages_match_brute_force(docs, texts):
    found, seen = by_key(passages.without_repeats(docs)), set()
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        gone = covered(words, 20, seen)
        row = found[i * 3]
        assert (row.n_words, row.n_removed) == (len(words), gone.sum())
        assert row.kept.encode() == b" ".join(w for w, g in zip(words, gone) if not g)


@pytest.mark.parametrize("length", [100, 64])
def test_strings_match_brute_force(docs, texts, length):
    short = [t if len(t or "") < 20_000 else t[:5000] for t in texts]
    from pyspark.sql import functions as F

    found = by_key(substrings.without_repeats(
        docs.withColumn("text", F.when(F.length("text") < 20_000, F.col("text")).otherwise(F.substring("text", 1, 5000))), length=length))
    seen = set()
    for i, text in enumerate(short):
        data = (text or "").encode()
        gone = covered(data, length, seen)
        edges = np.flatnonzero(np.diff(np.r_[False, gone, False])).reshape(-1, 2).tolist()
        row = found[i * 3]
        assert row.n_bytes == len(data)
        assert [[s.first, s.end] for s in row.removed] == edges
        assert bytes(row.kept) == bytes(b for b, g in zip(data, gone) if not g)


def _patterned(length, turned):
    """A made-up word whose letters follow the parity of the ones in their places."""
    return "".join("ab"[(i.bit_count() + turned) % 2] for i in range(length))


@pytest.mark.parametrize("length", [1024, 4096])
def test_patterned_words_stay_apart(spark, length):
    others = " ".join(f"w{i}" for i in range(19))
    rows = [(1, f"{_patterned(length, 0)} {others}"), (2, f"{_patterned(length, 1)} {others}")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    assert [r.n_removed for r in passages.without_repeats(table).collect()] == [0, 0]
    items = spark.createDataFrame([("x", " ".join(rows[0][1].split()[:10]))], "item_id string, text string")
    found = by_key(decontamination.benchmark_hits(table, items))
    assert found[1]["items"] == ["x"] and found[2]["items"] == []


def test_too_many_places_are_refused():
    with pytest.raises(ValueError):
        packed.check_places((1 << 32) + 1)


def test_long_text_is_cut_without_loss(spark):
    rng = np.random.default_rng(1)
    long = bytes(rng.integers(97, 123, 700_000, dtype=np.uint8)).decode()
    rows = [(1, long), (2, "start" + long[300_000:300_400] + "end"), (3, long)]
    found = by_key(substrings.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")))
    assert bytes(found[1].kept).decode() == long
    assert bytes(found[2].kept) == b"startend"
    assert bytes(found[3].kept) == b""


def test_empty_tables(no_docs):
    assert passages.without_repeats(no_docs).count() == 0
    assert substrings.without_repeats(no_docs).count() == 0
