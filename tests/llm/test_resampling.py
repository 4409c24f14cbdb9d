import collections
import hashlib
import math
import re
import zlib

import pytest

from hourwise.llm import resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _features(text, longest):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % 10_000 for r in runs]


def _drawn(rows, target, longest, percent):
    corpus, wanted = (collections.Counter(b for t in side for b in _features(t, longest)[1]) for side in ([t for _, t in rows], target))
    S, T, found = sum(corpus.values()), sum(wanted.values()), []
    for key, text in rows:
        n_words, buckets = _features(text, longest)
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * (S + 10_000) / ((corpus[b] + 1) * (T + 10_000)))) for b in buckets]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"2024:{key}".encode()).hexdigest()[:8], 16)
        found.append([key, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), n_words])
    best = sorted((r for r in found if r[4] >= 20), key=lambda r: (-r[3], r[0]))
    rank = {r[0]: i + 1 for i, r in enumerate(best[:percent * len(best) // 100])}
    return sorted((*r[:4], rank.get(r[0])) for r in found)


@pytest.mark.parametrize("longest,percent", [(1, 10), (2, 55), (1, 100), (1, 1)])
def test_draws_match_brute_force(spark, docs, texts, longest, percent):
    target = [texts[3], texts[7], None, "Aa aa! AA"]
    found = resampling.resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), longest=longest, percent=percent)
    rows = found.select("doc_id", "n_features", "weight", "score", "rank").collect()
    assert sorted(map(tuple, rows), key=lambda r: r[0]) == _drawn([(i * 3, t) for i, t in enumerate(texts)], target, longest, percent)


@pytest.mark.parametrize("pivots", [1, 2, 63])
def test_last_winner_is_exact(spark, pivots):
    rows = spark.range(300).selectExpr("struct(-(id % 7) AS score, IF(id % 50 = 0, NULL, id DIV 14) AS key, id AS row) AS rank_key").cache()
    keys = [r[0] for r in rows.orderBy("rank_key").collect()]
    for count in (1, 2, 150, 299, 300):
        assert tuple(rows.sparkSession.range(1).select(resampling.key_literal(resampling.last_winner(rows, count, pivots), rows)).first()[0]) == tuple(keys[count - 1])


def test_repeated_and_empty_rows(spark, no_docs):
    target = spark.createDataFrame([("a b",)], "text string")
    repeated = spark.sql("SELECT 5L AS doc_id, repeat('a ', 30) AS text FROM range(20)")
    ranks = [r.rank for r in resampling.resample(repeated, target).collect()]
    assert sorted(r for r in ranks if r) == [1, 2] and len(ranks) == 20
    assert resampling.resample(no_docs, target).count() == 0
    assert resampling.resample(repeated, target.limit(0), percent=0).where("rank IS NOT NULL").count() == 0
