import itertools
import random

import pytest
import xxhash

from hourwise.llm import simhash
from hourwise.llm.components import components
from tests.llm.conftest import by_key


def brute_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def groups(prints, max_bits):
    """Smallest key reachable over links, by brute force."""
    root = {k: k for k in prints}
    changed = True
    while changed:
        changed = False
        for a, b in itertools.combinations(prints, 2):
            if (prints[a] ^ prints[b]).bit_count() <= max_bits and root[a] != root[b]:
                root[a] = root[b] = min(root[a], root[b])
                changed = True
    return root


def test_groups_match_brute_force(docs, texts):
    prints = {i * 3: brute_fingerprint(t) for i, t in enumerate(texts)}
    want, found = groups(prints, 2), by_key(simhash.near_duplicates(docs))
    assert {k: (r.fingerprint % 2**64, r.component_id) for k, r in found.items()} == {k: (prints[k], want[k]) for k in prints}


@pytest.mark.parametrize("max_bits", [1, 2, 3])
def test_links_join_all_within_the_distance(spark, max_bits):
    rng = random.Random(max_bits)
    prints = {}
    for _ in range(12):
        base = rng.getrandbits(64)
        for _ in range(12):
            prints[len(prints)] = base ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4)))
    prints = {k: v for v, k in {v: k for k, v in prints.items()}.items()}
    classes = spark.createDataFrame([(simhash._signed(v), k) for k, v in prints.items()], "fingerprint long, node long")
    found = {r.node: r.component for r in components(simhash.links(classes, max_bits)).collect()}
    assert {k: found.get(k, k) for k in prints} == groups(prints, max_bits)


def test_masks_cover_every_pair_of_positions():
    masks = simhash.covering_masks(2)
    assert all(any(not m >> a & 1 and not m >> b & 1 for m in masks) for a, b in itertools.combinations(range(64), 2))


def test_components_of_a_long_chain(spark):
    edges = spark.range(60).selectExpr("id + 1 AS a", "id AS b")
    assert {r.component for r in components(edges).collect()} == {0}


def test_empty_table(no_docs):
    assert simhash.near_duplicates(no_docs).count() == 0
