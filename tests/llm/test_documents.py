import collections
import random
import re

import numpy as np
import pyarrow as pa
import pyarrow.fs
import pytest
from pyspark.sql import functions as F

from hourwise.llm import decontamination, lines, mixing, quality, tokens, toxicity
from tests.llm.conftest import by_key

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_quality_figures_match_brute_force(docs, texts):
    found = by_key(quality.cascade(docs))
    for i, text in enumerate(texts):
        text = text or ""
        words, seen, repeated = WORD.findall(text), set(), 0
        times = collections.Counter(zip(words, words[1:], words[2:]))
        covered = {j + k for j, w in enumerate(zip(words, words[1:], words[2:])) if times[w] > 1 for k in range(3)}
        for line in filter(WORD.search, text.split("\n")):
            repeated += line in seen
            seen.add(line)
        row = found[i * 3]
        f = row.figures
        assert (f.n_words, f.word_chars, f.n_symbols, f.n_dup_lines, f.n_repeat_words) == (
            len(words), sum(map(len, words)), sum(c in quality.SYMBOLS for c in text), repeated, len(covered))
        assert row.base_failed == (len(words) < 50 or 2 * len(covered) > len(words))
        assert not (row.kept and row.base_failed)


def test_rule_order_does_not_change_verdicts(docs):
    turned = dict(reversed(quality.RULES.items()))
    assert {k: r.kept for k, r in by_key(quality.cascade(docs)).items()} == {
        k: r.kept for k, r in by_key(quality.cascade(docs, rules=turned, sample_rows=3)).items()}


def test_benchmark_windows_match_brute_force(spark, docs, texts):
    words_of = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    split = lambda t: words_of.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    items = [(1, " ".join(texts[3].upper().split()[:15])), (2, texts[64]), (3, None), (10, "x"), (11, "!?"), (12, texts[64]), (13, "a a")]
    found = by_key(decontamination.benchmark_hits(docs, spark.createDataFrame(items, "item_id long, text string"))
                   .withColumn("n_hit", decontamination.covered_words(F.col("spans"))))
    windows = collections.defaultdict(set)
    for item, text in items:
        words = split(text)
        size = min(10, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            windows[tuple(words[i:i + size])].add(str(item))
    for i, text in enumerate(texts):
        words, hit, ids = split(text), set(), set()
        for size in {len(w) for w in windows}:
            for j in range(len(words) - size + 1):
                if tuple(words[j:j + size]) in windows:
                    hit |= set(range(j, j + size))
                    ids |= windows[tuple(words[j:j + size])]
        row = found[i * 3]
        assert (row.n_words, row.n_hit, row["items"]) == (len(words), len(hit), sorted(ids))


def test_mix_reaches_its_targets(spark):
    rows = spark.range(6000).selectExpr("id AS doc_id", "repeat('w ', cast(id % 5 AS int)) AS text",
                                        "CASE WHEN id % 3 = 0 THEN 'a' WHEN id % 30 = 1 THEN 'b' WHEN id % 7 > 0 THEN 'c' END AS source", "'x' AS mix")
    counted = mixing.with_copies(rows).groupBy("source").agg(
        F.first("_mix.source_size").alias("size"), F.first("_mix.target").alias("target"), F.sum(F.col("_mix.size") * F.col("_mix.copies")).alias("taken"),
        F.max("_mix.copies").alias("most")).collect()
    sizes = {r.source: r["size"] for r in counted}
    # By hand: weights 5, 2, 1, 5; whoever is above twice its size is cut to that, again and again.
    weights, targets, left = dict(zip(["a", "b", "c", None], [5, 2, 1, 5])), {}, 1.5 * sum(sizes.values())
    while True:
        level = left / sum(w for s, w in weights.items() if s not in targets)
        full = [s for s, w in weights.items() if s not in targets and level * w > 2 * sizes[s]]
        if not full:
            break
        targets |= {s: 2 * sizes[s] for s in full}
        left -= sum(2 * sizes[s] for s in full)
    for r in counted:
        want = targets.get(r.source, level * weights[r.source])
        assert r.target == pytest.approx(want)
        assert r.taken == pytest.approx(want, rel=0.1) and r.most <= 2
    assert mixing.mix_sources(rows).exceptAll(mixing.mix_sources(rows)).count() == 0


@pytest.mark.parametrize("bits", [1, 7, 8, 13, 16, 17, 24, 31])
def test_packed_ids_round_trip(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1003).astype("<u4")
    assert (tokens.unpack(tokens.pack(ids, bits), bits, len(ids)) == ids).all()


def _tokenizer(folder):
    """A made-up byte-level tokenizer with a few merges."""
    from tokenizers import Tokenizer, models, pre_tokenizers

    letters = sorted(pre_tokenizers.ByteLevel.alphabet())
    merges = [("a", "b"), ("Ġ", "a"), ("Ġ", "ab"), ("w", "w")]
    vocabulary = {t: i for i, t in enumerate(letters + ["".join(m) for m in merges])}
    made = Tokenizer(models.BPE(vocabulary, merges))
    made.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    made.save(f"{folder}/tokenizer.json")
    return made


def test_token_files_round_trip(docs, texts, workdir):
    made = _tokenizer(workdir)
    manifest = tokens.write_tokens(docs, f"{workdir}/ids", f"{workdir}/tokenizer.json", 2).cache()
    found, start = by_key(tokens.read_tokens(manifest)), 0
    for i, text in enumerate(texts):
        ids = made.encode(text or "", add_special_tokens=False).ids + [2]
        row = found[i * 3]
        assert (row.start, row.n_tokens, row.ids) == (start, len(ids), ids)
        start += len(ids)
    first = manifest.orderBy("first_key").first()
    files, path = pyarrow.fs.FileSystem.from_uri(first.path)
    with files.open_input_file(path) as file:
        assert tokens.read_ids(file, 3, 9).tolist() == tokens.read_ids(file, 0, first.n_ids)[3:9].tolist()


def test_template_lines_are_dropped_but_once(spark):
    rows = [(i, f"{' '.join(chr(97 + i) * k for k in range(1, 9))}\nCopyright 20{10 + i} by the example company all rights\n\nend") for i in range(12)]
    rows += [(50, None), (51, "")]
    found = by_key(lines.without_templates(spark.createDataFrame(rows, "doc_id long, text string")))
    assert found[0].text == rows[0][1]
    assert all(found[i].text == rows[i][1].split("\n")[0] + "\n" for i in range(1, 12))  # "end" recurs as well
    assert found[50].text is None and found[51].text == ""


def lines_to_drop(texts, min_docs):
    """The rule for recurring lines, word for word, over a dict of texts: (document, line number) of each to drop."""
    rows = []
    for doc, text in texts.items():
        for at, line in enumerate((text or "").split("\n")):
            words = WORD.findall(line)
            shown = ["<*>" if re.search("[0-9]", w) else w for w in words]
            templated = len(shown) >= 5 and sum(w != "<*>" for w in shown) >= len(shown) / 2
            if words:
                rows.append((doc, at, (len(shown), *shown[:3]) if templated else None, tuple(shown if templated else words)))
    counts = collections.Counter((leaf, at, w) for _, leaf, line in {(d, leaf, line) for d, _, leaf, line in rows} for at, w in enumerate(line))
    groups = {}
    for doc, at, leaf, line in rows:
        shape = line if leaf is None else tuple(
            w if w != "<*>" and counts[leaf, i, w] >= min_docs else "<*>" for i, w in enumerate(line))
        if leaf is None or sum(w != "<*>" for w in shape) >= len(shape) / 2:
            groups.setdefault((leaf, shape), []).append((doc, at, line))
    return {(doc, at) for members in groups.values() if len({(d, line) for d, _, line in members}) >= min_docs
            for doc, at, _ in members if doc != min(d for d, _, _ in members)}


def test_dropped_lines_follow_the_rule(spark):
    # Made-up lines from few words, so that leaves, fields and templates coincide by chance.
    draw = random.Random(5)
    words = ["page", "<*>", "of", "x1", "22", "the", "a<*>b", "é"]
    texts = {i: "\n".join(
        draw.choice(["", " ", "\t"]) + draw.choice([" ", "  ", "\t "]).join(
            draw.choice(words[:3 + 5 * (k > 3)]) for k in range(draw.choice([0, 1, 4, 5, 6]))) for _ in range(12)) for i in range(40)}
    texts[40] = None
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    expected = lines_to_drop(texts, 3)
    assert {(r.doc_id, r.line_no) for r in lines.recurring_lines(docs, min_docs=3).collect()} == expected and expected


def test_short_lines_are_dropped_if_they_recur(spark):
    # Made up: a short notice and a line of numbers in all documents, and short lines that differ in a number.
    rows = [(i, f"All rights reserved.\nPage {i}\n1 2 3 4 5 6\n\nend of {chr(97 + i)}") for i in range(6)]
    found = by_key(lines.without_templates(spark.createDataFrame(rows, "doc_id long, text string")))
    assert found[0].text == rows[0][1]
    assert all(found[i].text == f"Page {i}\n\nend of {chr(97 + i)}" and found[i].dropped_lines == 2 for i in range(1, 6))


def test_toxic_words_are_learnt(spark):
    # Made up: "zorg" and its forms stand for insults.
    rows = spark.range(1200).selectExpr("id AS doc_id", "id % 4 = 0 AS bad", """concat_ws(' ', transform(sequence(1, 30), k -> concat('w', pmod(hash(id, k), 300))),
        CASE WHEN id % 4 = 0 THEN element_at(array('zorgen', 'Zorgs', 'zorg'), cast(1 + id % 3 AS int)) END) AS text""")
    rows = rows.union(spark.sql("SELECT 5000L, false, CAST(NULL AS string) UNION ALL SELECT 5001L, false, ''"))
    labels = rows.where("doc_id % 3 > 0 AND doc_id < 5000").selectExpr("doc_id", "cast(bad AS int) AS toxic")
    scored = toxicity.score_toxicity(rows, labels).join(rows, "doc_id").collect()
    assert len(scored) == 1202 and all(0 <= r.score <= 1 for r in scored)
    assert sum((r.score >= 0.3) == r.bad for r in scored) > 1190


def test_few_texts_are_encoded_at_once():
    texts, sizes = ["x" * 1000] * 5000, []
    batch = pa.RecordBatch.from_arrays([pa.array(range(5000)), pa.array(texts)], ["_key", "text"])

    def encode(some):
        sizes.append(sum(map(len, some)))
        return [b""] * len(some)

    found = list(tokens._encoded(iter([batch]), encode, 2))
    assert np.concatenate([keys for keys, _ in found]).tolist() == list(range(5000))
    assert sum(sizes) == 5_000_000 and max(sizes) <= 1 << 20


@pytest.mark.parametrize("size", [0, 1, 7, 5000])
def test_terms_are_found_in_the_vocabulary(size):
    rng = np.random.default_rng(4)
    ends = np.array([0, 2**64 - 1], np.uint64)
    vocabulary = np.unique(np.r_[rng.integers(0, 2**64 - 1, size, np.uint64), ends[:size]])
    terms = np.r_[rng.permutation(np.repeat(vocabulary, 3)), rng.integers(0, 2**64 - 1, 1000, np.uint64), ends]
    known, places = toxicity.Places(vocabulary).find(terms)
    assert (known == np.flatnonzero(np.isin(terms, vocabulary))).all()
    assert (vocabulary[places] == terms[known]).all()


@pytest.mark.parametrize("frequent", [0, 5, 40])
def test_nearest_examples_are_exact(frequent):
    rng = np.random.default_rng(3)
    vectors = []
    for _ in range(500):
        terms = np.sort(rng.choice(40, rng.integers(1, 6), replace=False))
        weights = rng.random(len(terms)) + 0.1
        vectors.append((terms, weights / np.linalg.norm(weights)))
    dense = np.zeros((500, 40))
    for row, (terms, weights) in zip(dense, vectors):
        row[terms] = weights
    weights = np.concatenate([w for _, w in vectors])
    index = toxicity.ExampleIndex.build(np.concatenate([t for t, _ in vectors]), lambda part, ends: weights[part],
                                        np.cumsum([0, *(len(t) for t, _ in vectors)]), 40, frequent)
    for terms, weights in vectors[:60]:
        cosines = dense[:, terms] @ weights
        [(_, best)] = index.nearest(terms, weights, np.array([0, len(terms)]), 7)
        assert np.allclose(best, np.sort(cosines)[::-1][:7])


def test_any_shared_word_gives_evidence(spark):
    # Made up: no word depends on the label, and each document shares its only word with one example.
    rows = spark.range(40).selectExpr("id AS doc_id", "concat('word', char(97 + id % 20), 'x') AS text")
    labels = spark.range(20).selectExpr("id AS doc_id", "cast(id % 5 = 0 AS int) AS toxic")
    found = by_key(toxicity.score_toxicity(rows, labels))
    assert all(found[i].evidence[0].example == i % 20 for i in range(40))


def test_empty_tables(spark, no_docs, workdir):
    _tokenizer(workdir)
    items = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert quality.cascade(no_docs).count() == 0
    assert decontamination.benchmark_hits(no_docs, items).count() == 0
    assert mixing.mix_sources(no_docs).count() == 0
    assert lines.without_templates(no_docs).count() == 0
    assert toxicity.score_toxicity(no_docs, labels).count() == 0
    manifest = tokens.write_tokens(no_docs, f"{workdir}/ids", f"{workdir}/tokenizer.json", 2)
    assert tokens.read_tokens(manifest).count() == 0
