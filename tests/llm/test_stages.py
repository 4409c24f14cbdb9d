import os

import pytest

from hourwise.llm import jobs, stages
from tests.llm.test_documents import _tokenizer

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
NO_LABELS = "doc_id long, toxic int"


@pytest.fixture
def tables(spark, workdir):
    """Writes tables to a folder and returns it."""
    def write(**frames):
        for name, frame in frames.items():
            frame.write.parquet(f"{workdir}/{name}.parquet")
        return workdir

    return write


def _docs(spark, rows):
    return spark.createDataFrame([(i, text, "en", "web", None) for i, text in rows], SCHEMA)


def _kept(frame):
    assert frame.columns == [c.split()[0] for c in SCHEMA.split(", ")]
    return sorted((r.doc_id for r in frame.collect()), key=str)


def test_toxic_documents_go(spark, tables):
    # Made up: "zorg" stands for an insult.
    plain = [" ".join(f"w{(i * k) % 50}" for k in range(1, 20)) for i in range(60)]
    rows = [(i, text + " zorg" * 3 * (i % 3 == 0)) for i, text in enumerate(plain)] + [(100, None), (101, ""), (3, plain[3] + " zorg zorg zorg")]
    docs = _docs(spark, rows)
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(60)], NO_LABELS)
    assert _kept(stages.drop_toxic(spark, docs, tables(labels=labels))) == sorted([i for i in range(60) if i % 3] + [100, 101], key=str)


def test_without_labels_all_documents_stay(spark, tables):
    docs = _docs(spark, [(1, "a b"), (2, None), (3, "a b")])
    assert _kept(stages.drop_toxic(spark, docs, tables(labels=spark.createDataFrame([(1, None)], NO_LABELS)))) == [1, 2, 3]
    assert _kept(stages.drop_toxic(spark, docs.limit(0), tables())) == []


def test_one_near_duplicate_stays(spark):
    text = " ".join(f"word{i}" for i in range(400))
    docs = _docs(spark, [(5, text), (5, text), (9, text), (9, text), (7, "quite another text of some words"), (8, None), (8, None)])
    assert _kept(stages.drop_near_duplicates(spark, docs, "")) == [5, 7, 8]
    assert _kept(stages.drop_near_duplicates(spark, docs.where("doc_id = 7"), "")) == [7]
    assert _kept(stages.drop_near_duplicates(spark, docs.limit(0), "")) == []


def test_contaminated_documents_go(spark, tables):
    item = " ".join(f"q{i}" for i in range(12))
    docs = _docs(spark, [(1, f"see {item} here"), (1, f"see {item} here"), (2, "see q1 q2 here"), (2, "see q1 q2 here"), (3, None)])
    items = spark.createDataFrame([("x", item), ("y", None)], "item_id string, text string")
    assert _kept(stages.drop_contaminated(spark, docs, tables(benchmark=items))) == [2, 2, 3]


def test_mixed_and_written_documents(spark, workdir, monkeypatch):
    made = _tokenizer(workdir)
    os.rename(f"{workdir}/tokenizer.json", f"{workdir}/{jobs.TOKENIZER}")
    monkeypatch.setenv("TOKENIZER_DIR", workdir)
    docs = _docs(spark, [(i // 2, "ab w" * (i % 5)) for i in range(20)] + [(50, None)])
    mixed = stages.mix_sources(spark, docs, "")
    assert set(_kept(mixed)) <= set(range(10)) | {50}
    report = stages.write_tokens(spark, docs, "").collect()
    sizes = sorted(len(made.encode("ab w" * (i % 5)).ids) + 1 for i in range(20))
    assert len(report) == 21 and sorted(r.n_tokens for r in report) == sorted([1, *sizes])
