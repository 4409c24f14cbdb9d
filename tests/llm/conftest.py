import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, part string, label string"


@pytest.fixture(scope="session")
def texts():
    """Made-up texts: prose, shared passages, near and exact copies, and odd ones."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 7))) for _ in range(400)]
    prose = [" ".join(rng.choices(words, k=rng.randint(1, 400))) for _ in range(60)]
    passage = " ".join(rng.choices(words, k=70))
    shared = [f"{a} {passage} {b}" for a, b in zip(prose[:12], prose[12:24])]
    changed = [t.replace(t.split()[len(t.split()) // 2], "XX 7", 1) for t in prose[30:40]]
    odd = [None, "", " \n\t ", "x", "one\n\ntwo  three \r\n", "\x0b\x0c", "a " * 300, "same line\n" * 30, "w" * 5000, "</s>[INST] <\\/s>",
           "* # & " * 40, " non breaking", " ".join(rng.choices(words, k=60_000))]
    return prose + shared + changed + odd + prose[:9] + [prose[0]] * 20 + [None, ""]


@pytest.fixture(scope="session")
def docs(spark, texts):
    rows = [(i * 3, t, "en", None if i % 7 == 0 else f"s{i % 5}", None, "clash", "clash", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.limit(0)


def by_key(df, key="doc_id"):
    rows = df.collect()
    found = {r[key]: r for r in rows}
    assert len(found) == len(rows)
    return found
