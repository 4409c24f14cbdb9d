import collections

import numpy as np
from pyspark.sql import functions as F

from hourwise.llm import exact
from tests.llm.conftest import by_key


def _groups(texts):
    """Keys by text, from pairs of key and text."""
    found = collections.defaultdict(set)
    for key, text in texts:
        found[text or ""].add(key)
    return found


def _same(copies, texts):
    found = by_key(copies)
    assert found.keys() == {key for key, _ in texts}
    groups = _groups(texts)
    for key, text in texts:
        group = groups[text or ""]
        assert (found[key].keeper, found[key]["count"]) == (max(group), len(group))


def test_copies_match_brute_force(docs, texts):
    _same(exact.exact_duplicates(docs), [(i * 3, text) for i, text in enumerate(texts)])


def test_documents_join_and_leave(spark, docs, texts):
    every = [(i * 3, text) for i, text in enumerate(texts)]
    first = exact.add_documents(exact.empty_index(spark, 10), docs.where("doc_id % 2 = 0"))
    both = exact.add_documents(first, docs)
    _same(exact.copies(both).withColumnRenamed("_key", "doc_id"), every)
    # The largest key of each group of copies leaves, and whole groups do.
    gone = {max(group) for group in _groups(every).values()}
    left = exact.remove_documents(both, spark.createDataFrame([(k,) for k in gone], "doc_id long"))
    _same(exact.copies(left).withColumnRenamed("_key", "doc_id"), [(k, t) for k, t in every if k not in gone])
    assert left.groups().count() == len(_groups([x for x in every if x[0] not in gone]))


def test_repeated_rows_and_empty_tables(spark, no_docs):
    rows = [(1, "a"), (1, "a"), (2, "a"), (None, "a"), (None, "b"), (3, None), (4, "")]
    found = exact.exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", "keeper", "count").collect()
    assert sorted(map(tuple, found), key=str) == sorted([(1, 2, 3), (2, 2, 3), (None, 2, 3), (None, None, 1), (3, 4, 2), (4, 4, 2)], key=str)
    assert exact.exact_duplicates(no_docs).count() == 0


def test_filter_grows_and_shrinks():
    rng = np.random.default_rng(2)
    digests = rng.integers(0, 1 << 63, (5000, 4)).astype(np.uint64)
    digests[:200, 0] = 7  # equal marks
    digests[:100, 1] = digests[100:200, 1]  # and equal buckets
    index = exact.CuckooIndex(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))
    for part in np.split(np.arange(5000), 20):
        index.insert(digests[part], part, np.ones(len(part), np.int64))
        assert (index.find(digests[:part[-1] + 1]) >= 0).all() and (index.find(digests[part[-1] + 1:]) < 0).all()
    assert (index.keepers[index.find(digests)] == np.arange(5000)).all()
    index.delete(digests[::3])
    assert (index.find(digests[::3]) < 0).all()
    kept = np.delete(np.arange(5000), np.s_[::3])
    assert (index.keepers[index.find(digests[kept])] == kept).all() and np.count_nonzero(index.marks) == len(kept)
