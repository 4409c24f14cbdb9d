"""Toxicity scores from the nearest labelled examples.

A document is compared with a bounded sample of labelled examples by the cosine of their TF-IDF
vectors.  Its nearest examples vote, nearer ones with more weight, and the votes are calibrated on the
examples themselves, each left out in turn.  The nearest examples are the evidence for a score.

Terms are whole words and the first letters of words, so that inflected forms meet.  The vectors hold
every term of the examples, so a document has evidence as soon as it shares one word with an example.
Terms whose use depends on the label, by a likelihood-ratio test over the sample, weigh more.  How many
documents use a term is counted over all documents.

The search compares a document with all examples through an inverted index.  The most frequent terms are
looked up in a table, for many documents at once by a matrix product, the others in lists of the examples that
use them.  No block of examples is skipped by its maxima: with so few examples nearly every block holds a near
one for some document.  The result is exact, up to the rounding of weights to 32 bits.

What the driver gathers and sends to the executors are the terms of at most about ``sample_rows``
examples.  Defined results for unusual input: a document that shares no term with an example, such as a
null or empty text, gets the share of toxic ones among examples without terms, or among all examples if
there are none; equally near examples are taken in the order of their keys; repeated rows score alike;
with no usable labels every score is 0.5; an empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourwise.llm.arrow import slices
from hourwise.llm.hashing import FOLDED, name_words, signed, texts_of
from hourwise.llm.storage import stored
from hourwise.llm.text import unit_hash

SAMPLE_ROWS = 10_000
NEAREST = 15
PREFIXES = (4, 5, 6)
# How much more a term weighs if its use depends on the label.
TELLING = 10
# So many of the most frequent terms have a column in a table, and so many documents are compared with it at once.
FREQUENT = 2048
TOGETHER = 256
# The terms of a text take many times its size.
BATCH_BYTES = 1 << 20


def _terms(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Every term in a batch of texts, and the row it stands in."""
    words = name_words(*texts_of(batch.column("text")), FOLDED, PREFIXES)
    rows = np.repeat(np.arange(batch.num_rows), np.diff(words.first))
    terms, used = np.concatenate([words.names, *words.prefixes]), np.tile(rows, 1 + len(PREFIXES))
    real = terms != 0
    return terms[real], used[real]


def _example_terms(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """All terms in ``examples`` (``text``, ``label``), sorted, and how much each weighs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=BATCH_BYTES):
            terms, rows = _terms(batch)
            order = np.lexsort((rows, terms))
            terms, rows = terms[order], rows[order]
            new = np.r_[True, (terms[1:] != terms[:-1]) | (rows[1:] != rows[:-1])][:len(terms)]
            terms, toxic = terms[new], batch.column("label").to_numpy()[rows[new]]
            found, at = np.unique(terms, return_inverse=True)
            yield pa.RecordBatch.from_arrays(
                [signed(found), pa.array(np.bincount(at, toxic, len(found)).astype(np.int64)), pa.array(np.bincount(at, minlength=len(found)))],
                ["term", "toxic", "used"])

    counted = examples.mapInArrow(run, "term long, toxic long, used long").groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("used").alias("used")).toArrow()
    terms, toxic, used = (counted[c].to_numpy() for c in ("term", "toxic", "used"))
    sizes = examples.agg(F.coalesce(F.sum("label"), F.lit(0)), F.count("label")).first()
    weights = np.ones(len(terms))
    if 0 < sizes[0] < sizes[1]:
        share, rest_toxic, rest = sizes[0] / sizes[1], sizes[0] - toxic, sizes[1] - used
        ratio = 2 * (_part(toxic, used * share) + _part(used - toxic, used * (1 - share))
                     + _part(rest_toxic, rest * share) + _part(rest - rest_toxic, rest * (1 - share)))
        # A ratio that hardly any of so many terms would reach by chance.
        least = 2 * math.log(max(1, np.count_nonzero(used > 2))) + 4
        weights[(used > 2) & (ratio >= least)] = TELLING
    terms = terms.view(np.uint64)
    order = np.argsort(terms)
    return terms[order], weights[order]


def _part(seen: np.ndarray, expected: np.ndarray) -> np.ndarray:
    return seen * np.log(np.where(seen > 0, seen, 1) / np.where(seen > 0, expected, 1))


class Places:
    """The places of terms in a sorted vocabulary.

    The names of terms are spread evenly, so their first bits tell about where they stand.
    """

    def __init__(self, vocabulary: np.ndarray):
        self.bits = max(1, len(vocabulary).bit_length())
        self.terms = np.r_[vocabulary, np.uint64(2**64 - 1)]
        self.shift = np.uint64(64 - self.bits)
        self.starts = np.searchsorted(vocabulary, np.arange(1 << self.bits, dtype=np.uint64) << self.shift)

    def find(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``terms`` are in the vocabulary, and the places of those."""
        at = self.starts[(terms >> self.shift).view(np.int64)]
        behind = np.flatnonzero(self.terms[at] < terms)
        while len(behind):
            at[behind] += 1
            behind = behind[self.terms[at[behind]] < terms[behind]]
        known = np.flatnonzero((self.terms[at] == terms) & (at < len(self.terms) - 1))
        return known, at[known]


def _vectors(batch: pa.RecordBatch, places: Places) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The places in the vocabulary of the terms of each text, how often it uses them, and where each
    text's terms begin, with the end at last."""
    terms, rows = _terms(batch)
    known, place = places.find(terms)
    pairs, times = np.unique((rows[known] << places.bits) + place, return_counts=True)
    return pairs & ((1 << places.bits) - 1), times, np.searchsorted(pairs, np.arange(batch.num_rows + 1) << places.bits)


def _example_vectors(examples: DataFrame, vocabulary: np.ndarray) -> pa.Table:
    """Per example, its key and label, the places in ``vocabulary`` of its terms, and how often it uses them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = Places(vocabulary)
        for batch in slices(batches, limit=BATCH_BYTES):
            terms, times, ends = _vectors(batch, places)
            ends = pa.array(ends.astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("_key"), batch.column("label"), pa.ListArray.from_arrays(ends, pa.array(terms.astype(np.int32))),
                 pa.ListArray.from_arrays(ends, pa.array(times.astype(np.int32)))], ["_key", "label", "terms", "times"])

    kind = examples.schema["_key"].dataType.simpleString()
    return examples.select("_key", "label", "text").mapInArrow(
        run, f"_key {kind}, label long, terms array<int>, times array<int>").toArrow()


@dataclass
class ExampleIndex:
    """Unit vectors by term: a table for the most frequent terms, and lists of examples for the others."""

    examples: np.ndarray  # of each list entry, by term and then example
    weights: np.ndarray
    starts: np.ndarray  # first entry of each term, with the end at last
    columns: np.ndarray  # each term's column in the table, or -1
    table: np.ndarray  # by example and column

    @classmethod
    def build(cls, terms: np.ndarray, weigh: Callable[[slice, np.ndarray], np.ndarray], ends: np.ndarray, n_terms: int,
              frequent: int = FREQUENT) -> ExampleIndex:
        """Index the vectors whose ``terms`` begin at ``ends``, with the end at last.

        ``weigh`` gives the weights of a slice of ``terms``, for the vectors that begin there.  A few vectors are filed
        at a time, each at the next free places of its terms' lists, so that little is held beside the index.
        """
        uses = np.bincount(terms, minlength=n_terms)
        columns = np.full(n_terms, -1, np.int32)
        most = np.argsort(-uses, kind="stable")[:frequent]
        columns[most] = np.arange(len(most))
        uses[most] = 0
        starts = np.r_[0, np.cumsum(uses)]
        free, table = starts[:-1].copy(), np.zeros((len(ends) - 1, len(most)), np.float32)
        examples, weights = np.empty(starts[-1], np.min_scalar_type(len(ends))), np.empty(starts[-1], np.float32)
        for first in range(0, len(ends) - 1, TOGETHER):
            own = ends[first:first + TOGETHER + 1]
            part = slice(own[0], own[-1])
            order = np.argsort(terms[part], kind="stable")
            example, term = np.repeat(np.arange(first, first + len(own) - 1), np.diff(own))[order], terms[part][order]
            weight, column = weigh(part, own - own[0])[order], columns[term]
            tabled = column >= 0
            table[example[tabled], column[tabled]] = weight[tabled]
            example, term, weight = example[~tabled], term[~tabled], weight[~tabled]
            place = free[term] + np.arange(len(term)) - np.searchsorted(term, term)
            examples[place], weights[place] = example, weight
            free[term] = place + 1  # the last one of each term counts
        return cls(examples, weights, starts, columns, table)

    def nearest(self, terms: np.ndarray, weights: np.ndarray, ends: np.ndarray, count: int,
                leave_out: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each vector, the ``count`` examples of highest cosine above 0, and their cosines.

        ``leave_out`` has an example for each vector that it isn't compared with.
        """
        columns = self.columns[terms]
        for begin in range(0, len(ends) - 1, TOGETHER):
            own = ends[begin:begin + TOGETHER + 1]
            part = slice(own[0], own[-1])
            rows, tabled = np.repeat(np.arange(len(own) - 1), np.diff(own)), columns[part] >= 0
            dense = np.zeros((len(own) - 1, self.table.shape[1]), np.float32)
            dense[rows[tabled], columns[part][tabled]] = weights[part][tabled]
            products = dense @ self.table.T
            for row, (a, b) in enumerate(zip(own, own[1:])):
                listed = columns[a:b] < 0
                scores = self._listed(terms[a:b][listed], weights[a:b][listed])
                rough = products[row]
                np.add(rough, scores, out=rough, casting="same_kind")
                if leave_out is not None:
                    rough[leave_out[begin + row]] = 0
                # The products are rounded, so all that may be among the highest are added up again.
                least = np.partition(rough, -count)[-count] if len(rough) > count else 0
                near = np.flatnonzero(rough >= least - 1e-5 if least > 1e-5 else rough > 0)
                cosines = scores[near] + (self.table[near[:, None], columns[a:b][~listed]] * weights[a:b][~listed]).sum(axis=1)
                best = _highest(cosines, count)
                yield near[best], cosines[best]

    def _listed(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """What the terms with lists add to the cosine of each example."""
        starts = self.starts[terms]
        sizes = self.starts[terms + 1] - starts
        entries = np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
        entries += np.arange(len(entries))
        parts = np.repeat(weights, sizes)
        parts *= self.weights.take(entries)
        return np.bincount(self.examples.take(entries), parts, len(self.table))


def _highest(scores: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` highest scores above 0, highest first, equal ones in order."""
    own = np.flatnonzero(scores > 0)
    if len(own) > count:
        own = own[scores[own] >= np.partition(scores[own], -count)[-count] - 1e-11]
    return own[np.lexsort((own, -scores[own].round(12)))[:count]]


def _monotone(raw: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Steps of the non-decreasing curve nearest to ``labels`` over ``raw``: where each begins, and its height."""
    values, at = np.unique(raw.round(6), return_inverse=True)
    groups = [[v, s, n] for v, s, n in zip(values, np.bincount(at, labels), np.bincount(at))]
    steps: list[list[float]] = []
    for group in groups:
        steps.append(group)
        while len(steps) > 1 and steps[-2][1] * steps[-1][2] >= steps[-1][1] * steps[-2][2]:
            _, total, count = steps.pop()
            steps[-1][1] += total
            steps[-1][2] += count
    return np.array([s[0] for s in steps]), np.array([(s[1] + 0.5) / (s[2] + 1) for s in steps])


@dataclass
class Scorer:
    """Votes of the nearest examples.

    It travels with the examples' terms only, and each process that uses it builds the index anew.
    """

    terms: np.ndarray
    times: np.ndarray
    ends: np.ndarray
    keys: pa.Array
    labels: np.ndarray
    vocabulary: np.ndarray
    weights: np.ndarray
    without_terms: float

    @cached_property
    def index(self) -> ExampleIndex:
        return ExampleIndex.build(self.terms, lambda part, ends: _unit(self.terms[part], self.times[part], ends, self.weights),
                                  self.ends, len(self.vocabulary))

    def __getstate__(self) -> dict:
        return {name: value for name, value in self.__dict__.items() if name != "index"}

    def votes(self, found: np.ndarray, cosines: np.ndarray) -> float:
        if not len(found):
            return self.without_terms
        near = 1 / (1.1 - cosines)
        return float(near @ self.labels[found] / near.sum())

    def left_out(self, first: int, last: int) -> list[float]:
        """The votes on the examples from ``first`` to before ``last``, each by the others."""
        ends = self.ends[first:last + 1]
        terms, times = self.terms[ends[0]:ends[-1]], self.times[ends[0]:ends[-1]]
        ends = ends - ends[0]
        near = self.index.nearest(terms, _unit(terms, times, ends, self.weights), ends, NEAREST, np.arange(first, last))
        return [self.votes(*x) for x in near]

    def score(self, terms: np.ndarray, times: np.ndarray, ends: np.ndarray,
              steps: tuple[np.ndarray, np.ndarray]) -> Iterator[tuple[float, np.ndarray, np.ndarray]]:
        """For each document, the calibrated score, the nearest examples and their cosines."""
        index = self.index
        self.terms = self.times = np.zeros(0, np.int32)  # the index has them, and no example is left out any more
        for found, cosines in index.nearest(terms, _unit(terms, times, ends, self.weights), ends, NEAREST):
            raw = self.votes(found, cosines)
            if len(found):
                raw = float(steps[1][max(0, np.searchsorted(steps[0], round(raw, 6), "right") - 1)])
            yield raw, found, cosines


def _unit(terms: np.ndarray, times: np.ndarray, ends: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The weights of the terms in each vector, scaled to length 1."""
    rows = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
    parts = (1 + np.log(times, dtype=float)) * weights[terms]
    return parts / np.sqrt(np.bincount(rows, parts**2, len(ends) - 1))[rows]


def _rarity(docs: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """How rare each term is among all documents."""
    size = len(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, uses = Places(vocabulary), np.zeros(size + 1, np.int64)  # the last one counts the documents
        for batch in slices(batches, limit=BATCH_BYTES):
            uses[:size] += np.bincount(_vectors(batch, places)[0], minlength=size)
            uses[size] += batch.num_rows
        used = np.flatnonzero(uses)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(uses[used])], ["term", "uses"])

    found = docs.select("text").mapInArrow(run, "term int, uses long").groupBy("term").agg(F.sum("uses").alias("uses")).toArrow()
    uses = np.ones(size + 1, np.int64)
    uses[found["term"].to_numpy()] = found["uses"].to_numpy()
    return np.log1p(uses[size] / uses[:size])


def _fit(examples: pa.Table, vocabulary: np.ndarray, weights: np.ndarray) -> Scorer:
    examples = examples.take(pc.sort_indices(examples["_key"])).combine_chunks()
    labels = examples["label"].to_numpy().astype(float)
    lists = examples["terms"].combine_chunks()
    has = np.diff(lists.offsets.to_numpy()) > 0
    ends = np.r_[lists.offsets.to_numpy()[:-1][has], len(lists.flatten())]
    terms, times = lists.flatten().to_numpy(), examples["times"].combine_chunks().flatten().to_numpy()
    share = labels.mean() if len(labels) else 0.5
    without = float((labels[~has].sum() + share) / ((~has).sum() + 1))
    times = times.astype(np.min_scalar_type(times.max(initial=0)))
    return Scorer(terms, times, ends, examples["_key"].combine_chunks().filter(pa.array(has)), labels[has], vocabulary, weights, without)


def _calibration(spark: SparkSession, scorer: Broadcast[Scorer], labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The steps from votes to scores, learnt from each example's votes by the others."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in batch.column("id").to_pylist():
                last = min(first + TOGETHER, len(scorer.value.labels))
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(first, last)), pa.array(scorer.value.left_out(first, last))], ["at", "raw"])

    found = spark.range(0, len(labels), TOGETHER).mapInArrow(run, "at long, raw double").toArrow()
    return _monotone(found["raw"].to_numpy(), labels[found["at"].to_numpy()])


def score_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "toxic",
                   sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """One row per document: ``key``, ``score`` (0 to 1) and ``evidence``, its nearest examples.

    ``labels`` has ``key`` and ``label`` (1 for toxic); about ``sample_rows`` of its rows, drawn by the
    hash of the key, serve as examples.
    """
    spark = docs.sparkSession
    usable = labels.where(F.col(label).isin(0, 1)).select(F.col(key).alias("_key"), F.col(label).cast("long").alias("label"))
    share = min(1.0, sample_rows / max(1, usable.count()))
    sample = F.broadcast(stored(usable.where(unit_hash(F.col("_key")) < share), "toxicity-sample"))
    texts = docs.select(F.col(key).alias("_key"), "text")
    examples = stored(texts.join(sample, "_key"), "toxicity-examples")
    vocabulary, weights = _example_terms(examples)
    weights = weights * _rarity(docs, vocabulary)
    fitted = _fit(_example_vectors(examples, vocabulary), vocabulary, weights)
    scorer = spark.sparkContext.broadcast(fitted)
    steps = _calibration(spark, scorer, fitted.labels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = Places(scorer.value.vocabulary)
        for batch in slices(batches, limit=BATCH_BYTES):
            terms, times, ends = _vectors(batch, places)
            known: dict[tuple[bytes, bytes], int] = {}  # documents that use the same terms score alike
            same = np.array([known.setdefault((terms[a:b].tobytes(), times[a:b].tobytes()), len(known)) for a, b in zip(ends, ends[1:])])
            _, first = np.unique(same, return_index=True)
            new = np.zeros(len(same), bool)
            new[first] = True
            lengths = np.diff(ends)
            used = np.repeat(new, lengths)
            each = list(scorer.value.score(terms[used], times[used], np.r_[0, np.cumsum(lengths[new])], steps))
            scores, found, cosines = zip(*(each[i] for i in same))
            ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
            nearest = pa.StructArray.from_arrays(
                [scorer.value.keys.take(pa.array(np.concatenate(found))), pa.array(np.concatenate(cosines))], ["example", "cosine"])
            yield pa.RecordBatch.from_arrays(
                [batch.column("_key"), pa.array(scores, pa.float64()), pa.ListArray.from_arrays(pa.array(ends), nearest)],
                ["_key", "score", "evidence"])

    named = docs.schema[key].dataType.simpleString()
    return texts.mapInArrow(run, f"_key {named}, score double, evidence array<struct<example:{named},cosine:double>>").withColumnRenamed("_key", key)
