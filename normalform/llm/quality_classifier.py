"""A quality score from hashed word n-grams and logistic regression.

Every word gives a normalised form (its letters, lower case) and a mark (its
other characters, and whether it is in capitals).  Single words, marks and
pairs of neighbours are hashed into ``SIZE`` features; a word that repeats the
one before it gives one common pair, whatever the word is.  The value of a
feature is its share among the document's words.

Weights are learned by follow-the-regularised-leader updates, which keep rare
features at zero.  Each of ``SHARDS`` tasks learns from its share of a bounded
sample, and the weights are averaged.  A score is a sparse dot product.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from normalform.llm.labels import labelled_sample
from normalform.llm.words import mix, slices, split_words

SIZE = 1 << 18
SAMPLE = 20_000
SHARDS = 4
PASSES = 3
RATE, SMOOTH, L1, L2 = 1.0, 1.0, 0.01, 0.01
SCALE = 10.0
THRESHOLD = 0.3
_TOGETHER = 2 << 20  # bytes of text whose features are worked out at once
_OTHER = re.compile(r"[^\W\d_]+")


def _hash(value: str) -> int:
    return xxhash.xxh3_64_intdigest(value)


def _mark(word: str) -> str:
    return _OTHER.sub("A" if len(word) > 1 and word.isupper() else "a", word)


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of every text, one text after another, four for each word, and their bounds."""
    words = split_words(texts)
    distinct = words.distinct.to_pylist()
    known: dict[str, int] = {}
    marks = np.array([known.get(m) or known.setdefault(m, _hash(m)) for m in map(_mark, distinct)], np.uint64)
    plain = np.array([_hash(w.lower()) for w in distinct], np.uint64)
    if not distinct:
        return np.zeros(0, np.int64), words.bounds * 4
    word, mark = plain[words.codes], marks[words.codes]
    before, mark_before = np.roll(word, 1), np.roll(mark, 1)
    firsts = words.bounds[:-1][np.diff(words.bounds) > 0]
    before[firsts], mark_before[firsts] = 0, 0
    pairs = np.where(word == before, np.uint64(7), before * np.uint64(3) + word)
    found = np.stack([word, mark + np.uint64(1), pairs, mark_before * np.uint64(5) + mark], axis=1)
    return (mix(found) >> np.uint64(64 - 18)).astype(np.int64).ravel(), words.bounds * 4


class Learner:
    """Logistic regression by follow-the-regularised-leader; the bias is the last weight."""

    def __init__(self) -> None:
        self.z, self.n = np.zeros(SIZE + 1), np.zeros(SIZE + 1)

    def weights(self, at=slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - L1, 0)
        return -shrunk / ((SMOOTH + np.sqrt(n)) / RATE + L2)

    def learn(self, at: np.ndarray, values: np.ndarray, label: int) -> None:
        weights = self.weights(at)
        gradient = (1 / (1 + np.exp(-np.clip(weights @ values, -30, 30))) - label) * values
        grown = self.n[at] + gradient ** 2
        self.z[at] += gradient - (np.sqrt(grown) - np.sqrt(self.n[at])) / RATE * weights
        self.n[at] = grown


def learn_weights(texts: pa.Array, labels: list[int]) -> np.ndarray:
    """Weights learned from these texts in this order, ``PASSES`` times."""
    rows = []
    labelled = pa.record_batch({"text": texts, "label": pa.array(labels, pa.int32())})
    for part in slices(iter([labelled]), size=_TOGETHER):
        found, bounds = features(part.column("text"))
        for start, end, label in zip(bounds[:-1], bounds[1:], part.column("label").to_pylist(), strict=True):
            at, counts = np.unique(found[start:end], return_counts=True)
            values = np.append(counts * (SCALE / max(end - start, 1)), 1.0)
            rows.append((np.append(at, SIZE).astype(np.int32), values.astype(np.float32), label))
    learner = Learner()
    for _ in range(PASSES):
        for row in rows:
            learner.learn(*row)
    return learner.weights()


def scores(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """The probability of good quality for each text; a text without words gets the bias alone."""
    found, bounds = features(texts)
    sums, full = np.zeros(len(texts)), np.flatnonzero(np.diff(bounds))
    if len(full):  # every text is summed on its own, so its neighbours do not matter
        sums[full] = np.add.reduceat(weights[found].astype(np.float64), bounds[:-1][full])
    total = sums * SCALE / np.maximum(np.diff(bounds), 1) + float(weights[SIZE])
    return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", sample: int = SAMPLE) -> np.ndarray:
    """Averaged weights, learned from at most ``sample`` labelled documents."""
    rows = (labelled_sample(docs, labels, label, sample)
            .withColumn("shard", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(SHARDS))))

    def fit(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending")]).combine_chunks()
        order = np.random.default_rng(1).permutation(table.num_rows)
        table = table.take(order).combine_chunks()
        learned = learn_weights(table.column("text").combine_chunks(), table.column("label").to_pylist())
        return pa.table({"weights": [learned.astype(np.float32).tobytes()]})

    learned = rows.groupBy("shard").applyInArrow(fit, "weights binary").collect()
    if not learned:
        return np.zeros(SIZE + 1, np.float32)
    return np.mean([np.frombuffer(r["weights"], np.float32) for r in learned], axis=0)


def score_documents(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id, score`` of every document; a null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)  # SIZE numbers, whatever the data

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=_TOGETHER):
            yield pa.record_batch({"doc_id": batch.column("doc_id"),
                                   "score": pa.array(scores(batch.column("text"), shared.value), pa.float64())})

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(apply, "doc_id bigint, score double")


def held_out(doc_id="doc_id"):
    """Documents whose labels are never learned from: a fifth, by a checksum of the id, and those without one."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(True))


def document_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score all documents with weights learned from the labels outside the held-out fifth."""
    weights = train(docs, labels.where(~held_out()))
    return score_documents(docs, weights).select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score at least ``THRESHOLD``; all columns stay, nothing is shuffled."""
    weights = train(docs, labels.where(~held_out()))
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = [scores(part.column("text"), shared.value)
                 for part in slices(iter([pa.record_batch({"text": texts})]), size=_TOGETHER)]
        return pa.array(np.concatenate([*parts, np.zeros(0)]), pa.float64())

    return docs.where(score("text") >= THRESHOLD)
