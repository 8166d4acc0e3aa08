"""Remove passages that documents with smaller ids already hold.

A window is ``WINDOW`` consecutive words.  Its anchor is the least hash of the
``ANCHOR``-word runs in it, so equal windows have equal anchors, and
neighbouring windows mostly share theirs: together they form a passage.  All
passages with one anchor are a small reference shard of their own, and every
pair of equal windows meets in one of them.  There a suffix automaton of the
earlier documents' passages is grown in the order of ids, and each passage is
streamed through it: where the match is as long as a window, the words repeat.

Only anchors of several documents take part.  Equal passages are merged first,
so text that many documents share is searched once.  Passages with an anchor
of very many different ones are compared window by window instead, by grouping.
Words travel as 32-bit codes beside the 64-bit anchor.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from normalform.llm.bitmaps import among, bitmap
from normalform.llm.steps import stored
from normalform.llm.words import count_words, mix, slices, split_words, word_hashes

WINDOW = 13
ANCHOR = 3
CROWD = 1000
_CODE = 4  # bytes
_BASE = 0x100000001B3
_WORD = re.compile(r"[^ \t-\r]+")


class SuffixAutomaton:
    """All runs of words of the passages added so far."""

    def __init__(self) -> None:
        self.following: list[dict[int, int]] = [{}]
        self.shorter, self.length = [-1], [0]

    def _state(self, following: dict[int, int], shorter: int, length: int) -> int:
        self.following.append(following)
        self.shorter.append(shorter)
        self.length.append(length)
        return len(self.length) - 1

    def _split(self, state: int, word: int) -> int:
        """The state of the longest run of ``state`` followed by ``word``, on its own."""
        found = self.following[state][word]
        if self.length[found] == self.length[state] + 1:
            return found
        copy = self._state(dict(self.following[found]), self.shorter[found], self.length[state] + 1)
        self.shorter[found] = copy
        while state >= 0 and self.following[state].get(word) == found:
            self.following[state][word] = copy
            state = self.shorter[state]
        return copy

    def add(self, words: list[int]) -> None:
        last = 0
        for word in words:
            if word in self.following[last]:
                last = self._split(last, word)
                continue
            new = self._state({}, 0, self.length[last] + 1)
            state = last
            while state >= 0 and word not in self.following[state]:
                self.following[state][word] = new
                state = self.shorter[state]
            if state >= 0:
                self.shorter[new] = self._split(state, word)
            last = new

    def matches(self, words: list[int]) -> list[int]:
        """Per word the length of the longest known run that ends with it."""
        state, length, found = 0, 0, []
        for word in words:
            while state and word not in self.following[state]:
                state = self.shorter[state]
                length = self.length[state]
            if word in self.following[state]:
                state, length = self.following[state][word], length + 1
            found.append(length)
        return found


def repeated_windows(passages: list[tuple[int, bytes]]) -> list[list[int]]:
    """Per passage the windows that one of a smaller id holds; passages are ``id, codes``, in order of ids."""
    known, found, waiting = SuffixAutomaton(), [], []
    for number, (owner, codes) in enumerate(passages):
        if waiting and waiting[0][0] < owner:
            for _, words in waiting:
                known.add(words)
            waiting = []
        words = np.frombuffer(codes, np.uint32).tolist()
        found.append([end - WINDOW + 1 for end, length in enumerate(known.matches(words)) if length >= WINDOW]
                     if number else [])
        waiting.append((owner, words))
    return found


def _anchors(hashed: np.ndarray) -> np.ndarray:
    """The anchor of the window at each word."""
    runs = np.zeros(max(len(hashed) - ANCHOR + 1, 0), np.uint64)
    for k in range(ANCHOR):
        runs = runs * np.uint64(_BASE) + hashed[k:k + len(runs)]
    least, width = mix(runs), 1
    while width < WINDOW - ANCHOR + 1:
        step = min(width, WINDOW - ANCHOR + 1 - width)
        least, width = np.minimum(least[:-step], least[step:]) if len(least) > step else least[:0], width + step
    return least


class _Passages(NamedTuple):
    """All passages of a batch of texts, one after another."""

    text: np.ndarray  # number of the text
    start: np.ndarray  # first word, in its text
    at: np.ndarray  # and among all words
    size: np.ndarray  # in words
    anchor: np.ndarray
    code: np.ndarray  # a hash of all its words
    words: np.ndarray  # codes of all words of the batch


def _digests(hashed: np.ndarray, at: np.ndarray, size: np.ndarray) -> np.ndarray:
    """A hash of the ``size`` words from each place, by differences of one running sum."""
    def powers(base: int) -> np.ndarray:
        factors = np.full(len(hashed) + 1, base, np.uint64)
        factors[0] = 1
        return np.cumprod(factors)

    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashed * powers(_BASE)[:-1])])
    return mix((sums[at + size] - sums[at]) * powers(pow(_BASE, -1, 1 << 64))[at] + size.astype(np.uint64))


def _passages(texts: pa.Array) -> _Passages:
    words = split_words(texts)
    hashed = word_hashes(words)
    anchors = _anchors(hashed)
    text = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
    inside = np.flatnonzero(text[:len(anchors)] == text[WINDOW - 1:])
    anchors, text = anchors[inside], text[inside]
    first = np.ones(len(inside), bool)
    first[1:] = (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1])
    place = np.flatnonzero(first)
    size = np.diff(np.append(place, len(inside))) + WINDOW - 1
    at, text = inside[place], text[place]
    return _Passages(text, at - words.bounds[text], at, size, anchors[place], _digests(hashed, at, size),
                     hashed.astype(np.uint32))


def _anchor_use(docs: DataFrame) -> DataFrame:
    """``anchor, several``: anchors of more than one document, and whether their passages differ."""
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = _passages(batch.column("text"))
            yield pa.record_batch({"doc_id": batch.column("doc_id").take(pa.array(found.text)),
                                   "anchor": pa.array(found.anchor.view(np.int64)),
                                   "code": pa.array(found.code.view(np.int64))})

    found = docs.select("doc_id", "text").mapInArrow(apply, "doc_id bigint, anchor bigint, code bigint")
    least, most = (f("doc_id") for f in (F.min, F.max))
    return (found.groupBy("anchor").agg(least.alias("low"), most.alias("high"),
                                        (F.min("code") < F.max("code")).alias("several"))
            .where("low < high").select("anchor", "several"))


def _shared_passages(docs: DataFrame) -> DataFrame:
    """``doc_id, digest, anchor, code, start, n_words, words`` of passages whose anchor several documents have.

    ``words`` is null where all passages with the anchor are equal.
    """
    use = stored(_anchor_use(docs), "anchors")
    shared, differing = (docs.sparkSession.sparkContext.broadcast(bitmap(rows, "anchor"))
                         for rows in (use, use.where("several")))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = _passages(batch.column("text"))
            kept = np.flatnonzero(among(found.anchor, shared.value))
            text, start, at, size, anchor, code = (column[kept] for column in found[:-1])
            words = [found.words[a:a + n].tobytes() if several else None
                     for a, n, several in zip(at, size, among(anchor, differing.value), strict=True)]
            yield pa.record_batch({
                "doc_id": batch.column("doc_id").take(pa.array(text)), "digest": batch.column("digest").take(pa.array(text)),
                "anchor": pa.array(anchor.view(np.int64)), "code": pa.array(code.view(np.int64)),
                "start": pa.array(start, pa.int32()), "n_words": pa.array(size, pa.int32()),
                "words": pa.array(words, pa.binary())})

    return stored(docs.mapInArrow(apply, "doc_id bigint, digest bigint, anchor bigint, code bigint, start int, "
                                   "n_words int, words binary"), "passages")


def _repeats(passages: DataFrame) -> DataFrame:
    """``anchor, code, windows``: the windows of different passages that smaller ids hold."""
    firsts = passages.where("words is not null").groupBy("anchor", "code", "words").agg(F.min("doc_id").alias("first"))
    firsts = stored(firsts, "firsts")
    crowds = firsts.groupBy("anchor").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > CROWD).select("anchor")
    shards = firsts.join(crowds, "anchor", "left_anti").groupBy("anchor").agg(
        F.sort_array(F.collect_list(F.struct("first", "code", "words"))).alias("passages"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            anchors, codes, windows = [], [], []
            for anchor, passages in zip(*(batch.column(c).to_pylist() for c in ("anchor", "passages")), strict=True):
                pairs = [(p["first"], p["words"]) for p in passages]
                for passage, found in zip(passages, repeated_windows(pairs), strict=True):
                    if found:
                        anchors.append(anchor)
                        codes.append(passage["code"])
                        windows.append(found)
            yield pa.record_batch([pa.array(anchors, pa.int64()), pa.array(codes, pa.int64()),
                                   pa.array(windows, pa.list_(pa.int32()))], names=["anchor", "code", "windows"])

    searched = shards.mapInArrow(search, "anchor bigint, code bigint, windows array<int>")
    each = firsts.join(crowds, "anchor").select("anchor", "code", "words", "first", F.explode(F.sequence(
        F.lit(0), (F.length("words") / _CODE).cast("int") - WINDOW)).alias("window"))
    each = each.select("anchor", "code", "first", "window",
                       F.expr(f"substring(words, window * {_CODE} + 1, {WINDOW * _CODE})").alias("words"))
    least = each.groupBy("words").agg(F.min("first").alias("least"))
    grouped = (each.join(least, "words").where("first > least").groupBy("anchor", "code")
               .agg(F.collect_list("window").alias("windows")))
    return searched.unionByName(grouped)


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``doc_id, digest, spans``: first and last word (exclusive) of repeats, from ``doc_id, digest, text``."""
    passages = _shared_passages(docs)
    firsts = passages.groupBy("anchor", "code").agg(F.min("doc_id").alias("least"))
    known = firsts.join(stored(_repeats(passages), "repeats"), ["anchor", "code"], "left")
    found = (passages.drop("words").join(known, ["anchor", "code"])
             .where("doc_id > least or windows is not null"))
    whole = F.array(F.struct(F.col("start").alias("first"), (F.col("start") + F.col("n_words")).alias("last")))
    parts = F.transform("windows", lambda w: F.struct((F.col("start") + w).alias("first"),
                                                      (F.col("start") + w + WINDOW).alias("last")))
    spans = F.when(F.col("doc_id") > F.col("least"), whole).otherwise(parts)
    return stored(found.groupBy("doc_id", "digest").agg(F.flatten(F.collect_list(spans)).alias("spans")), "spans")


def without_repeats(docs: DataFrame) -> DataFrame:
    """The documents without the words of windows that also start in a document with a smaller id.

    All columns stay; ``text`` loses those words and the white space after
    each, and ``n_words`` and ``n_removed`` are added (replacing columns of
    these names).  Windows are judged on the texts as given.  A null text stays
    null and has no words.  Rows that share an id do not repeat each other, and
    a row without an id keeps all words and is held against no other.
    """
    rest = [c for c in docs.columns if c not in ("text", "n_words", "n_removed")]
    keyed = docs.select(F.struct(*rest).alias("kept"), F.col("doc_id").cast("bigint").alias("doc_id"),
                        F.xxhash64("text").alias("digest"), "text")
    spans = repeated_spans(keyed.select("doc_id", "digest", "text").where("doc_id is not null"))
    joined = keyed.join(spans, ["doc_id", "digest"], "left").select("kept", "text", "spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            counts = count_words(batch.column("text"))
            removed, texts = np.zeros(len(counts), np.int64), batch.column("text").to_pylist()
            for row in np.flatnonzero(batch.column("spans").is_valid().to_numpy(zero_copy_only=False)):
                gone = np.zeros(counts[row] + 1, np.int64)
                for span in batch.column("spans")[row].as_py():
                    gone[span["first"]] += 1
                    gone[span["last"]] -= 1
                gone = np.cumsum(gone) > 0
                removed[row] = gone.sum()
                text = texts[row]
                starts = [m.start() for m in _WORD.finditer(text)] + [len(text)]
                edges = np.flatnonzero(np.diff(gone, prepend=False, append=False)).tolist()
                ends = [0, *(starts[e] for e in edges), len(text)]
                texts[row] = "".join(text[a:b] for a, b in zip(ends[::2], ends[1::2], strict=True))
            yield pa.record_batch({"kept": batch.column("kept"), "text": pa.array(texts, pa.string()),
                                   "n_words": pa.array(counts, pa.int64()), "n_removed": pa.array(removed)})

    kept_type = joined.schema["kept"].dataType.simpleString()
    found = joined.mapInArrow(cut, f"kept {kept_type}, text string, n_words bigint, n_removed bigint")
    names = [c for c in docs.columns if c not in ("n_words", "n_removed")]
    return found.select(*(F.col("text") if c == "text" else F.col(f"kept.`{c}`") for c in names), "n_words", "n_removed")


def kept_words(docs: DataFrame) -> DataFrame:
    """Per document its words, those removed as repeats, and a digest of the rest, joined by one space."""
    left = F.regexp_replace(F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t-\r]+", " "), r"\A | \z", "")
    return without_repeats(docs.select("doc_id", "text")).select(
        "doc_id", "n_words", "n_removed", F.sha2(left, 256).alias("kept_sha256"))
