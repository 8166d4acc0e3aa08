"""Phrases whose words stand together more often than chance explains.

A phrase must occur ``SUPPORT`` times.  The documents are dealt into ``SHARDS``
shards by a hash; a phrase with that support has at least ``SUPPORT / SHARDS``
occurrences in one of them.  Each shard is mined for all phrases with this lower
support: single words first, then pairs of frequent words, then longer runs
whose pairs are all frequent.  The frequent phrases of all shards together are
the candidates, which one more pass counts over all documents.  A shard is
spread over as many tasks as there are, so the number of shards, and with it
the lower support, is the same for any corpus.

Between passes the frequent phrases travel as a bitmap of one size; a phrase
that it lets through by chance is counted and then dropped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from normalform.llm.bitmaps import among, bitmap
from normalform.llm.steps import stored
from normalform.llm.words import mix, slices

SUPPORT = 100
SHARDS = 16
LONGEST = 5
SCALE = 1000
MOST = 2000  # phrases returned for a language
_SLICE = 4 << 20  # bytes of text counted together
_SHARD_BITS = 23  # where a shard's number changes a key, below the bitmap's size
#: A-Z to a-z, and every character that ends a piece of text to a point.
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz.........")


class Tokens:
    """The words of many texts, with ends of pieces as points and of texts as exclamation marks."""

    def __init__(self, batch: pa.RecordBatch) -> None:
        texts = [(t or "").encode().translate(_PLAIN).replace(b".", b" . ") for t in batch.column("text").to_pylist()]
        joined = pa.array([b" ! ".join([*texts, b""])], pa.large_binary()).cast(pa.large_string())
        del texts
        tokens = pc.ascii_split_whitespace(joined).values
        encoded = tokens.filter(pc.not_equal(tokens, "")).dictionary_encode()
        del joined, tokens
        self.codes, self.distinct = encoded.indices.to_numpy(), encoded.dictionary
        marks = pc.is_in(self.distinct, pa.array([".", "!"], pa.large_string())).to_numpy(zero_copy_only=False)
        ends = pc.equal(self.distinct, "!").to_numpy(zero_copy_only=False)[self.codes]
        self.text = np.cumsum(ends) - ends
        self.pieces = np.concatenate([[0], np.cumsum(marks[self.codes])])
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, self.distinct.to_pylist()), np.uint64, len(self.distinct))
        langs, shards = batch.column("lang").to_pylist(), batch.column("shard").to_numpy()
        self.shards = shards.astype(np.uint64)
        salts = {lang: xxhash.xxh3_64_intdigest(lang) for lang in set(langs)}
        salt = np.array([salts[lang] for lang in langs], np.uint64)
        self.hashes = hashes[self.codes]
        self.salts = salt

    def keys(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """A hash of language and words for every phrase inside a piece, and the places of their first words."""
        count = max(len(self.codes) - length + 1, 0)
        at = np.flatnonzero(self.pieces[length:length + count] == self.pieces[:count])
        keys = self.salts[self.text[at]]
        for k in range(length):
            keys = keys * np.uint64(0x100000001B3) + self.hashes[at + k]
        return mix(keys), at

    def phrases(self, at: np.ndarray, length: int) -> pa.Array:
        words = [self.distinct.take(pa.array(self.codes[at + k])) for k in range(length)]
        return pc.binary_join_element_wise(*words, pa.scalar(" ", pa.large_string())).cast(pa.string())


def _in_shard(keys: np.ndarray, shards: np.ndarray) -> np.ndarray:
    """The keys changed by their shards, so that one bitmap serves all of them."""
    return keys ^ (shards << np.uint64(_SHARD_BITS))


def _mined(docs: DataFrame, lengths: range, shorter: DataFrame | None = None) -> DataFrame:
    """``shard, key`` of the phrases with a shard's share of the support.

    Phrases of which a part, as long as those in ``shorter``, is not frequent in
    the shard are left out beforehand.
    """
    key = F.col("key").bitwiseXOR(F.shiftleft("shard", _SHARD_BITS)).alias("key")
    known = docs.sparkSession.sparkContext.broadcast(shorter and bitmap(shorter.select(key), "key"))
    part = lengths[0] - 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=_SLICE):
            tokens = Tokens(batch)
            often = np.zeros(len(tokens.codes) + 1, np.int64)
            if part:
                keys, at = tokens.keys(part)
                often[at + 1] = among(_in_shard(keys, tokens.shards[tokens.text[at]]), known.value)
                often = np.cumsum(often)
            for length in lengths:
                keys, at = tokens.keys(length)
                if part:
                    parts = length - part + 1
                    kept = often[at + parts] - often[at] == parts
                    keys, at = keys[kept], at[kept]
                shards = tokens.shards[tokens.text[at]]
                _, first, n = np.unique(_in_shard(keys, shards), return_index=True, return_counts=True)
                yield pa.record_batch({"shard": pa.array(shards[first].view(np.int64)),
                                       "key": pa.array(keys[first].view(np.int64)), "n": pa.array(n, pa.int64())})

    found = docs.mapInArrow(count, "shard bigint, key bigint, n bigint")
    return stored(found.groupBy("shard", "key").agg(F.sum("n").alias("n"))
                  .where(F.col("n") * SHARDS >= SUPPORT).select("shard", "key"), "frequent")


def _counted(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """``lang, phrase, n``: the exact count of every candidate with the whole support.

    A language's count of all words comes with a null phrase.
    """
    known = docs.sparkSession.sparkContext.broadcast(bitmap(candidates, "key"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=_SLICE):
            tokens = Tokens(batch)
            for length in range(1, LONGEST + 1):
                keys, at = tokens.keys(length)
                if length == 1:
                    words = np.bincount(tokens.text[at], minlength=batch.num_rows)
                    yield pa.record_batch({"lang": batch.column("lang"), "phrase": pa.nulls(len(words), pa.string()),
                                           "n": pa.array(words, pa.int64())})
                kept = among(keys, known.value)
                keys, at = keys[kept], at[kept]
                _, first, n = np.unique(keys, return_index=True, return_counts=True)
                yield pa.record_batch({"lang": batch.column("lang").take(pa.array(tokens.text[at[first]])),
                                       "phrase": tokens.phrases(at[first], length), "n": pa.array(n, pa.int64())})

    found = docs.mapInArrow(count, "lang string, phrase string, n bigint")
    return found.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= SUPPORT)


def frequent_phrases(docs: DataFrame) -> DataFrame:
    """``lang, phrase, n`` of all phrases of up to ``LONGEST`` words with the support, and a null phrase for all words."""
    dealt = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text",
                        F.pmod(F.xxhash64("text"), F.lit(SHARDS)).alias("shard"))
    words = _mined(dealt, range(1, 2))
    pairs = _mined(dealt, range(2, 3), words)
    longer = _mined(dealt, range(3, LONGEST + 1), pairs)
    return stored(_counted(dealt, words.union(pairs).union(longer)), "phrases")


def _words(phrase: Column, first: Column | int, count: Column) -> Column:
    return F.array_join(F.slice(phrase, first, count), " ")


def collocations(docs: DataFrame, most: int = MOST) -> DataFrame:
    """The strongest phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    Texts are lower-cased (A-Z) and end pieces at punctuation and line breaks;
    phrases lie within a piece.  A null text is empty, a null ``lang`` is
    ``und``; other columns are ignored and repeated rows all count.  ``a`` is the
    phrase's count and ``n`` that of all words.  The phrase is cut in two where
    its ``score``, ``1000 * a * n / (l * r)`` rounded down, is lowest; ``l`` and
    ``r`` count its parts.  Phrases that always occur inside a longer one are
    left out.
    """
    counted = frequent_phrases(docs)
    totals = counted.where("phrase is null").select("lang", F.col("n").alias("total"))
    known = counted.where("phrase is not null").withColumn("words", F.split("phrase", " "))
    phrases = known.where(F.size("words") > 1)
    size = F.size("words")
    inside = phrases.where(size > 2).select("lang", "n", F.explode(F.array(
        _words(F.col("words"), 1, size - 1), _words(F.col("words"), 2, size - 1))).alias("phrase"))
    longer = inside.groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    kept = phrases.join(longer, ["lang", "phrase"], "left").where("longer is null or longer < n").drop("longer")
    cuts = kept.select("lang", "phrase", F.col("n").alias("a"), "words", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", _words(F.col("words"), 1, F.col("k")).alias("left"),
                       _words(F.col("words"), F.col("k") + 1, size - F.col("k")).alias("right"))
    part = known.select("lang", F.col("phrase").alias("part"), F.col("n"))
    cuts = (cuts.join(part.select("lang", F.col("part").alias("left"), F.col("n").alias("l")), ["lang", "left"])
            .join(part.select("lang", F.col("part").alias("right"), F.col("n").alias("r")), ["lang", "right"])
            .join(totals, "lang"))
    exact = {c: F.col(c).cast("decimal(18,0)") for c in ("a", "l", "r", "total")}
    cuts = cuts.withColumn("above", exact["a"] * exact["total"] * SCALE).withColumn("below", exact["l"] * exact["r"])
    best = F.min(F.struct(F.expr("above div below").alias("score"), "k", "l", "r")).alias("cut")
    scored = cuts.groupBy("lang", "phrase", "a", F.col("total").alias("n")).agg(best)
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (scored.select("lang", "phrase", "a", "n", "cut.*").withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= most)
            .select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
