"""Near-duplicate documents: tensored MinHash banding, then confirmation on full sets.

A document is the set of its distinct five-word shingles.  Plain banding needs
``tables * width`` minhashes.  Here two small collections of ``KEYS`` keys
each (every key over ``WIDTH`` minhashes) are combined in pairs: table (i, j)
has the key (left key i, right key j), so ``KEYS ** 2`` tables cost only
``2 * KEYS * WIDTH`` minhashes.  Two documents of similarity s share a table
with probability (1 - (1 - s ** WIDTH) ** KEYS) ** 2: above 0.995 at 0.75 and
above 0.9999 at 0.85.

Documents with equal sets are merged first, so copies cost nothing later.  A
table's members are not compared in pairs: each is compared with the table's
first member, which brings most groups together.  Where the other members of a
table are still apart, they are compared if they share a shingle rare enough
that similar sets must have one in common.  First each is compared with one
member of another component for each such shingle, up to ``ROUNDS`` times while
this finds links; only what is still apart then is compared pair by pair.  Every
link is confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from normalform.llm.words import mix, slices, split_words, word_hashes
from normalform.operators.graph import connected_components
from normalform.operators.keys import numbered_rows
from normalform.session import reliable_checkpoint

SHINGLE = 5
PERCENT = 75
WIDTH = 4
KEYS = 18
ROUNDS = 3
_HASHES = 2 * KEYS * WIDTH
_ROWS = 4096


def _shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a shorter text is one shingle."""
    words = split_words(texts, lower=True)
    hashed = word_hashes(words)
    long = max(len(hashed) - SHINGLE + 1, 0)
    rolled = np.zeros(long, np.uint64)
    for k in range(SHINGLE):
        rolled = rolled * np.uint64(0x100000001B3) + hashed[k:k + long]
    rolled = mix(rolled)
    for start, end in zip(words.bounds[:-1], words.bounds[1:], strict=True):
        if end - start >= SHINGLE:
            yield np.unique(rolled[start:end - SHINGLE + 1])
        elif end > start:
            short = np.array([end - start], np.uint64)
            for k in range(start, end):
                short = short * np.uint64(0x100000001B3) + hashed[k:k + 1]
            yield mix(short)
        else:
            yield np.zeros(0, np.uint64)


def _coefficients() -> tuple[np.ndarray, np.ndarray]:
    random = np.random.default_rng(1)
    factors = random.integers(0, 1 << 32, _HASHES, np.uint32) | np.uint32(1)
    return factors, random.integers(0, 1 << 32, _HASHES, np.uint32)


def _minhashes(shingles: np.ndarray, factors: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    best = np.full(_HASHES, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(low), _ROWS):
        part = low[None, start:start + _ROWS] * factors[:, None]
        part += shifts[:, None]
        np.minimum(best, part.min(axis=1), out=best)
    return best


def _keys(minhashes: np.ndarray) -> np.ndarray:
    """The 64-bit keys of both collections; equal minhashes at another place give another key."""
    parts = minhashes.reshape(2 * KEYS, WIDTH).astype(np.uint64)
    keys = np.arange(1, 2 * KEYS + 1, dtype=np.uint64)
    for part in parts.T:
        keys = mix(keys * np.uint64(0x100000001B3) + part)
    return keys.view(np.int64)


def sketches(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, set_id, left, right`` per document.

    ``set_id`` is a 128-bit digest of the whole set, null if it is empty;
    ``left`` and ``right`` are the two collections of keys.
    """
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors, shifts = _coefficients()
        for batch in slices(batches):
            counts, digests, keys = [], [], []
            for shingles in _shingle_sets(batch.column("text")):
                counts.append(len(shingles))
                digests.append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
                keys.append(_keys(_minhashes(shingles, factors, shifts)))
            both = np.array(keys, np.int64).reshape(-1, 2, KEYS)
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "n_shingles": pa.array(counts, pa.int64()),
                "set_id": pa.array(digests, pa.binary()),
                "left": pa.array(list(both[:, 0]), pa.list_(pa.int64())),
                "right": pa.array(list(both[:, 1]), pa.list_(pa.int64()))})

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        apply, "doc_id bigint, n_shingles bigint, set_id binary, left array<bigint>, right array<bigint>")


def _shared(firsts: DataFrame, side: str) -> DataFrame:
    """``doc_id`` and those of its keys of one collection that another document has, too."""
    keys = firsts.select("doc_id", F.explode(side).alias(side))
    common = keys.groupBy(side).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(side)
    return keys.join(common, side).groupBy("doc_id").agg(F.collect_list(side).alias(side))


def table_members(firsts: DataFrame) -> DataFrame:
    """``table_key, doc_id``: every combined key that at least two documents share."""
    pairs = (_shared(firsts, "left").join(_shared(firsts, "right"), "doc_id")
             .select("doc_id", "right", F.explode("left").alias("l"))
             .select("doc_id", "l", F.explode("right").alias("r"))
             .select(F.xxhash64("l", "r").alias("table_key"), "doc_id"))
    pairs = reliable_checkpoint(pairs)
    common = pairs.groupBy("table_key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("table_key")
    return pairs.join(common, "table_key")


def _candidate_sets(docs: DataFrame, members: DataFrame) -> DataFrame:
    """``doc_id, shingles``: the full sets of the documents that share a table."""
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = [s.view(np.int64) for s in _shingle_sets(batch.column("text"))]
            yield pa.record_batch({"doc_id": batch.column("doc_id"),
                                   "shingles": pa.array(sets, pa.list_(pa.int64()))})

    wanted = docs.select(F.col("doc_id").cast("bigint"), "text").join(
        members.select("doc_id").distinct(), "doc_id", "left_semi")
    return wanted.mapInArrow(apply, "doc_id bigint, shingles array<bigint>").dropDuplicates(["doc_id"])


def confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``src, dst`` whose full sets are similar enough."""
    left = sets.select(F.col("doc_id").alias("src"), F.col("shingles").alias("a"))
    right = sets.select(F.col("doc_id").alias("dst"), F.col("shingles").alias("b"))
    both = pairs.join(left, "src").join(right, "dst").select(
        "src", "dst", (F.size("a") + F.size("b")).alias("total"),
        F.size(F.array_intersect("a", "b")).alias("common"))
    return both.where(100 * F.col("common") >= PERCENT * (F.col("total") - F.col("common"))).select("src", "dst")


def rare_shingles(sets: DataFrame) -> DataFrame:
    """``shingle, doc_id, n, place``: the shingles that a similar set can share as its rarest one.

    Put all sets in one order, frequent shingles first.  Two sets share no more
    shingles than the place of their rarest common one says, in either set.  So
    text that many documents share pairs only those that it nearly fills.
    ``n`` is the size of the document's set.
    """
    each = sets.select("doc_id", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    shared = each.groupBy("shingle").agg(F.count(F.lit(1)).alias("uses")).where("uses > 1")
    order = Window.partitionBy("doc_id").orderBy(F.desc("uses"), "shingle")
    return (each.join(shared, "shingle").withColumn("place", F.row_number().over(order))
            .where(100 * F.col("place") >= PERCENT * F.col("n")).select("shingle", "doc_id", "n", "place"))


def _possible(both: DataFrame) -> DataFrame:
    """``src, dst``: the pairs of different components that share enough by the places of their shingle."""
    enough = (100 + PERCENT) * F.least("at", "place") >= PERCENT * (F.col("m") + F.col("n"))
    return both.where(F.col("component") != F.col("c")).where(enough).select(
        F.greatest("src", "doc_id").alias("src"), F.least("src", "doc_id").alias("dst")).distinct()


def some_pairs(rare: DataFrame, turn: int) -> DataFrame:
    """``src, dst``: every document with one of another component for each shingle, another one each ``turn``."""
    chosen = F.min(F.struct(F.xxhash64("doc_id", F.lit(turn)).alias("h"), F.col("doc_id").alias("src"),
                            F.col("component").alias("c"), F.col("n").alias("m"), F.col("place").alias("at")))
    return _possible(rare.join(rare.groupBy("shingle").agg(chosen.alias("one")), "shingle")
                     .select("doc_id", "component", "n", "place", "one.*"))


def all_pairs(rare: DataFrame) -> DataFrame:
    """``src, dst`` of different components that can be similar."""
    small = rare.where((100 + PERCENT) * F.col("place") >= 2 * PERCENT * F.col("n")).select(
        "shingle", F.col("doc_id").alias("src"), F.col("component").alias("c"), F.col("n").alias("m"),
        F.col("place").alias("at"))
    return _possible(small.join(rare, "shingle").where("m <= n"))


def _still_apart(rare: DataFrame, groups: DataFrame) -> DataFrame:
    """``rare`` with each document's component, without the shingles that lie inside one component."""
    placed = rare.drop("component").join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id"))
    apart = placed.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    return reliable_checkpoint(placed.join(apart.where("low < high").select("shingle"), "shingle"))


def linked_groups(docs: DataFrame, firsts: DataFrame) -> DataFrame:
    """``node, component`` of the documents linked to another one with a different set."""
    members = reliable_checkpoint(table_members(firsts))
    sets = reliable_checkpoint(_candidate_sets(docs, members))
    pivots = members.groupBy("table_key").agg(F.min("doc_id").alias("pivot"))
    others = members.join(pivots, "table_key").where("doc_id > pivot")
    pairs = others.select(F.col("doc_id").alias("src"), F.col("pivot").alias("dst")).distinct()
    links = reliable_checkpoint(confirmed(pairs, sets))
    groups = connected_components(links)

    others = (others.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
              .select("table_key", "doc_id", F.coalesce("component", "doc_id").alias("component")))
    others = reliable_checkpoint(others)
    apart = (others.groupBy("table_key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low < high").select("table_key"))
    rest = others.join(apart, "table_key").select("doc_id").distinct()
    rest = reliable_checkpoint(rest.join(sets, "doc_id"))
    rare = _still_apart(rare_shingles(rest), groups)
    for turn in range(ROUNDS):
        more = reliable_checkpoint(confirmed(some_pairs(rare, turn), rest))
        if more.isEmpty():
            break
        links = links.unionByName(more)
        groups = connected_components(links)
        rare = _still_apart(rare, groups)
    more = reliable_checkpoint(confirmed(all_pairs(rare), rest))
    return groups if more.isEmpty() else connected_components(links.unionByName(more))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` per row of ``docs`` (``doc_id, text``).

    ``component_id`` is the smallest id that the document reaches over links,
    and ``kept`` marks the document that has it.  Documents without words, or
    with a null text, have no links.  Repeated rows of one id are equal texts
    and keep that id; rows without an id are kept and never linked.
    """
    sketched = reliable_checkpoint(sketches(docs))
    with_set = sketched.where("set_id is not null and doc_id is not null")
    classes = with_set.groupBy("set_id").agg(F.min(F.struct("doc_id", "left", "right")).alias("first"))
    firsts = reliable_checkpoint(classes.select("set_id", "first.*"))
    groups = linked_groups(docs, firsts)
    found = (firsts.select("set_id", "doc_id").join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
             .withColumn("component_id", F.coalesce("component", "doc_id")))
    return (sketched.select("doc_id", "n_shingles", "set_id")
            .join(found.select("set_id", "component_id"), "set_id", "left")
            .withColumn("component_id", F.coalesce(F.when(F.col("doc_id").isNotNull(), F.col("component_id")), "doc_id"))
            .select("doc_id", "n_shingles", "component_id",
                    F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept")))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents with one of each group of near duplicates; all columns stay.

    Every row is a document of its own, so repeated rows of one id, and copies
    without an id, are duplicates like any others.  The row with the smallest id
    stays, one without an id only if no other has one.
    """
    numbered = numbered_rows(docs, "__row")
    groups = near_duplicates(numbered.select(F.col("__row").alias("doc_id"), "text")).select(
        F.col("doc_id").alias("__row"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "__row"))
    kept = (groups.join(numbered.select("__row", "doc_id"), "__row")
            .groupBy("component_id").agg(first.alias("first")).select("first.__row"))
    return numbered.join(kept, "__row", "left_semi").select(docs.columns)
