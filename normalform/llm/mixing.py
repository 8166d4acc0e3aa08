"""Mix sources to target weights, block by block.

The words of a source, its documents one after another by id, are cut into
blocks of ``BLOCK`` words.  The mix is a sequence of slots in output shards.
Every shard draws how many of its slots each source gets from one multinomial
distribution, seeded by the shard's number.  A running sum over the shards says
where each source continues.  Chance gives some sources a few slots more than
they are owed and others fewer: what is too much is left out, and closing shards
hold what is missing, so the totals meet the targets at every size.  The slots of
a source run through a pseudorandom permutation of its blocks, again and again if
it is owed more slots than it has blocks.  No table of slots passes through the
driver.  Every row is a document of its own, whether its id is
missing, repeated or unique.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from normalform.llm.words import count_words, mix, slices
from normalform.operators.keys import dense_ids, numbered_rows
from normalform.operators.prefix import running_sum
from normalform.session import reliable_checkpoint

WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MOST = 2.0
BLOCK = 128
SHARD = 8192  # slots
CHUNK = 4096  # consecutive documents summed in one task
SEED = 1
DRAWS = 64  # draws of a shard and source worked on at a time
_WORD = re.compile(r"[^ \t-\r]+")


def targets(sizes: list[int], weights: list[float], share: float = SHARE, most: float = MOST) -> list[float]:
    """Words owed to each source: by weight, at most ``most`` times its size, the excess shared again."""
    sizes, weights = np.array(sizes, float), np.array(weights, float)
    owed, open_ = np.zeros(len(sizes)), np.ones(len(sizes), bool)
    while open_.any():
        left = share * sizes.sum() - owed[~open_].sum()
        owed[open_] = left * weights[open_] / weights[open_].sum()
        above = open_ & (owed > most * sizes)
        if not above.any():
            break
        owed[above] = most * sizes[above]
        open_ &= ~above
    return owed.tolist()


def shard_draw(owed: np.ndarray, shard: int, size: int = SHARD) -> np.ndarray:
    """How many of a shard's slots each source gets, drawn in proportion to what it is owed."""
    return np.random.default_rng((SEED, shard)).multinomial(size, owed / owed.sum())


def permuted(index: np.ndarray, size: np.ndarray | int, seed: np.ndarray | int) -> np.ndarray:
    """The place of ``index`` in a pseudorandom permutation of 0 to ``size - 1``, one for each ``seed``.

    A Feistel network, repeated until the place lies inside.
    """
    out, size, seed = (np.array(a, np.uint64) for a in np.broadcast_arrays(index, size, seed))
    bits = np.frexp((size - np.uint64(1)).astype(float))[1]
    half = (np.maximum(bits + 1, 2) // 2).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    todo = np.arange(len(out))
    while len(todo):
        h, m = half[todo], mask[todo]
        left, right = out[todo] >> h, out[todo] & m
        for turn in range(4):
            key = mix(seed[todo] * np.uint64(4) + np.uint64(turn))
            left, right = right, left ^ (mix(right * np.uint64(0x9E3779B97F4A7C15) + key) & m)
        out[todo] = (left << h) | right
        todo = todo[out[todo] >= size[todo]]
    return out.astype(np.int64)


def block_of(number: np.ndarray, turn: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """The block that a source's slot ``turn`` takes; each run through all blocks has its own order."""
    size = blocks[number]
    return permuted(turn % size, size, (SEED << 40) + (number << 8) + turn // size)


def sized_documents(docs: DataFrame) -> DataFrame:
    """``__row, doc_id, source, digest, size`` per row; ``size`` is the number of words, 0 for a null text."""
    kept = ["__row", "doc_id", "source", "digest"]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.record_batch({**{c: batch.column(c) for c in kept},
                                   "size": pa.array(count_words(batch.column("text")), pa.int64())})

    return docs.select("__row", F.col("doc_id").cast("bigint"), F.col("source").cast("string"),
                       F.xxhash64("text").alias("digest"), "text").mapInArrow(
        apply, "__row bigint, doc_id bigint, source string, digest bigint, size bigint")


def _slots(owed: list[int], blocks: list[int], spark) -> DataFrame:
    """``number, block, shard, slot``: which block of which source fills each slot."""
    owed, blocks = np.array(owed, np.int64), np.array(blocks, np.int64)
    total = int(owed.sum())
    shards = -(-total // SHARD)
    kind = "number int, block bigint, shard bigint, slot bigint"

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.column("id").to_pylist():
                counts = shard_draw(owed, shard, min(SHARD, total - shard * SHARD))
                used = np.flatnonzero(counts)
                yield pa.record_batch({
                    "number": pa.array(used, pa.int32()), "shard": pa.array(np.full(len(used), shard), pa.int64()),
                    "n": pa.array(counts[used], pa.int64()),
                    "before": pa.array((np.cumsum(counts) - counts)[used], pa.int64())})

    def slots(number: np.ndarray, turn: np.ndarray, shard: np.ndarray, slot: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch({"number": pa.array(number, pa.int32()), "block": pa.array(block_of(number, turn, blocks)),
                                "shard": pa.array(shard, pa.int64()), "slot": pa.array(slot, pa.int64())})

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, DRAWS):
                number, shard, n, before, first = (
                    batch.column(c).slice(start, DRAWS).to_numpy().astype(np.int64)
                    for c in ("number", "shard", "n", "before", "first"))
                n = np.clip(owed[number] - first, 0, n)
                row = np.repeat(np.arange(len(n)), n)
                inside = np.arange(len(row)) - (np.cumsum(n) - n)[row]
                yield slots(number[row], first[row] + inside, shard[row],
                            permuted(before[row] + inside, SHARD, (SEED << 41) + shard[row]))

    drawn = reliable_checkpoint(spark.range(shards).mapInArrow(draw, "number int, shard bigint, n bigint, before bigint"))
    got = np.zeros(len(owed), np.int64)
    for row in drawn.groupBy("number").agg(F.sum("n").alias("n")).collect():
        got[row["number"]] = min(row["n"], owed[row["number"]])
    missing = owed - got
    ends, left = np.cumsum(missing), int(missing.sum())

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.column("id").to_pylist():
                slot = np.arange(min(SHARD, left - shard * SHARD))
                which = permuted(shard * SHARD + slot, left, SEED << 42)
                number = np.searchsorted(ends, which, side="right")
                yield slots(number, got[number] + which - (ends - missing)[number],
                            np.full(len(slot), shards + shard), slot)

    placed = running_sum(drawn, ["number"], "shard", "n", "first", inclusive=False, chunk=CHUNK)
    return placed.select("number", "shard", "n", "before", "first").mapInArrow(fill, kind).unionByName(
        spark.range(-(-left // SHARD)).mapInArrow(close, kind))


def plan_mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE
             ) -> tuple[DataFrame, DataFrame]:
    """The documents with their sizes and targets, and the pieces of them that the mix takes.

    ``docs`` has a number of its own for each row in ``__row``.
    Sources are ordered by code point, null last, and get ``weights`` in turn.
    The first result has ``__row, doc_id, source, size, source_size, target`` for
    each row; the second ``__row, shard, slot, first, last``: words ``first`` up to
    but not including ``last`` of a document fill part of a slot.  Documents
    without words have no piece.  One row for each source is held on the driver.
    """
    spark = docs.sparkSession
    sized = reliable_checkpoint(sized_documents(docs))
    sources = sized.groupBy("source").agg(F.sum("size").alias("size")).orderBy(F.col("source").asc_nulls_last()).collect()
    sizes = [r["size"] for r in sources]
    owed = targets(sizes, [weights[k % len(weights)] for k in range(len(sizes))], share)
    blocks = [-(-size // BLOCK) for size in sizes]
    slots = [min(int(MOST) * b, round(o * b / s)) if s else 0 for o, b, s in zip(owed, blocks, sizes, strict=True)]
    table = spark.createDataFrame(
        [(k, r["source"], r["size"], o) for k, (r, o) in enumerate(zip(sources, owed, strict=True))],
        "number int, name string, source_size bigint, target double")
    numbered = sized.join(F.broadcast(table), F.col("source").eqNullSafe(F.col("name"))).drop("name")
    # Rows of one id, or without one, follow each other by their texts.
    ordered = dense_ids(numbered.where("size > 0").select("__row", "number", "size", "doc_id", "digest"), "place",
                        [F.asc_nulls_first("doc_id"), "digest", "__row"])
    placed = running_sum(ordered, ["number"], "place", "size", "upto", chunk=CHUNK)
    begin = F.col("upto") - F.col("size")
    pieces = placed.select("__row", "number", "size", begin.alias("begin"), F.explode(F.sequence(
        F.floor(begin / BLOCK), F.floor((F.col("upto") - 1) / BLOCK))).alias("block"))
    # The size of the slots is not known beforehand, so neither side is broadcast.
    taken = pieces.join(_slots(slots, blocks, spark).hint("merge"), ["number", "block"]).select(
        "__row", "shard", "slot",
        F.greatest(F.col("block") * BLOCK - F.col("begin"), F.lit(0)).alias("first"),
        F.least((F.col("block") + 1) * BLOCK - F.col("begin"), "size").alias("last"))
    return numbered.select("__row", "doc_id", "source", "size", "source_size", "target"), taken


def words_taken(docs: DataFrame) -> DataFrame:
    """Per document its size, its source's size and target, and the words of it in the mix."""
    # Only the sizes are read again, and the plan writes them out with these numbers.
    sized, pieces = plan_mix(docs.withColumn("__row", F.monotonically_increasing_id()))
    taken = pieces.groupBy("__row").agg(F.sum(F.col("last") - F.col("first")).alias("taken"))
    return sized.join(taken, "__row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("bigint").alias("taken"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix as documents: a row for each piece taken, with its text; other columns stay.

    A piece keeps the white space after its words.  ``n_chars``, if there, is
    that of the piece.
    """
    numbered = numbered_rows(docs, "__row")
    _, pieces = plan_mix(numbered)
    per_doc = pieces.groupBy("__row").agg(F.sort_array(F.collect_list(F.struct("shard", "slot", "first", "last"))).alias("__pieces"))
    rest = [c for c in docs.columns if c not in ("text", "n_chars")]
    joined = numbered.join(per_doc, "__row").select(F.struct(*rest).alias("kept"), "text", "__pieces")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows, texts = [], []
            for row, (text, taken) in enumerate(zip(batch.column("text").to_pylist(),
                                                    batch.column("__pieces").to_pylist(), strict=True)):
                starts = [m.start() for m in _WORD.finditer(text)]
                starts = [0, *starts[1:], len(text)]
                texts += [text[starts[p["first"]]:starts[p["last"]]] for p in taken]
                rows += [row] * len(taken)
            kept = batch.column("kept").take(pa.array(rows, pa.int64()))
            yield pa.record_batch({"kept": kept, "text": pa.array(texts, pa.string())})

    kept_type = joined.schema["kept"].dataType.simpleString()
    found = joined.mapInArrow(cut, f"kept {kept_type}, text string")
    return found.select(*(F.length("text").cast("bigint").alias(c) if c == "n_chars" else
                          F.col("text") if c == "text" else F.col(f"kept.`{c}`") for c in docs.columns))
