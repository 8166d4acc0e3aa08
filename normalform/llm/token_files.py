"""Files of token ids, compressed with one canonical Huffman code.

Code lengths come from the counts of all ids and are limited to ``MAX_BITS``,
so a table of ``2 ** MAX_BITS`` entries decodes an id in one step.  A file
folder holds the table ``codes`` (id, bits) and the table ``documents``: a row
per document in ascending id order with its bit stream and the bit offset of
every block of ``BLOCK`` ids.  Blocks decode independently, so a reader can
start at any of them and decodes many at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from normalform.llm.tokens import append_id, default_tokenizer, encoder
from normalform.llm.words import slices
from normalform.session import scratch_dir

MAX_BITS = 18
BLOCK = 256
END = 2


def code_lengths(counts: np.ndarray, limit: int = MAX_BITS) -> np.ndarray:
    """Bits for each symbol, the best with at most ``limit``, by merging packages of the rarest.

    Symbols with count 0 get no code (0 bits).
    """
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.int64)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    order = used[np.argsort(counts[used], kind="stable")]
    weights = counts[order].astype(np.int64)
    levels, items = [], weights
    for _ in range(limit - 1):
        packages = items[:len(items) // 2 * 2].reshape(-1, 2).sum(axis=1)
        merged = np.concatenate([weights, packages])
        by_weight = np.argsort(merged, kind="stable")
        levels.append(by_weight < len(weights))
        items = merged[by_weight]
    bits = np.zeros(len(order), np.int64)
    taken = 2 * len(order) - 2
    for single in reversed(levels):
        symbols = np.count_nonzero(single[:taken])
        bits[:symbols] += 1
        taken = 2 * (taken - symbols)
    bits[:taken] += 1
    lengths[order] = bits
    return lengths


class Code:
    """The canonical code of given lengths: shorter codes first, then by id."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.uint64)
        order = np.flatnonzero(lengths)
        order = order[np.argsort(lengths[order], kind="stable")]
        spans = np.int64(1) << (MAX_BITS - lengths[order])
        self.codes = np.zeros(len(lengths), np.uint64)
        self.codes[order] = (np.cumsum(spans) - spans) >> (MAX_BITS - lengths[order])
        self.symbols = np.zeros(1 << MAX_BITS, np.uint32)
        self.symbols[:spans.sum()] = np.repeat(order, spans)

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The bit stream, and the bit offset of each block."""
        bits = self.lengths[ids]
        ends = np.cumsum(bits)
        if not len(ids):
            return b"", np.zeros(0, np.int64)
        starts = ends - bits
        word, into = starts >> np.uint64(6), starts & np.uint64(63)
        room = np.uint64(64) - into
        over = np.where(bits > room, bits - room, np.uint64(0))
        value = self.codes[ids]
        out = np.zeros(int(ends[-1] >> np.uint64(6)) + 1, np.uint64)
        heads = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
        out[word[heads]] = np.add.reduceat(np.where(over > 0, value >> over, value << (room - np.minimum(bits, room))), heads)
        split = np.flatnonzero(over)
        out[word[split] + np.uint64(1)] += value[split] << (np.uint64(64) - over[split])
        return out.astype(">u8").tobytes()[:int(ends[-1] + np.uint64(7)) >> 3], starts[::BLOCK].astype(np.int64)

    def decode(self, data: bytes, offsets: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The ids of blocks with these bit offsets and numbers of ids, all blocks side by side."""
        stream = np.frombuffer(data + bytes(8), np.uint8).astype(np.uint32)
        window = (stream[:-3] << np.uint32(24)) | (stream[1:-2] << np.uint32(16)) | (stream[2:-1] << np.uint32(8)) | stream[3:]
        out = np.zeros((len(offsets), BLOCK), np.uint32)
        order = np.argsort(-counts, kind="stable")
        at, left = offsets[order].copy(), counts[order]
        for k in range(int(left[0]) if len(left) else 0):
            active = np.searchsorted(-left, -k, side="left")
            now = at[:active]
            code = (window[now >> 3] << (now & 7).astype(np.uint32)) >> np.uint32(32 - MAX_BITS)
            symbols = self.symbols[code]
            out[order[:active], k] = symbols
            now += self.lengths[symbols].astype(np.int64)
        return out[np.arange(BLOCK) < counts[:, None]]


def token_ids(docs: DataFrame, tokenizer: str | None = None, end: int = END) -> DataFrame:
    """``doc_id, ids``: the token ids of each text and the end id, as little-endian numbers of the
    smallest size that holds the vocabulary.  A null text has the end id alone."""
    path = tokenizer or default_tokenizer()

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ids, bounds = append_id(*encoder(path).encode(batch.column("text")), end)
            ids = ids.astype(_id_type(encoder(path).size))
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "ids": pa.array(
                [ids[b:e].tobytes() for b, e in zip(bounds[:-1], bounds[1:], strict=True)], pa.binary())})

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(apply, "doc_id bigint, ids binary")


def _id_type(size: int) -> str:
    return "<u2" if size <= 1 << 16 else "<u4"


def write_token_files(docs: DataFrame, folder: str, tokenizer: str | None = None) -> None:
    """Encode all documents and write them to ``folder`` in ascending ``doc_id`` order, null last.

    Rows that share an id, or have none, follow each other by a hash of their
    token ids, so their places do not depend on how the rows arrive, and many
    such rows spread over several files.

    The ids are first written beside the result, since the code needs all
    counts before it can encode anything.  Counts are one row per id.
    """
    spark = docs.sparkSession
    size = encoder(tokenizer or default_tokenizer()).size
    plain = f"{folder}/ids"
    token_ids(docs, tokenizer).write.option("compression", "zstd").parquet(plain)
    written = spark.read.parquet(plain)
    kind = _id_type(size)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            ids = np.frombuffer(b"".join(batch.column("ids").to_pylist()), kind)
            total += np.bincount(ids, minlength=size)
        used = np.flatnonzero(total)
        yield pa.record_batch({"id": pa.array(used, pa.int32()), "n": pa.array(total[used])})

    counts = np.zeros(size, np.int64)
    for row in written.select("ids").mapInArrow(count, "id int, n bigint").groupBy("id").agg(F.sum("n").alias("n")).collect():
        counts[row["id"]] = row["n"]
    lengths = code_lengths(counts)
    spark.createDataFrame([(int(i), int(lengths[i])) for i in np.flatnonzero(lengths)], "id int, bits int") \
        .coalesce(1).write.parquet(f"{folder}/codes")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(lengths)
        for batch in batches:
            found = [(np.frombuffer(ids, kind)) for ids in batch.column("ids").to_pylist()]
            streams = [code.encode(ids) for ids in found]
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "digest": batch.column("digest"),
                "n_tokens": pa.array(list(map(len, found)), pa.int64()),
                "bits": pa.array([s[0] for s in streams], pa.binary()),
                "blocks": pa.array([s[1] for s in streams], pa.list_(pa.int64()))})

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            ends = np.cumsum(batch.column("n_tokens").to_numpy()) + before
            starts = np.concatenate([[before], ends[:-1]])[:len(ends)]
            before = int(ends[-1]) if len(ends) else before
            yield (batch.append_column("part", pa.array(np.full(len(ends), part), pa.int32()))
                   .append_column("start_in_part", pa.array(starts, pa.int64())))

    fields = "doc_id bigint, digest bigint, n_tokens bigint, bits binary, blocks array<bigint>"
    by_id = [F.col("doc_id").asc_nulls_last(), F.col("digest")]
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (written.withColumn("digest", F.xxhash64("ids")).mapInArrow(encode, fields)
     .repartitionByRange(parts, *by_id).sortWithinPartitions(*by_id)
     .mapInArrow(place, f"{fields}, part int, start_in_part bigint").drop("digest")
     .write.option("compression", "uncompressed").parquet(f"{folder}/documents"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` from a folder of token files.

    ``start`` counts the ids of all documents before; ``ids`` are little-endian
    unsigned 32-bit numbers.
    """
    codes = spark.read.parquet(f"{folder}/codes").collect()
    lengths = np.zeros(max((r["id"] for r in codes), default=0) + 1, np.int64)
    for row in codes:
        lengths[row["id"]] = row["bits"]
    rows = spark.read.parquet(f"{folder}/documents")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))  # one row per file

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(lengths)
        for batch in slices(batches, "bits"):
            streams = batch.column("bits").to_pylist()
            tokens = batch.column("n_tokens").to_numpy()
            blocks = -(-tokens // BLOCK)
            shift = np.repeat(np.cumsum([0, *map(len, streams)])[:-1] * 8, blocks)
            offsets = batch.column("blocks").flatten().to_numpy(zero_copy_only=False)
            counts = np.full(len(offsets), BLOCK)
            last = np.cumsum(blocks) - 1
            counts[last[tokens > 0]] = (tokens - (blocks - 1) * BLOCK)[tokens > 0]
            ids = code.decode(b"".join(streams), offsets.astype(np.int64) + shift, counts)
            ends = np.cumsum(tokens)
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "part": batch.column("part"),
                "start_in_part": batch.column("start_in_part"), "n_tokens": batch.column("n_tokens"),
                "ids": pa.array([ids[e - n:e].tobytes() for e, n in zip(ends, tokens, strict=True)], pa.binary())})

    read = rows.select("doc_id", "part", "start_in_part", "n_tokens", "bits", "blocks").mapInArrow(
        decode, "doc_id bigint, part int, start_in_part bigint, n_tokens bigint, ids binary")
    return read.join(F.broadcast(parts), "part").select(
        "doc_id", (F.col("start_in_part") + F.col("before")).alias("start"), "n_tokens", "ids")


def token_file_round_trip(docs: DataFrame) -> DataFrame:
    """Write token files of all documents, and report from them each document's place and checksum."""
    folder = scratch_dir(docs.sparkSession, "token-files")
    write_token_files(docs, folder)
    return read_token_files(docs.sparkSession, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
