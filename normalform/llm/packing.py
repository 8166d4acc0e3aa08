"""Pack documents into training sequences of several lengths, with hardly any padding.

Documents are routed by length to tiers of context sizes.  Whole windows of the
longest tier are cut from long documents first.  What is left of a document
opens a sequence of the smallest tier that holds it, and the gap behind it is
filled with the longest documents of shorter tiers that fit, then with a piece
of one.  Sequences are dealt to steps so that each step has about the same
work.  Every task packs the documents it reads; what remains at its end goes
into sequences of powers of two, so no sequence has padding.
"""

from __future__ import annotations

import heapq
from bisect import bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from normalform.llm.tokens import append_id, default_tokenizer, encoder
from normalform.llm.words import slices

TIERS = (256, 512, 1024, 2048)
END = 1
STEP_TOKENS = 1 << 16
REMEMBERED = 200_000  # words whose ids a task keeps
_TOGETHER = 2 << 20  # bytes of text encoded at once

Piece = tuple[int, int, int]  # row, first token, tokens


def pack(lengths: np.ndarray, tiers: tuple[int, ...] = TIERS) -> list[list[Piece]]:
    """Pieces of documents with these lengths, by sequence.  Each sequence is a power of two long."""
    longest = tiers[-1]
    sequences: list[list[Piece]] = []
    waiting: list[tuple[int, int, int]] = []  # tokens, row, first token; sorted
    for row, tokens in enumerate(lengths.tolist()):
        whole = tokens // longest * longest
        sequences += [[(row, start, longest)] for start in range(0, whole, longest)]
        if tokens > whole:
            waiting.append((tokens - whole, row, whole))
    waiting.sort()
    total = sum(w[0] for w in waiting)
    while waiting:
        tokens, row, start = waiting.pop()
        room = next(t for t in tiers if t >= tokens)
        if room > total:
            room = 1 << total.bit_length() - 1
        total -= room
        sequence: list[Piece] = []
        while True:
            used = min(tokens, room)
            sequence.append((row, start, used))
            room -= used
            if tokens > used:
                insort(waiting, (tokens - used, row, start + used))
            if not room:
                break
            fits = bisect_right(waiting, (room, len(lengths), 0)) - 1
            tokens, row, start = waiting.pop(max(fits, 0))
        sequences.append(sequence)
    return sequences


def balanced_steps(sizes: list[int], step_tokens: int = STEP_TOKENS) -> list[int]:
    """A step for each sequence.  The longest go first, each to the step with the least attention work."""
    steps = [(0, step) for step in range(max(1, round(sum(sizes) / step_tokens)))]
    chosen = [0] * len(sizes)
    for k in sorted(range(len(sizes)), key=lambda k: -sizes[k]):
        work, step = steps[0]
        chosen[k] = step
        heapq.heapreplace(steps, (work + sizes[k] * (sizes[k] + TIERS[-1]), step))
    return chosen


def packed_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``doc_id, start, length, ids, doc_tokens, sequence_id, offset, step_id`` per piece.

    A document is its token ids and one end id; a null text has the end id
    alone.  ``ids`` are little-endian unsigned 32-bit numbers.
    """
    path = tokenizer or default_tokenizer()

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = step = TaskContext.get().partitionId() << 32
        for batch in slices(batches):
            ids, bounds = append_id(*encoder(path, REMEMBERED).encode_in_parts(batch.column("text"), _TOGETHER), END)
            sequences = pack(np.diff(bounds))
            steps = balanced_steps([sum(p[2] for p in s) for s in sequences])
            pieces = np.array([(*p, k) for k, s in enumerate(sequences) for p in s], np.int64).reshape(-1, 4)
            row, first, length, sequence = pieces.T
            before = np.cumsum(length) - length
            heads = np.flatnonzero(np.diff(sequence, prepend=-1))
            begin = bounds[row] + first
            yield pa.record_batch({
                "doc_id": batch.column("doc_id").take(pa.array(row)), "start": pa.array(first),
                "length": pa.array(length),
                "ids": pa.array([ids[b:e].tobytes() for b, e in zip(begin, begin + length, strict=True)], pa.binary()),
                "doc_tokens": pa.array(np.diff(bounds)[row]), "sequence_id": pa.array(sequence + number),
                "offset": pa.array(before - before[heads][sequence]),
                "step_id": pa.array(np.array(steps, np.int64)[sequence] + step)})
            number += len(sequences)
            step += max(steps, default=0) + 1

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        apply, "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
               "sequence_id bigint, offset bigint, step_id bigint")


def packing_report(docs: DataFrame) -> DataFrame:
    """Every piece with a checksum of its ids in place of the ids."""
    return packed_documents(docs).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "step_id")
