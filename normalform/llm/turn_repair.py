"""Repair damaged conversations with the cheapest edits.

A sound conversation is empty, or starts with an optional system turn and then
alternates user and assistant turns, ending with the assistant.  Rows can be
kept (0), given the role that fits (1) or deleted (2), and empty turns can be
inserted (5).  Blank and repeated rows must go; a truncated row that stays
costs 5 more.

The edits form a lattice: a node is a row and the kind of the last turn put
out.  Two searches, from its start and from its end, each take the cheapest
node next until they have met and no crossing of equal cost is open.  Of equal
ones the edits with the alphabetically least initials win.

Rows get positions in one global order, and a conversation is searched in
pieces of ``PIECE`` rows for every kind of turn before and after a piece, so
that a very long one spreads over many tasks.  Only a few characters per row
take part; texts are joined again by position.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from normalform.operators.keys import dense_ids
from normalform.session import reliable_checkpoint

PIECE = 256
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5
#: Kinds of turn that may follow each kind; "" is the beginning.
_NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
_BEFORE = {"s": ("",), "u": ("", "s", "a"), "a": ("u",)}
_SPACE = r"[ \t-\r]"
Node = tuple[int, str]
Label = tuple[int, str]  # cost and initials of the edits
_FAULTS = {"b": "blank", "d": "duplicate", "t": "truncated"}


def _row_edits(row: str, kind: str) -> list[tuple[int, str]]:
    """Cost and initial of the ways to put out ``row`` as a turn of ``kind``; ``row`` is its role and fault."""
    if row[1] in "bd":
        return []
    extra = TRUNCATED if row[1] == "t" else 0
    return [(KEEP + extra, "K")] if row[0] == kind else [(REROLE + extra, "R")] if kind != "s" else []


def _forward(rows: list[str], node: Node) -> Iterator[tuple[Node, int, str]]:
    at, last = node
    for kind in _NEXT[last]:
        if kind != "s":
            yield (at, kind), INSERT, "I"
        if at < len(rows):
            for cost, initial in _row_edits(rows[at], kind):
                yield (at + 1, kind), cost, initial
    if at < len(rows):
        yield (at + 1, last), DELETE, "D"


def _backward(rows: list[str], node: Node) -> Iterator[tuple[Node, int, str]]:
    at, last = node
    for before in _BEFORE.get(last, ()):
        if last != "s":
            yield (at, before), INSERT, "I"
        if at:
            for cost, initial in _row_edits(rows[at - 1], last):
                yield (at - 1, before), cost, initial
    if at:
        yield (at - 1, last), DELETE, "D"


def cheapest_edits(rows: list[str], start: str = "", end: str = "a") -> Label | None:
    """The cheapest edits of ``rows`` between a turn of kind ``start`` and one of kind ``end``.

    Each row is its role's initial and its fault: ``b``, ``d``, ``t`` or ``-``.
    Nodes of equal cost are taken in the order of their rows, so that edits
    without a cost are followed before a later row is settled.
    """
    sides = [((0, start), _forward, 1), ((len(rows), end), _backward, -1)]
    heaps = [[(0, 0, "", node)] for node, _, _ in sides]
    settled: list[dict[Node, Label]] = [{}, {}]
    best: float = float("inf")
    while heaps[0] and heaps[1] and heaps[0][0][0] + heaps[1][0][0] <= best:
        side = 0 if heaps[0][0][0] <= heaps[1][0][0] else 1
        cost, _, audit, node = heapq.heappop(heaps[side])
        if node in settled[side]:
            continue
        settled[side][node] = cost, audit
        if node in settled[1 - side]:
            best = min(best, cost + settled[1 - side][node][0])
        _, edges, sign = sides[side]
        for other, step, initial in edges(rows, node):
            if other in settled[1 - side]:
                best = min(best, cost + step + settled[1 - side][other][0])
            if other not in settled[side]:
                longer = initial + audit if side else audit + initial
                heapq.heappush(heaps[side], (cost + step, sign * other[0], longer, other))
    crossings = []
    for node, (cost, audit) in settled[0].items():
        if node in settled[1]:
            crossings.append((cost + settled[1][node][0], audit + settled[1][node][1]))
        for other, step, initial in _forward(rows, node):
            if other in settled[1]:
                rest = settled[1][other]
                crossings.append((cost + step + rest[0], audit + initial + rest[1]))
    return min(crossings, default=None)


@lru_cache(1 << 14)
def piece_edits(codes: str, first: bool, last: bool) -> list[tuple[str, str, int, str]]:
    """``start, end, cost, audit`` for every way through a piece of a conversation."""
    rows = [codes[k:k + 2] for k in range(0, len(codes), 2)]
    starts, ends = [""] if first else list(_NEXT), ["", "a"] if last else list(_NEXT)
    found = ((start, end, cheapest_edits(rows, start, end)) for start in starts for end in ends)
    return [(start, end, *label) for start, end, label in found if label]


def join_pieces(pieces: list[list[tuple[str, str, int, str]]]) -> Label:
    """The cheapest way through all pieces of a conversation."""
    labels: dict[str, Label] = {"": (0, "")}
    for ways in pieces:
        following: dict[str, Label] = {}
        for start, end, cost, audit in ways:
            if start in labels:
                label = labels[start][0] + cost, labels[start][1] + audit
                following[end] = min(following.get(end, label), label)
        labels = following
    return min(labels[end] for end in ("", "a") if end in labels)


def repaired_turns(codes: str, audit: str) -> list[tuple[int | None, str | None]]:
    """Per turn put out its row, None for an inserted one, and its new role, None for a kept one."""
    row, last, turns = 0, "", []
    for initial in audit:
        if initial == "D":
            row += 1
            continue
        last = codes[2 * row] if initial == "K" else "a" if last == "u" else "u"
        role = None if initial == "K" else {"u": "user", "a": "assistant"}[last]
        turns.append((None if initial == "I" else row, role))
        row += initial != "I"
    return turns


def placed_rows(rows: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text, place, code`` with a global place and the row's role and first fault."""
    rows = rows.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"),
                       F.coalesce("text", F.lit(" ")).alias("text"))
    placed = reliable_checkpoint(dense_ids(rows, "place", [F.asc_nulls_first("conv_id"), F.asc_nulls_first("turn"),
                                                           F.asc("role"), F.asc("text")]))
    firsts = placed.groupBy("conv_id", "role", "text").agg(F.min("place").alias("place")).select(
        "place", F.lit(True).alias("new"))
    initial = F.substring("role", 1, 1)
    fault = (F.when(~F.col("text").rlike(r"[^ \t-\r]"), "b").when(F.col("new").isNull(), "d")
             .when(~F.col("text").rlike(rf"[.!?]{_SPACE}*\z"), "t").otherwise("-"))
    return placed.join(firsts, "place", "left").select(
        "conv_id", "turn", "role", "text", "place",
        F.concat(F.when(initial.isin("s", "u", "a"), initial).otherwise("?"), fault).alias("code"))


def repair_conversations(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A report per conversation and the repaired turns of ``conv_id, turn, role, text``.

    Rows go by turn, those without one first, ties by role and text; a null
    role or text is one space, and rows without ``conv_id`` form a conversation
    of their own.  Other columns are ignored.  The report has ``conv_id, gaps``
    (turn numbers missing), ``blank, duplicate, truncated`` (rows by first
    fault), ``illegal`` (neighbours whose roles cannot follow each other),
    ``cost`` and ``audit`` (initials of the edits).  The turns have ``conv_id,
    number, role, text``; conversations that lose all rows have none.
    """
    placed = reliable_checkpoint(placed_rows(rows))
    code = F.sort_array(F.collect_list(F.struct("place", "code")))
    pieces = placed.groupBy("conv_id", F.floor(F.col("place") / PIECE).alias("piece")).agg(code.alias("rows"))
    order = Window.partitionBy("conv_id").orderBy("piece")
    pieces = pieces.select("conv_id", "piece", F.col("rows")[0]["place"].alias("begin"),
                           F.array_join(F.transform("rows", lambda r: r["code"]), "").alias("codes"),
                           F.lag("piece").over(order).isNull().alias("first"),
                           F.lead("piece").over(order).isNull().alias("last"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ways = [[dict(zip(("start", "end", "cost", "audit"), way, strict=True)) for way in piece_edits(*row)]
                    for row in zip(*(batch.column(c).to_pylist() for c in ("codes", "first", "last")), strict=True)]
            kind = pa.list_(pa.struct([("start", pa.string()), ("end", pa.string()), ("cost", pa.int64()),
                                       ("audit", pa.string())]))
            yield pa.record_batch([*(batch.column(c) for c in ("conv_id", "begin", "codes")), pa.array(ways, kind)],
                                  names=["conv_id", "begin", "codes", "ways"])

    ways = pieces.mapInArrow(search, "conv_id bigint, begin bigint, codes string, "
                             "ways array<struct<start:string,end:string,cost:bigint,audit:string>>")
    whole = ways.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("begin", "codes", "ways"))).alias("pieces"))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for conv_id, parts in zip(batch.column("conv_id").to_pylist(), batch.column("pieces").to_pylist(), strict=True):
                codes = "".join(p["codes"] for p in parts)
                cost, audit = join_pieces([[tuple(w.values()) for w in p["ways"]] for p in parts])
                roles, faults = codes[::2], codes[1::2]
                out.append({"conv_id": conv_id, **{name: faults.count(k) for k, name in _FAULTS.items()},
                            "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:], strict=False)),
                            "cost": cost, "audit": audit,
                            "turns": [{"row": None if row is None else parts[0]["begin"] + row, "role": role}
                                      for row, role in repaired_turns(codes, audit)]})
            yield pa.RecordBatch.from_pylist(out, schema=_REPORT)

    found = reliable_checkpoint(whole.mapInArrow(
        join, "conv_id bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
        "audit string, turns array<struct<row:bigint,role:string>>"))
    numbers = placed.groupBy("conv_id").agg(F.coalesce(
        F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("bigint").alias("gaps"))
    report = found.drop("turns").join(numbers.withColumnRenamed("conv_id", "id"), F.col("conv_id").eqNullSafe(F.col("id")))
    turns = (found.select("conv_id", F.posexplode("turns").alias("number", "turn"))
             .select("conv_id", "number", F.col("turn.row").alias("place"), F.col("turn.role").alias("new_role"))
             .join(placed.select("place", "role", "text"), "place", "left")
             .select("conv_id", "number", F.coalesce("new_role", "role").alias("role"),
                     F.coalesce("text", F.lit("")).alias("text")))
    return report.select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"), turns


_REPORT = pa.schema([("conv_id", pa.int64()), *((c, pa.int64()) for c in ("blank", "duplicate", "truncated", "illegal", "cost")),
                     ("audit", pa.string()), ("turns", pa.list_(pa.struct([("row", pa.int64()), ("role", pa.string())])))])
