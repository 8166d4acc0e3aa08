"""Chat formatting with any template, and the place of every turn in its output.

A template is a function from a list of turns to one string; nothing else is
known about it.  To find the turns, the successive prefixes of a conversation
are rendered and consecutive outputs compared.  Rendering a prefix twice more
with two different one-character texts in its last turn shows exactly where
that turn's text begins and what follows it.  A template that changes earlier
turns when a later one arrives (say, one that drops old reasoning) is detected
and gets no spans, as training on them would use text the model never sees.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Turns = list[tuple[str, str]]
_PROBES = "\ue000", "\ue001"
_TURN = pa.struct([(name, pa.int64()) for name in ("start", "text_start", "text_end", "end")])
_OUTPUT = pa.schema([("conv_id", pa.int64()), ("formatted", pa.string()),
                     ("rewritten_at", pa.int32()), ("turns", pa.list_(_TURN))])


def _escape(text: str) -> str:
    return text.replace("\\", "\\\\").replace("#", "\\#").replace("</turn>", "<\\/turn>")


def marked_turns(turns: Turns) -> str:
    """The default template: ``### role: text</turn>`` per turn.

    A backslash breaks up every control string inside a role or text, so the
    markers are unambiguous and ``unescaped`` gives the exact text back.
    """
    return "".join(f"### {_escape(role).replace(':', '\\:')}: {_escape(text)}</turn>\n" for role, text in turns)


def unescaped(text: Column) -> Column:
    """The text as it was before ``marked_turns`` escaped it."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _common(a: str, b: str) -> int:
    """The length of the longest common beginning."""
    if b.startswith(a):
        return len(a)
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def locate_turns(turns: Turns, template: Callable[[Turns], str]) -> tuple[str, int | None, list[dict]]:
    """The formatted conversation, the turn that rewrites history (or None), and the spans of its turns."""
    spans: list[dict] = []
    previous = ""
    for k, (role, _) in enumerate(turns):
        output = template(turns[:k + 1])
        first, second = (template([*turns[:k], (role, probe)]) for probe in _PROBES)
        begin = _common(first, second)
        closing = first[begin + 1:]
        end = len(output) - len(closing)
        shared = _common(previous, output)
        kept = shared >= (spans[-1]["text_end"] if spans else 0)
        if not kept or output[:begin] != first[:begin] or end < begin or output[end:] != closing:
            return template(turns), k, []
        start = min(shared, begin)
        if spans:
            spans[-1]["end"] = start
        spans.append({"start": start, "text_start": begin, "text_end": end, "end": len(output)})
        previous = output
    return previous, None, spans


def format_conversations(rows: DataFrame, template: Callable[[Turns], str] = marked_turns) -> DataFrame:
    """One row per conversation: ``conv_id, formatted, rewritten_at, turns``.

    ``rows`` has ``conv_id, turn, role, text``; other columns are ignored.
    Turns go by number, unnumbered ones last, ties by role and text; repeated
    rows are turns of their own.  A null role or text is empty.  Positions
    count code points, ends exclusive.  ``rewritten_at`` is the first turn
    (from 0) that changed the output of earlier ones, with ``turns`` empty.
    """
    ordered = F.sort_array(F.collect_list(F.struct(
        F.col("turn").isNull().alias("late"), "turn",
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))))
    grouped = rows.groupBy(F.col("conv_id").cast("bigint").alias("conv_id")).agg(ordered.alias("rows"))

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [locate_turns([(t["role"], t["text"]) for t in turns], template)
                     for turns in batch.column("rows").to_pylist()]
            columns = list(zip(*found, strict=True)) or [[], [], []]
            yield pa.record_batch([batch.column("conv_id"), *columns], schema=_OUTPUT)

    return grouped.mapInArrow(render, "conv_id bigint, formatted string, rewritten_at int, "
                              "turns array<struct<start:bigint,text_start:bigint,text_end:bigint,end:bigint>>")


def read_turns(formatted: DataFrame) -> DataFrame:
    """Add ``read``: role and text of each turn, read back from output of ``marked_turns``."""
    def part(start: Column, end: Column) -> Column:
        return unescaped(F.substring("formatted", (start + 1).cast("int"), (end - start).cast("int")))

    return formatted.withColumn("read", F.transform("turns", lambda t: F.struct(
        part(t["start"] + len("### "), t["text_start"] - len(": ")).alias("role"),
        part(t["text_start"], t["text_end"]).alias("text"))))


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Format conversations and read them back: digests of all turns and of the assistant text.

    The loss mask covers each assistant text and nothing between.
    """
    read = read_turns(format_conversations(rows))
    turns = F.array_join(F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.array_join(F.transform(F.filter("read", lambda t: t["role"] == "assistant"), lambda t: t["text"]), "")
    return read.select(
        "conv_id", F.size("read").cast("bigint").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
        F.length(loss).cast("bigint").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"), "rewritten_at")
