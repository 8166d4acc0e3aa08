"""Import one CSV file that is too large for a single worker.

Spark reads the file in byte ranges.  Whether a line break ends a record
depends on the number of quotes before it, back to the start of the file, so
the file is read twice.  First every range reports its lines, its quotes and
where records would start if it began inside or outside a quoted field.
Running sums over the ranges then tell each one how it begins and which
numbers its lines and records have.  Second, every range cuts its own records;
the few that cross a range are put together by their number.

The driver holds one small row for each range.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from normalform.sources.uploads import BOM, csv_fields


class RangeStart(NamedTuple):
    """How a byte range begins."""

    lines: int  # lines before it
    records: int  # records that start before it
    inside: bool  # a quoted field is open


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """``line, start``: physical lines in order within the byte range that begins at ``start``."""
    return spark.read.option("lineSep", "\n").text(path).select(
        F.col("value").alias("line"), F.col("_metadata.file_block_start").alias("start"))


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive lines of one byte range."""
    for batch in batches:
        starts = batch.column("start").to_numpy()
        cuts = np.flatnonzero(np.diff(starts, prepend=-1)).tolist()
        for low, high in zip(cuts, [*cuts[1:], len(starts)], strict=True):
            yield int(starts[low]), batch.column("line").slice(low, high - low)


def _quotes(lines: pa.Array) -> np.ndarray:
    return pc.count_substring(lines, '"').to_numpy(zero_copy_only=False).astype(np.int64)


def range_starts(lines: DataFrame) -> tuple[dict[int, RangeStart], str]:
    """How every byte range of the file begins, and the text of the first record."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, list] = {}
        for start, part in _runs(batches):
            row = found.setdefault(start, [0, 0, 0, [], start > 0])
            quotes = _quotes(part)
            odd = (row[2] + np.cumsum(quotes) - quotes) % 2
            if not row[4]:  # the first record is not complete
                ends = np.flatnonzero((odd + quotes) % 2 == 0)
                row[3] += part.slice(0, int(ends[0]) + 1 if len(ends) else len(part)).to_pylist()
                row[4] = len(ends) > 0
            row[0] += len(part)
            row[1] += int(odd.sum())
            row[2] += int(quotes.sum())
        yield pa.RecordBatch.from_pylist(
            [{"start": k, "lines": n, "odd": odd, "quotes": q, "head": "\n".join(head)}
             for k, (n, odd, q, head, _) in found.items()],
            schema=pa.schema([("start", pa.int64()), ("lines", pa.int64()), ("odd", pa.int64()),
                              ("quotes", pa.int64()), ("head", pa.string())]))

    rows = lines.mapInArrow(measure, "start bigint, lines bigint, odd bigint, quotes bigint, head string").collect()
    starts, before = {}, RangeStart(0, 0, False)
    for row in sorted(rows):
        starts[row["start"]] = before
        begun = row["odd"] if before.inside else row["lines"] - row["odd"]
        before = RangeStart(before.lines + row["lines"], before.records + begun, before.inside != (row["quotes"] % 2 == 1))
    if before.inside:
        raise ValueError("the file ends inside a quoted field")
    return starts, next((r["head"] for r in rows if r["start"] == 0), "")


def _cut(lines: pa.Array, inside: bool) -> tuple[np.ndarray, bool]:
    """Where records begin among ``lines`` (0 first, even if inside one), and whether the last is still open."""
    quotes = _quotes(lines)
    odd = (inside + np.cumsum(quotes) - quotes) % 2
    begins = np.flatnonzero(odd == 0)
    return (begins if not inside else np.append(0, begins)), bool((inside + quotes.sum()) % 2)


def split_records(lines: DataFrame, starts: dict[int, RangeStart]) -> DataFrame:
    """``record_no, first_line, text, whole``: the records of each range, 0 for the first of the file.

    A record that crosses ranges has a row for each of them, with ``whole`` false.
    """
    known = lines.sparkSession.sparkContext.broadcast(starts)

    def rows(text: pa.Array, record: int, line: np.ndarray, whole: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch({"record_no": pa.array(np.arange(record, record + len(text)), pa.int64()),
                                "first_line": pa.array(line, pa.int64()), "text": text, "whole": pa.array(whole)})

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held, line, record, inside = None, None, 0, 0, False

        def rest() -> Iterator[pa.RecordBatch]:
            if held is not None and len(held):
                text = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(held)], pa.int32()), held), "\n")
                yield rows(text, record, np.array([line]), np.array([False]))

        for start, part in _runs(batches):
            if start != current:
                yield from rest()
                current, held, begin = start, None, known.value[start]
                line, inside = begin.lines + 1, begin.inside
                record = begin.records - inside
            part = part if held is None else pa.concat_arrays([held, part])
            begins, still_open = _cut(part, inside)
            full = begins[:-1] if still_open else begins
            ends = np.append(begins[1:], len(part))[:len(full)]
            if len(full):
                offsets = pa.array(np.append(full, ends[-1]), pa.int32())
                whole = np.ones(len(full), bool)
                whole[0] = not inside
                yield rows(pc.binary_join(pa.ListArray.from_arrays(offsets, part), "\n"), record, line + full, whole)
                inside = False
            at = int(begins[-1]) if still_open else len(part)
            held = part.slice(at)
            line, record = line + at, record + len(full)
        yield from rest()

    return lines.mapInArrow(split, "record_no bigint, first_line bigint, text string, whole boolean")


def _fields(delimiter: str, width: int) -> Column:
    """The fields of a record in ``text``; another number of them fails the import."""
    fields = csv_fields(F.col("text"), F.lit(delimiter))
    return F.when(F.size(fields) == width, fields).otherwise(F.raise_error(F.concat(
        F.lit("line "), "first_line", F.lit(f" does not have {width} fields"))).cast("array<string>"))


def import_large_csv(spark: SparkSession, path: str, out: str, delimiter: str = ",") -> DataFrame:
    """Import the CSV file ``path`` as an all-text table in the new folder ``out`` and return it.

    The columns are ``record_no`` (1 for the first record after the header),
    ``first_line`` (where the record starts; the header is on line 1) and those
    of the header.  An empty field is NULL and ``""`` the empty text; only
    ``\\n`` ends a line, and a ``\\r`` before it is dropped at the end of a
    record.  The import fails as a whole if a record has more or fewer fields
    than the header, or a quoted field is open at the end.  An empty file gives
    a table with the two numbers only.
    """
    lines = _lines(spark, path)
    starts, head = range_starts(lines)
    names = spark.range(1 if starts else 0).select(
        F.explode(csv_fields(F.lit(head.removeprefix(BOM)), F.lit(delimiter))).alias("name"))
    header = [row["name"] or "" for row in names.collect()]
    fields = _fields(delimiter, len(header))
    columns = ["record_no", "first_line", *(F.col("fields")[k].alias(name) for k, name in enumerate(header))]
    # Whole records are cut into fields at once, parts of others when they are together.
    (split_records(lines, starts).where("record_no > 0")
     .select("record_no", "first_line", F.when(~F.col("whole"), F.col("text")).alias("part"),
             F.when(F.col("whole"), fields).alias("fields")).write.parquet(f"{out}/parts"))
    stored = spark.read.parquet(f"{out}/parts")
    parts = F.array_sort(F.collect_list(F.struct("first_line", "part")))
    crossing = (stored.where("part is not null").groupBy("record_no").agg(parts.alias("parts"))
                .select("record_no", F.col("parts")[0]["first_line"].alias("first_line"),
                        F.array_join(F.transform("parts", lambda p: p["part"]), "\n").alias("text"))
                .withColumn("fields", fields))
    whole = stored.where("part is null").select(*columns)
    whole.unionByName(crossing.select(*columns)).write.parquet(f"{out}/table")
    return spark.read.parquet(f"{out}/table")
