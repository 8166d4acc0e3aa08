"""Regular-expression matches with their positions, from built-in functions only.

``regexp_extract_all`` gives the matches and ``split`` the text between them;
running sums of their lengths are the positions.  Both visit a text once, so a
text's cost grows with its length.  Positions count code points, from 0.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK = 64


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value``, which is computed once however often it is used."""
    return F.transform(F.array(value), body)[0]


def _running(values: Column) -> Column:
    """The sum of each element and those before it."""
    return F.aggregate(
        values, F.array().cast("array<bigint>"),
        lambda sums, v: F.concat(sums, F.array(F.coalesce(F.try_element_at(sums, F.lit(-1)), F.lit(0)) + v)))


def running_sums(values: Column) -> Column:
    """The running sums of an array of numbers, block by block so that long arrays stay fast."""
    def by_block(all_values: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(all_values), F.lit(1)), F.lit(_BLOCK))
        blocks = F.transform(starts, lambda s: _running(F.slice(all_values, s, F.lit(_BLOCK))))
        return let(blocks, lambda sums: F.flatten(F.zip_with(
            sums, _running(F.transform(sums, lambda b: F.coalesce(F.try_element_at(b, F.lit(-1)), F.lit(0)))),
            lambda block, upto: F.transform(
                block, lambda s: s + upto - F.element_at(block, F.lit(-1))))))

    return let(values, by_block)


def matches(text: Column, pattern: str, context: int = 0) -> Column:
    """All matches, leftmost first and not overlapping: an array of
    ``start, end, match, before, after`` (``context`` characters on either side)."""
    def placed(found: Column) -> Column:
        def spans(between: Column) -> Column:
            lengths = F.zip_with(F.slice(between, F.lit(1), F.size(found)), found,
                                 lambda gap, m: (F.length(gap) + F.length(m)).cast("bigint"))
            return F.transform(
                F.arrays_zip(running_sums(lengths).alias("end"), found.alias("match"),
                             F.slice(between, F.lit(1), F.size(found)).alias("gap"),
                             F.slice(between, F.lit(2), F.size(found)).alias("next")),
                lambda m: F.struct(
                    (m["end"] - F.length(m["match"])).alias("start"), m["end"].alias("end"),
                    m["match"].alias("match"), F.right(m["gap"], F.lit(context)).alias("before"),
                    F.left(m["next"], F.lit(context)).alias("after")))

        return F.when(F.size(found) > 0, let(F.split(text, pattern, -1), spans)).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), placed)


def written(spans: Column, kinds: list[str]) -> Column:
    """``kind:start:end`` of spans, by start, then as ``kinds`` lists them, joined by commas."""
    listed = F.array(*map(F.lit, kinds))
    keyed = F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.array_position(listed, s["kind"]).alias("rank"), s["end"].alias("end"),
        s["kind"].alias("kind")))
    return F.array_join(F.transform(F.array_sort(keyed), lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
