"""Which column of a known table stands at each position of a file, judged by its values.

The profile of a column holds the share of each frequent value and of each
frequent shape (``Aa 99`` for ``Main 12``).  A file's position is compared with
every column by the likelihood of its values, and each position is assigned to
a different column so that the whole is likeliest.  Header names play no part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_SHARE = 1 / 2000  # so a column's profile has at most 2000 values and as many shapes
_SHAPE_WEIGHT, _UNKNOWN = 1e-3, 1e-6


def shape(value: Column) -> Column:
    """Runs of capitals, other letters and single digits as ``A``, ``a`` and ``9``."""
    capitals = F.regexp_replace(value, r"\p{Lu}", "A")
    return F.regexp_replace(F.regexp_replace(capitals, r"[\p{L}\p{M}&&[^A]]+", "a"), "[0-9]", "9")


def _cells(rows: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """The keys with ``position, value, n`` of all values but NULL."""
    cells = F.posexplode(F.array(*(F.col(f"`{c}`").cast("string") for c in columns))).alias("position", "value")
    return (rows.select(*keys, cells).where("value is not null").groupBy(*keys, "position", "value")
            .agg(F.count(F.lit(1)).alias("n")))


def column_profile(table: DataFrame) -> DataFrame:
    """``value, shares``: per frequent value or shape (``shape: ...``) its share in every column."""
    cells = _cells(table, [], table.columns)
    shapes = cells.select("position", F.concat(F.lit("shape: "), shape(F.col("value"))).alias("value"), "n")
    counts = (cells.select("position", F.concat(F.lit("value: "), "value").alias("value"), "n").unionByName(shapes)
              .groupBy("position", "value").agg(F.sum("n").alias("n")))
    totals = cells.groupBy("position").agg(F.sum("n").alias("total"))
    often = counts.join(F.broadcast(totals), "position").where(F.col("n") >= LEAST_SHARE * F.col("total"))
    share = F.sum(F.when(F.col("position") == F.col("at"), F.col("n") / F.col("total")).otherwise(0.0))
    spread = often.withColumn("at", F.explode(F.sequence(F.lit(0), F.lit(len(table.columns) - 1))))
    each = spread.groupBy("value", "at").agg(share.alias("share"))
    return each.groupBy("value").agg(F.transform(F.array_sort(F.collect_list(F.struct("at", "share"))),
                                                 lambda s: s["share"]).alias("shares"))


def likeliest_columns(scores: np.ndarray) -> list[int]:
    """The column of each position with the greatest sum of scores, each column used once.

    Positions are placed one after another; each pushes earlier ones to other
    columns where that costs least.
    """
    costs = scores.max() - scores
    size = len(costs)
    owner, column_of = np.full(size, -1), np.full(size, -1)
    of_position, of_column = np.zeros(size), np.zeros(size)  # what a place costs beyond the cheapest way
    for position in range(size):
        least, came, done = np.full(size, np.inf), np.full(size, -1), np.zeros(size, bool)
        at, spent = position, 0.0
        while True:
            through = spent + costs[at] - of_position[at] - of_column
            better = ~done & (through < least)
            least[better], came[better] = through[better], at
            column = int(np.argmin(np.where(done, np.inf, least)))
            spent = least[column]
            if owner[column] < 0:
                break
            done[column], at = True, owner[column]
        of_position[position] += spent
        of_position[owner[done]] += spent - least[done]
        of_column[done] -= spent - least[done]
        while column >= 0:  # every position on the way moves on by one
            at = came[column]
            owner[column], column_of[at], column = at, column, column_of[at]
    return column_of.tolist()


def column_order(rows: DataFrame, key: str, known: DataFrame) -> DataFrame:
    """``key, position, column_name, swapped`` for each position of each file.

    ``rows`` has a file's values by position in the columns of ``known``, and
    ``key`` names the file.  Where nothing speaks for another order, columns
    stay in their places.
    """
    columns = known.columns
    profile = F.broadcast(column_profile(known))  # bounded by LEAST_SHARE
    cells = _cells(rows, [key], columns)
    for kind, text in (("value", F.col("value")), ("shape", shape(F.col("value")))):
        part = profile.select(F.col("value").alias("__v"), F.col("shares").alias(kind + "_shares"))
        cells = cells.join(part, F.concat(F.lit(kind + ": "), text) == F.col("__v"), "left").drop("__v")
    none = F.array(*[F.lit(0.0)] * len(columns))
    likely = F.zip_with(F.coalesce("value_shares", none), F.coalesce("shape_shares", none),
                        lambda v, s: F.log(v + s * _SHAPE_WEIGHT + _UNKNOWN))
    scores = cells.withColumn("likely", likely).groupBy(key, "position").agg(
        F.array(*(F.sum(F.col("n") * F.col("likely")[k]) for k in range(len(columns)))).alias("scores"))
    files = scores.groupBy(key).agg(F.collect_list(F.struct("position", "scores")).alias("positions"))
    files = rows.select(key).distinct().join(files, key, "left")

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for positions in batch.column("positions").to_pylist():
                table = np.eye(len(columns)) * 1e-6
                for row in positions or []:
                    table[row["position"]] += row["scores"]
                found.append(likeliest_columns(table))
            yield pa.record_batch([batch.column(key), pa.array(found, pa.list_(pa.int32()))], names=[key, "found"])

    names = F.array(*map(F.lit, columns))
    assigned = files.mapInArrow(assign, f"{key} {files.schema[key].dataType.simpleString()}, found array<int>")
    return assigned.select(key, F.posexplode("found").alias("at", "column")).select(
        key, (F.col("at") + 1).cast("int").alias("position"), F.get(names, F.col("column")).alias("column_name"),
        (F.col("at") != F.col("column")).alias("swapped"))
