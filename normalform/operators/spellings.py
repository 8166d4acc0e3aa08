"""Names that are spelt nearly alike: all pairs within two edits.

Two names within two edits become equal after at most two letters are deleted
from each, so names are joined on what is left after such deletions.  For long
names those are too many.  There, of three parts of the shorter name at least
one is found unchanged in the longer, at most two letters from its place.
Candidates are confirmed by their edit distance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST = 2
LONG = 40  # code points


def _without_one(texts: Column) -> Column:
    """Every text with each of its letters deleted in turn."""
    return F.flatten(F.transform(texts, lambda t: F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(t), F.lit(1))),
        lambda k: F.concat(F.substring(t, F.lit(1), k - 1), F.substring(t, k + 1, F.length(t))))))


def _pairs(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
    both = left.join(right, on).where(F.col("a") != F.col("b"))
    return both.select(F.least("a", "b").alias("name_a"), F.greatest("a", "b").alias("name_b")).distinct()


def similar_names(names: DataFrame, column: str = "name") -> DataFrame:
    """``name_a, name_b, distance`` of all pairs of different names within ``MOST`` edits.

    An edit inserts, deletes or replaces one code point.  ``name_a`` comes first
    in code-point order.  NULL has no partner; repeated names count once.
    """
    names = names.select(F.col(column).alias("a")).where("a is not null").distinct()
    size = F.length("a")
    once = _without_one(F.array("a"))
    left = F.array_distinct(F.concat(F.array("a"), once, _without_one(F.array_distinct(once))))
    keys = names.where(size <= LONG + MOST).select("a", F.explode(F.transform(left, lambda t: F.xxhash64(t))).alias("key"))
    short = _pairs(keys, keys.withColumnRenamed("a", "b"), ["key"])

    # The parts of a name of n letters start at 0, n / 3 and 2 n / 3, rounded down.
    long = names.where(size > LONG)
    part = F.explode(F.array(*map(F.lit, range(MOST + 1)))).alias("part")

    def cut(text: Column, n: Column, shift: Column | int) -> Column:
        begin, end = (F.floor(n * (F.col("part") + k) / (MOST + 1)).cast("int") for k in (0, 1))
        return F.substring(text, begin + 1 + shift, end - begin)

    shorter = long.select("a", size.alias("n"), part).select("a", "n", "part", cut(F.col("a"), F.col("n"), F.lit(0)).alias("text"))
    longer = (long.select(F.col("a").alias("b"), F.explode(F.sequence(size - MOST, size)).alias("n"), part)
              .select("b", "n", "part", F.explode(F.sequence(F.lit(-MOST), F.lit(MOST))).alias("shift"))
              .select("b", "n", "part", cut(F.col("b"), F.col("n"), F.col("shift")).alias("text")))
    candidates = short.unionByName(_pairs(shorter, longer, ["n", "part", "text"])).distinct()
    return candidates.withColumn("distance", F.levenshtein("name_a", "name_b")).where(F.col("distance") <= MOST)
