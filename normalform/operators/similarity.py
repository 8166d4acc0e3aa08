"""Near-duplicate texts by MinHash with banding, verified exactly.

Each text becomes the set of its lower-cased words.  Identical sets are
grouped first, so repeated texts cost one signature.  A signature is
``bands * rows`` minimum hashes of the set's words, computed per row with
built-in array functions (no explode, no shuffle).  Sets sharing all hashes
of some band are candidates; candidates are verified with the exact
Jaccard similarity, so the result holds no false pairs.  A pair with
similarity ``s`` is missed only with probability ``(1 - s**rows)**bands``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BANDS = 10
ROWS = 5


def word_set(text: Column) -> Column:
    """Distinct lower-cased words of a text split at white space."""
    words = F.split(F.lower(text), r"\s+")
    return F.array_distinct(F.filter(words, lambda w: w != ""))


def _min_hash(words: Column, seed: int) -> Column:
    def h(w):
        return F.xxhash64(F.lit(seed), w)
    return F.array_min(F.transform(words, h))


def _signature(words: Column, n: int) -> Column:
    return F.array(*[_min_hash(words, i) for i in range(n)])


def jaccard(a: Column, b: Column) -> Column:
    """Exact Jaccard similarity of two distinct-word arrays (1.0 for two empty sets)."""
    union = F.size(F.array_union(a, b))
    return F.when(union == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(a, b)) / union)


def similar_pairs(docs: DataFrame, id_col: str, text_col: str, threshold: float,
                  bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """Pairs of different ids (a < b) whose texts have Jaccard similarity >= ``threshold``.

    An id with several texts takes the highest similarity over its texts.
    Returns (a, b, similarity).
    """
    sets = docs.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("id"), word_set(F.col(text_col)).alias("words"))
    sets = sets.withColumn("set_id", F.xxhash64(F.array_join(F.array_sort("words"), " ")))
    members = sets.select("set_id", "id").distinct()
    uniq = sets.groupBy("set_id").agg(F.first("words").alias("words"))
    signed = uniq.withColumn("sig", _signature(F.col("words"), bands * rows))
    banded = signed.select("set_id", F.posexplode(F.array(*[
        F.xxhash64(*[F.col("sig")[b * rows + r] for r in range(rows)]) for b in range(bands)
    ])).alias("band", "bucket"))
    left = banded.select(F.col("set_id").alias("s1"), "band", "bucket")
    right = banded.select(F.col("set_id").alias("s2"), "band", "bucket")
    cand = left.join(right, ["band", "bucket"]).where(F.col("s1") < F.col("s2")).select("s1", "s2").distinct()
    w1 = uniq.select(F.col("set_id").alias("s1"), F.col("words").alias("w1"))
    w2 = uniq.select(F.col("set_id").alias("s2"), F.col("words").alias("w2"))
    close = (cand.join(w1, "s1").join(w2, "s2")
             .select("s1", "s2", jaccard(F.col("w1"), F.col("w2")).alias("similarity"))
             .where(F.col("similarity") >= threshold))
    m1 = members.select(F.col("set_id").alias("s1"), F.col("id").alias("i1"))
    m2 = members.select(F.col("set_id").alias("s2"), F.col("id").alias("i2"))
    across = close.join(m1, "s1").join(m2, "s2").select("i1", "i2", "similarity")
    same = (members.select(F.col("set_id").alias("s"), F.col("id").alias("i1"))
            .join(members.select(F.col("set_id").alias("s"), F.col("id").alias("i2")), "s")
            .select("i1", "i2", F.lit(1.0).alias("similarity")))
    both = across.unionByName(same).where(F.col("i1") != F.col("i2"))
    ordered = both.select(F.least("i1", "i2").alias("a"), F.greatest("i1", "i2").alias("b"), "similarity")
    return ordered.groupBy("a", "b").agg(F.max("similarity").alias("similarity"))
