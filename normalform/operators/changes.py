"""Change feeds: ordered INSERT/UPDATE/DELETE rows applied to a keyed table.

A change sets or removes the row of its key.  Applying a feed in sequence
order is resolved set-wise: the image before each change is the image after
the previous change of the same key (a ``lag`` over the key's changes), or
the base table's row for the key's first change.  The previous image is
found with :func:`normalform.operators.ordered.neighbours`, so a key that
changes very often is still spread over many tasks.  The table afterwards is
the base table with each changed key replaced by its last change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from normalform.functions.text import int32_or_null, strip_spaces
from normalform.operators.ordered import neighbours

OPERATIONS = ("INSERT", "UPDATE", "DELETE")

# Sort position of the base table's row, before every change.
FIRST = -(1 << 63)


def normalized_op(op_col: str = "op"):
    """The operation with surrounding spaces removed, upper-cased."""
    return F.upper(strip_spaces(op_col))


def split_feed(feed: DataFrame, key: str, op_col: str = "op", seq: str = "seq"
               ) -> tuple[DataFrame, DataFrame]:
    """(valid changes, quarantined changes), redeliveries (equal ``seq``) counted once.

    A change is quarantined when its operation is unknown or NULL, or its key
    is NULL or not a 32-bit integer.
    """
    once = feed.dropDuplicates([seq])
    op = normalized_op(op_col)
    ok = op.isin(*OPERATIONS) & int32_or_null(key).isNotNull()
    valid = once.where(ok).withColumn("__op", op)
    return valid, once.where(~F.coalesce(ok, F.lit(False)))


def resolve(base: DataFrame, changes: DataFrame, key: str, cols: list[str],
            seq: str = "seq", extra: list[str] | None = None) -> DataFrame:
    """Every valid change with the row image before (``old``) and after (``new``).

    ``changes`` must carry the normalized operation in ``__op``.  Returns
    ``seq``, ``__op``, ``old`` and ``new`` (structs over ``cols``, NULL when
    the key is absent) and the ``extra`` columns.  ``logged`` tells whether
    the change took effect (a DELETE of an absent key does not).
    """
    extra = extra or []
    row = F.struct(*[F.col(c) for c in cols])
    after = F.when(F.col("__op") == "DELETE", F.lit(None)).otherwise(row)
    steps = changes.select(F.col(seq).alias("__seq"), "__op", *cols, *extra,
                           F.lit(False).alias("__seed"))
    seeds = (base.join(changes.select(key).distinct(), key, "left_semi")
             .select(F.lit(None).cast("bigint").alias("__seq"), F.lit("INSERT").alias("__op"),
                     *cols, *[F.lit(None).alias(e) for e in extra], F.lit(True).alias("__seed")))
    history = steps.unionByName(seeds, allowMissingColumns=False)
    history = history.withColumn("new", after).withColumn(
        "__ord", F.when(F.col("__seed"), F.lit(FIRST)).otherwise(F.col("__seq")))
    with_prev = neighbours(history, key, "__ord", F.col("new"), prev_col="old")
    out = with_prev.where(~F.col("__seed")).select(
        F.col("__seq").alias(seq), "__op", F.col(key).alias("__key"), "old", "new", *extra)
    return out.withColumn(
        "logged", (F.col("__op") != "DELETE") | F.col("old").isNotNull())


def final_table(base: DataFrame, changes: DataFrame, key: str, cols: list[str],
                seq: str = "seq") -> DataFrame:
    """The base table after every valid change, applied in ``seq`` order."""
    last = changes.groupBy(key).agg(
        F.max_by(F.struct("__op", *[F.col(c) for c in cols if c != key]), F.col(seq)).alias("__l"))
    kept = last.where(F.col("__l.__op") != "DELETE").select(
        *[F.col(key) if c == key else F.col(f"__l.{c}").alias(c) for c in cols])
    untouched = base.select(*cols).join(changes.select(key).distinct(), key, "left_anti")
    return untouched.unionByName(kept)
