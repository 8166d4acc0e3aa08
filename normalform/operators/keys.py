"""Surrogate keys: dense ids 1, 2, 3, ... in a given order, at any scale.

A global ``row_number()`` runs in one task.  Instead the rows are
range-partitioned on the order, sorted within each partition and
checkpointed, so partition boundaries and row order are fixed even if
executors are lost.  Each row then gets its position within its partition,
and a per-partition offset (one small row per partition) turns that into a
global position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from normalform.session import reliable_checkpoint, scratch_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in 33 bits


def numbered_rows(df: DataFrame, column: str) -> DataFrame:
    """``df`` with a number of its own for every row in ``column``.

    The rows are written to the shared folder, so all later readers see the same
    numbers, and each reads only the columns that it needs.
    """
    out = scratch_dir(df.sparkSession, "numbered")
    df.withColumn(column, F.monotonically_increasing_id()).write.parquet(out)
    return df.sparkSession.read.parquet(out)


def order_columns(df: DataFrame, cols, nulls_last: bool = True) -> list[Column]:
    """Ascending sort expressions over ``cols``, NULLs last by default."""
    out = []
    for c in cols:
        c = df[c] if isinstance(c, str) else c
        out.append(c.asc_nulls_last() if nulls_last else c.asc_nulls_first())
    return out


def dense_ids(df: DataFrame, id_col: str, order_by, start: int = 1,
              partitions: int | None = None) -> DataFrame:
    """Add ``id_col`` numbering the rows ``start, start+1, ...`` in ``order_by``.

    ``order_by`` is a list of column names or sort expressions and should be a
    total order (include enough columns to break ties) for the ids to be
    reproducible.  ``start`` may be a Python int or a one-row DataFrame-free
    column expression over literals.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort = [df[c].asc_nulls_last() if isinstance(c, str) else c for c in order_by]
    ranged = df.repartitionByRange(n, *sort).sortWithinPartitions(*sort)
    fixed = reliable_checkpoint(ranged)
    mid = F.monotonically_increasing_id()
    pid = F.shiftrightunsigned(mid, _LOCAL_BITS)
    tagged = (fixed
              .withColumn("__mid", mid)
              .withColumn("__pid", pid)
              .withColumn("__pos", F.col("__mid") - F.shiftleft(F.col("__pid"), _LOCAL_BITS)))
    counts = tagged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "__pid", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off"))
    numbered = tagged.join(F.broadcast(offsets), "__pid")
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (numbered
            .withColumn(id_col, (start_col + F.col("__off") + F.col("__pos")).cast("bigint"))
            .drop("__mid", "__pid", "__pos", "__off"))


def append_ids(existing: DataFrame, new_rows: DataFrame, id_col: str,
               order_by) -> DataFrame:
    """Number ``new_rows`` after the largest id of ``existing`` (1 if empty).

    Existing ids never change, so loading the same names again is a no-op
    when the caller first removes names that are already present.
    """
    top = existing.agg(F.coalesce(F.max(id_col), F.lit(0)).alias("__top"))
    start = top.first()["__top"] + 1
    return dense_ids(new_rows, id_col, order_by, start=start)
