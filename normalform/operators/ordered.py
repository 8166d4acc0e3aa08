"""The previous and next row of the same key, without one task per key.

``lag``/``lead`` over ``PARTITION BY key`` put each key in one task, so a
key holding a large share of the rows becomes a straggler.  Here the rows
are range-partitioned on (key, order) and checkpointed, which cuts a hot key
into several contiguous pieces.  Neighbours are found within each piece by a
window over (partition, key); the first row of a piece takes its previous
row from the last row of the preceding non-empty partition (and the last
row its next row from the following one), read from a table with one row
per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from normalform.session import reliable_checkpoint


def neighbours(df: DataFrame, key: str, order: str, image: Column,
               prev_col: str | None = "prev", next_col: str | None = None,
               partitions: int | None = None) -> DataFrame:
    """Add the ``image`` of the previous and/or next row of the same ``key`` by ``order``.

    ``order`` must be unique within a key.  Rows whose key is NULL get no
    neighbours.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort = [F.col(key).asc_nulls_last(), F.col(order).asc_nulls_last()]
    fixed = reliable_checkpoint(df.withColumn("__img", image)
                                .repartitionByRange(n, *sort).sortWithinPartitions(*sort)) \
        .withColumn("__pid", F.spark_partition_id())
    w = Window.partitionBy("__pid", key).orderBy(order)
    local = (fixed.withColumn("__lprev", F.lag("__img").over(w))
             .withColumn("__lnext", F.lead("__img").over(w))
             .withColumn("__first", F.row_number().over(w) == 1)
             .withColumn("__last", F.lead(F.lit(1)).over(w).isNull()))
    ends = fixed.where(F.col(key).isNotNull()).groupBy("__pid").agg(
        F.min_by(F.struct(F.col(key).alias("k"), F.col("__img").alias("img")),
                 F.struct(F.col(key), F.col(order))).alias("head"),
        F.max_by(F.struct(F.col(key).alias("k"), F.col("__img").alias("img")),
                 F.struct(F.col(key), F.col(order))).alias("tail"))
    before = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.orderBy("__pid").rowsBetween(1, Window.unboundedFollowing)
    carry = ends.select("__pid", F.last("tail", ignorenulls=True).over(before).alias("__from_prev"),
                        F.first("head", ignorenulls=True).over(after).alias("__from_next"))
    joined = local.join(F.broadcast(carry), "__pid", "left")
    out = joined
    if prev_col:
        take = F.col("__first") & (F.col("__from_prev.k") == F.col(key))
        out = out.withColumn(prev_col, F.when(take, F.col("__from_prev.img")).otherwise(F.col("__lprev")))
    if next_col:
        take = F.col("__last") & (F.col("__from_next.k") == F.col(key))
        out = out.withColumn(next_col, F.when(take, F.col("__from_next.img")).otherwise(F.col("__lnext")))
    keyless = F.col(key).isNull()
    for c in [prev_col, next_col]:
        if c:
            out = out.withColumn(c, F.when(keyless, F.lit(None)).otherwise(F.col(c)))
    return out.drop("__img", "__pid", "__lprev", "__lnext", "__first", "__last", "__from_prev", "__from_next")
