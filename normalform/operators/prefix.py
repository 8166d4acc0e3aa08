"""Running totals within groups that stay parallel when one group is huge.

A window ``sum(...) OVER (PARTITION BY g ORDER BY o)`` puts each group in one
task.  Here the ordered rows of a group are cut into chunks of ``chunk``
consecutive order values: totals per chunk are summed in a window over
chunks (few rows per group), and rows are summed within their own chunk.
Both windows hold at most ``chunk`` rows or ``rows / chunk`` rows per
partition, so a group holding a third of the data is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK = 1 << 16


def running_sum(df: DataFrame, groups: list[str], order: str, value: Column | str,
                out: str, inclusive: bool = True, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Add ``out``: the sum of ``value`` over rows of the same group up to this one.

    ``order`` must be an integral column with distinct values per group (such
    as a line number).  ``inclusive=False`` excludes the current row.
    """
    v = F.col(value) if isinstance(value, str) else value
    tagged = df.withColumn("__v", v.cast("bigint")).withColumn(
        "__chunk", F.floor(F.col(order) / F.lit(chunk)))
    totals = tagged.groupBy(*groups, "__chunk").agg(F.sum("__v").alias("__t"))
    before = Window.partitionBy(*groups).orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*groups, "__chunk",
                            F.coalesce(F.sum("__t").over(before), F.lit(0)).alias("__off"))
    upto = Window.partitionBy(*groups, "__chunk").orderBy(order).rowsBetween(
        Window.unboundedPreceding, 0 if inclusive else -1)
    local = tagged.withColumn("__local", F.coalesce(F.sum("__v").over(upto), F.lit(0)))
    return (local.join(offsets, [*groups, "__chunk"])
            .withColumn(out, F.col("__off") + F.col("__local"))
            .drop("__v", "__chunk", "__off", "__local"))
