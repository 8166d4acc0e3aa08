"""Ranking without a single-partition window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def competition_rank(df: DataFrame, value_col: str, rank_col: str = "rank") -> DataFrame:
    """Add ``rank_col`` = 1 + the number of rows with a larger ``value_col``.

    Ties share a rank.  Instead of a global ordered window (one task), rows
    are counted per distinct value; only that histogram is ordered, and it
    is joined back on the value.
    """
    hist = df.groupBy(value_col).agg(F.count(F.lit(1)).alias("__c"))
    above = Window.orderBy(F.desc(value_col)).rowsBetween(Window.unboundedPreceding, -1)
    ranks = hist.select(value_col, (F.coalesce(F.sum("__c").over(above), F.lit(0)) + 1)
                        .cast("int").alias(rank_col))
    return df.join(ranks, value_col)
