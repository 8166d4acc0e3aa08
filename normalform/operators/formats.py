"""Values whose format is unusual for their column, found without declared rules.

A value's format replaces each run of letters by ``a`` and each digit by ``9``;
words with one space between them count as one run.  A coarse format also
replaces each run of digits by one ``9``.  The usual formats of a column are
the fewest that cover ``COVERED`` percent of its values.  Fine formats judge a
column unless coarse ones describe it with fewer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from normalform.operators.keys import dense_ids
from normalform.operators.prefix import running_sum
from normalform.session import reliable_checkpoint

COVERED = 95


def fine_format(value: Column) -> Column:
    letters = F.regexp_replace(F.regexp_replace(value, r"[\p{L}\p{M}]+", "a"), "[0-9]", "9")
    return F.regexp_replace(letters, "a(?: a)+", "a")


def coarse_format(fine: Column) -> Column:
    return F.regexp_replace(fine, "9+", "9")


def odd_formats(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, column_name, pattern, rows`` of the formats that are not usual; NULLs do not count.

    Formats are ordered by their number of values, ties by code point, across
    all columns at once, so a column with very many of them spreads over tasks.
    """
    values = None
    for name, table in tables.items():
        cells = table.select(F.explode(F.array(*(
            F.struct(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("value"))
            for c in table.columns))).alias("cell")).select("cell.*")
        values = cells if values is None else values.unionByName(cells)
    column = ["table_name", "column_name"]
    fine = (values.where("value is not null").groupBy(*column, fine_format(F.col("value")).alias("pattern"))
            .agg(F.count(F.lit(1)).alias("rows")).withColumn("coarse", F.lit(False)))
    fine = reliable_checkpoint(fine)
    coarse = (fine.groupBy(*column, coarse_format(F.col("pattern")).alias("pattern"))
              .agg(F.sum("rows").alias("rows")).withColumn("coarse", F.lit(True)))
    kind = [*column, "coarse"]
    ordered = dense_ids(fine.unionByName(coarse), "place", [*map(F.asc, kind), F.desc("rows"), F.asc("pattern")])
    summed = running_sum(ordered, kind, "place", "rows", "before", inclusive=False)
    totals = fine.groupBy(*column).agg(F.sum("rows").alias("total"))
    judged = reliable_checkpoint(summed.join(totals, column).withColumn(
        "usual", 100 * F.col("before") < COVERED * F.col("total")))
    of_kind = [F.count_if(F.col("usual") & (F.col("coarse") == c)) for c in (False, True)]
    choice = judged.groupBy(*column).agg((of_kind[0] > of_kind[1]).alias("coarse"))
    return judged.where(~F.col("usual")).join(choice, kind).select(*column, "pattern", "rows")
