"""CSV import and export with one shared, lossless set of options.

Spark's defaults trim values, escape quotes with a backslash and read both
an unquoted empty field and ``""`` as NULL.  Export formats each line with
built-in expressions instead: NULL is an empty unquoted field, ``''`` is
``""``, quotes are doubled, values with the delimiter, a quote, a line break
or surrounding spaces are quoted, and nothing is trimmed.  The read options
keep values as they are; a field equal to the NULL sentinel (U+0001) reads
back as NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

NULL_SENTINEL = "\u0001"

READ_OPTIONS = {
    "header": "true",
    "inferSchema": "false",
    "escape": '"',
    "quote": '"',
    "multiLine": "true",
    "mode": "FAILFAST",
    "nullValue": NULL_SENTINEL,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

def csv_field(c) -> "F.Column":
    """One CSV field: empty for NULL, quoted (inner quotes doubled) for '' and for text
    holding the delimiter, a quote, a line break, or a leading or trailing space."""
    v = F.col(c).cast("string") if isinstance(c, str) else c.cast("string")
    needs = (v == "") | v.rlike('[,"\r\n]') | v.startswith(" ") | v.endswith(" ")
    quoted = F.concat(F.lit('"'), F.replace(v, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(v.isNull(), F.lit("")).when(needs, quoted).otherwise(v)


def export_csv(df: DataFrame, path: str, single_file: bool = False, files: int | None = None) -> None:
    """Write ``df`` as CSV files, each starting with the header line.

    Lines are formatted with built-in expressions (see :func:`csv_field`;
    dates as ``yyyy-mm-dd``).  Every partition is written where it lies, as one
    file, so the lines are not shuffled; one more file holds the header alone,
    for a table without rows.  ``files`` deals the rows to that many partitions
    first, and ``single_file=True`` writes just one file.
    """
    spark = df.sparkSession
    header = ",".join(
        c if not any(ch in c for ch in ',"\r\n') and c.strip(" ") == c and c
        else '"' + c.replace('"', '""') + '"' for c in df.columns)
    line = F.concat_ws(",", *[csv_field(F.col(f"`{c}`")) for c in df.columns])
    head = spark.range(0, 1, 1, 1).select(F.lit(header).alias("value"))
    if single_file:
        order = F.lit(0).alias("__order")
        lines = head.select(order, "value").unionByName(df.select(F.lit(1).alias("__order"), line.alias("value")))
        lines.repartition(1).sortWithinPartitions("__order").select("value").write.mode("errorifexists").text(path)
        return
    # The lower 33 bits of this id number the rows of a partition.
    first = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1) == 0
    rows = df.repartition(files) if files else df
    lines = rows.select(F.when(first, F.concat(F.lit(header + "\n"), line)).otherwise(line).alias("value"))
    # Spark writes a file for the first partition even if it is empty, so that one is the header.
    head.unionByName(lines).write.mode("errorifexists").text(path)


def read_csv_text(spark: SparkSession, path: str, delimiter: str = ",") -> DataFrame:
    """Read CSV files with a header as all-text columns, values exactly as written."""
    return spark.read.options(**READ_OPTIONS).option("sep", delimiter).csv(path)


def read_csv_declared(spark: SparkSession, path: str, columns: list[str],
                      delimiter: str = ",") -> DataFrame:
    """Read CSV files by position into declared all-text columns, skipping the header.

    Header names are ignored; a record with the wrong field count fails the
    read.
    """
    schema = ", ".join(f"`{c}` string" for c in columns)
    return (spark.read.options(**READ_OPTIONS).option("sep", delimiter)
            .option("enforceSchema", "true").schema(schema).csv(path)
            .select(*[F.col(f"`{c}`") for c in columns]))


def as_text(df: DataFrame) -> DataFrame:
    """Every column cast to text, dates as ``yyyy-mm-dd``."""
    return df.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in df.columns])
