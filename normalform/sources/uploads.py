"""Uploaded delimited files, received as a table of raw lines.

Each upload is a file: its lines in ``line_no`` order joined by ``\\n``.  The
files are parsed as CSV without leaving Spark:

1. A ``"`` toggles quoting, so a line break lies inside a quoted field
   exactly when the number of quotes before it in the file is odd.  A
   running count of quotes per upload (see :mod:`normalform.operators.prefix`)
   marks the lines that start a record, and a running count of those starts
   numbers the records.
2. Single-line records keep their line; the lines of a multi-line record are
   gathered and joined.  A record still open at the end of the file is only
   reported, never gathered.
3. Fields are cut with one regular expression per delimiter: a field is a
   run of quoted segments (``""`` inside quotes is one ``"``) and unquoted
   characters.  An unquoted empty field is NULL and ``""`` is the empty text.

The header is record 1; table names come from the path.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from normalform.functions.text import name_from_path
from normalform.operators.prefix import running_sum
from normalform.session import temporary_dir

BOM = "\ufeff"  # byte order mark at the start of a file
TABLE = "__table"  # the folder of each imported table is named __table=<name>


def _escaped_delimiter(d: Column) -> Column:
    return F.concat(F.lit("\\x{"), F.hex(F.ascii(d)), F.lit("}"))


def _field_pattern(d: Column) -> Column:
    e = _escaped_delimiter(d)
    return F.concat(e, F.lit('((?:"(?:[^"]++|"")*+"|[^'), e, F.lit('"]++)*+)'))


def _value(field: Column) -> Column:
    inner = F.regexp_replace(field, r'"((?:[^"]++|"")*+)"', "$1")
    return F.when(field == "", F.lit(None).cast("string")).otherwise(F.replace(inner, F.lit('""'), F.lit('"')))


def csv_fields(text: Column, delimiter: Column) -> Column:
    """The values of one CSV record: an unquoted empty field is NULL, ``""`` the empty text.

    With a delimiter in front, every field follows one, and no match is empty.
    """
    text = F.concat(delimiter, F.regexp_replace(text, r"\r\z", ""))
    return F.transform(F.regexp_extract_all(text, _field_pattern(delimiter), F.lit(1)), _value)


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Upload lines with copies of the same (upload_id, line_no) counted once."""
    return lines.dropDuplicates(["upload_id", "line_no"])


def records(lines: DataFrame) -> DataFrame:
    """Parsed records of every upload.

    Columns: upload_id, path, delimiter, record_no (1 is the header),
    line_no (where the record starts), fields (parsed values), n_fields and
    unterminated (the record is a quoted field still open at the end of the
    file; its fields are NULL).
    """
    ln = distinct_lines(lines).select("upload_id", "path", "delimiter", "line_no", "line")
    ln = ln.withColumn("line", F.when(F.col("line_no") == 1, F.regexp_replace("line", "^" + BOM, ""))
                       .otherwise(F.col("line")))
    ln = ln.withColumn("q", F.length("line") - F.length(F.replace("line", F.lit('"'), F.lit(""))))
    ln = running_sum(ln, ["upload_id"], "line_no", "q", "q_before", inclusive=False)
    ln = ln.withColumn("starts", ((F.col("q_before") % 2) == 0).cast("int"))
    ln = running_sum(ln, ["upload_id"], "line_no", "starts", "record_no").persist()

    per_upload = ln.groupBy("upload_id").agg(
        (F.sum("q") % 2 == 1).alias("open_at_end"), F.max("record_no").alias("last_record"))
    ln = ln.join(per_upload, "upload_id")
    in_tail = F.col("open_at_end") & (F.col("record_no") == F.col("last_record"))
    single = (F.col("starts") == 1) & (((F.col("q_before") + F.col("q")) % 2) == 0) & ~in_tail

    keys = ["upload_id", "path", "delimiter", "record_no"]
    one_line = ln.where(single).select(*keys, "line_no", F.col("line").alias("text"),
                                       F.lit(False).alias("unterminated"))
    multi = (ln.where(~single & ~in_tail)
             .groupBy(*keys)
             .agg(F.min("line_no").alias("line_no"),
                  F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("line_no", "line"))),
                                           lambda s: s["line"]), "\n").alias("text"))
             .withColumn("unterminated", F.lit(False)))
    tail = (ln.where(in_tail).groupBy(*keys).agg(F.min("line_no").alias("line_no"))
            .withColumn("text", F.lit(None).cast("string")).withColumn("unterminated", F.lit(True)))
    recs = one_line.unionByName(multi).unionByName(tail)

    fields = F.when(~F.col("unterminated"), csv_fields(F.col("text"), F.col("delimiter")))
    return recs.select(*keys, "line_no", fields.alias("fields"),
                       F.size(fields).alias("n_fields"), "unterminated") \
        .withColumn("n_fields", F.when(F.col("unterminated"), F.lit(None)).otherwise(F.col("n_fields")))


def table_names(lines: DataFrame) -> DataFrame:
    """(upload_id, path, table_name) for every upload."""
    return (lines.select("upload_id", "path").dropDuplicates(["upload_id"])
            .withColumn("table_name", name_from_path("path")))


def header_columns(recs: DataFrame) -> DataFrame:
    """(upload_id, position, column_name) of every header field; empty names are ''."""
    head = recs.where((F.col("record_no") == 1) & ~F.col("unterminated"))
    return head.select("upload_id", F.posexplode("fields").alias("pos", "name")).select(
        "upload_id", (F.col("pos") + 1).cast("int").alias("position"),
        F.coalesce(F.col("name"), F.lit("")).alias("column_name"))


def bad_records(recs: DataFrame) -> DataFrame:
    """Records whose field count differs from the header's, and open quotes at the end."""
    width = recs.where(F.col("record_no") == 1).select("upload_id", F.col("n_fields").alias("width"))
    body = recs.where(F.col("record_no") > 1).join(width, "upload_id", "left")
    wrong = body.where(~F.col("unterminated") & (F.col("n_fields") != F.col("width"))).select(
        "upload_id", "line_no", F.lit("field_count").alias("reason"), F.col("n_fields").cast("int").alias("fields"))
    opened = recs.where("unterminated").select(
        "upload_id", "line_no", F.lit("unterminated_quote").alias("reason"), F.lit(None).cast("int").alias("fields"))
    return wrong.unionByName(opened)


def upload_summary(recs: DataFrame) -> DataFrame:
    """One row per upload from a single aggregation over its records.

    Columns: upload_id, table_name, header (field names, '' for empty ones),
    columns, own_error (the first error of the upload itself, NULL if none)
    and rows (records after the header).
    """
    is_head = F.col("record_no") == 1
    body = (F.col("record_no") > 1) & ~F.col("unterminated")
    agg = recs.groupBy("upload_id").agg(
        F.first("path").alias("path"),
        F.first(F.when(is_head, F.col("fields")), ignorenulls=True).alias("fields"),
        F.max(F.when(is_head, F.col("n_fields"))).alias("columns"),
        F.max(F.when(is_head, F.col("unterminated").cast("int"))).alias("head_open"),
        F.min(F.when(body, F.col("n_fields"))).alias("lo"),
        F.max(F.when(body, F.col("n_fields"))).alias("hi"),
        F.max(F.col("unterminated").cast("int")).alias("open"),
        F.count(F.when(F.col("record_no") > 1, 1)).alias("rows"))
    header = F.transform(F.coalesce("fields", F.array().cast("array<string>")),
                         lambda x: F.coalesce(x, F.lit("")))
    lowered = F.transform(header, lambda x: F.lower(x))
    dup = F.size(F.array_distinct(lowered)) < F.size(lowered)
    empty = F.exists(header, lambda x: x == "")
    wrong = (F.col("lo") != F.col("columns")) | (F.col("hi") != F.col("columns"))
    own_error = (F.when(dup, "duplicate_column")
                 .when(empty, "empty_column")
                 .when(F.col("open") == 1, "unterminated_quote")
                 .when(F.coalesce(wrong, F.lit(False)), "field_count"))
    return agg.select("upload_id", name_from_path("path").alias("table_name"), header.alias("header"),
                      "columns", own_error.alias("own_error"), "rows")


def import_status(lines: DataFrame, recs: DataFrame) -> DataFrame:
    """The outcome of importing every upload in ``upload_id`` order, without replacing tables.

    The first applicable error wins: ``table_exists`` (an earlier upload with
    the same name imported ok), ``duplicate_column`` (names equal ignoring
    case), ``empty_column``, ``unterminated_quote``, ``field_count``.  Only the
    first valid upload of a name imports, so ``table_exists`` is the earliest
    valid upload id per name: a window over the uploads of one name.
    """
    s = upload_summary(recs)
    first_ok = F.min(F.when(F.col("own_error").isNull(), F.col("upload_id"))).over(
        Window.partitionBy("table_name"))
    error = F.when(F.col("upload_id") > first_ok, "table_exists").otherwise(F.col("own_error"))
    s = s.withColumn("error", error)
    ok = F.col("error").isNull()
    return s.select(
        "upload_id", "table_name",
        F.when(ok, "ok").otherwise("failed").alias("status"), "error",
        F.when(ok, F.col("columns")).cast("int").alias("columns"),
        F.when(ok, F.col("rows")).cast("bigint").alias("rows"))


def cells(recs: DataFrame, status: DataFrame) -> DataFrame:
    """Cells of successfully imported uploads in long form: (upload_id, row_no, position, value)."""
    ok = status.where(F.col("status") == "ok").select("upload_id")
    body = recs.where(F.col("record_no") > 1).join(ok, "upload_id", "left_semi")
    return body.select("upload_id", (F.col("record_no") - 1).cast("bigint").alias("row_no"),
                       F.posexplode("fields").alias("pos", "value")).select(
        "upload_id", "row_no", (F.col("pos") + 1).cast("int").alias("position"), "value")


def positional_rows(recs: DataFrame, columns: list[str]) -> DataFrame:
    """Records of uploads whose header has ``len(columns)`` fields, mapped by position.

    An upload with any record of another field count, or an open quote,
    loads nothing.
    """
    width = len(columns)
    head = recs.where((F.col("record_no") == 1) & (F.col("n_fields") == width)).select("upload_id")
    body = recs.where(F.col("record_no") > 1).join(head, "upload_id", "left_semi")
    bad = body.where(F.col("unterminated") | (F.col("n_fields") != width)).select("upload_id").distinct()
    good = body.join(bad, "upload_id", "left_anti")
    return good.select("upload_id", (F.col("record_no") - 1).cast("bigint").alias("row_no"),
                       *[F.col("fields")[i].alias(c) for i, c in enumerate(columns)])


def table_path(root: str, table_name: str) -> str:
    """The folder of an imported table.  The prefix keeps an empty name inside ``root``."""
    return f"{root}/{TABLE}={table_name or '__HIVE_DEFAULT_PARTITION__'}"


def write_tables(recs: DataFrame, imported: DataFrame, root: str) -> None:
    """Write the records of the uploads in ``imported`` as all-text tables under ``root``.

    ``imported`` has ``upload_id, table_name, header, rows``.  The records are
    first written to a folder for each header, so they are read once and not
    once for every header.  Then uploads with the same header are written by one
    job, each to its own table folder, which is replaced if it exists.  Only
    distinct headers, and the names of tables without rows, reach the driver.
    """
    spark = recs.sparkSession
    layout = F.sha2(F.to_json("header"), 256).alias("layout")
    known = imported.select("upload_id", F.col("table_name").alias(TABLE), layout)
    targets = imported.select("header", layout, F.when(F.col("rows") == 0, F.col("table_name")).alias("empty"))

    with temporary_dir(spark, "upload_records") as staged:
        def write(target: Row) -> None:
            if target["empty"] is not None:
                (spark.range(0).select(*(F.lit(None).cast("string").alias(n) for n in target["header"]))
                 .write.mode("overwrite").parquet(table_path(root, target["empty"])))
                return
            rows = spark.read.parquet(f"{staged}/layout={target['layout']}")
            (rows.select(*(F.col("fields")[i].alias(n) for i, n in enumerate(target["header"])), TABLE)
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(TABLE).parquet(root))

        (recs.where("record_no > 1").join(known, "upload_id").select("fields", TABLE, "layout")
         .write.partitionBy("layout").parquet(staged))
        with ThreadPoolExecutor(max_workers=8) as pool:
            list(pool.map(write, targets.distinct().collect()))


def write_text_files(lines: DataFrame, out: str) -> None:
    """Write one text file per upload (``out/upload_id=<id>``), lines in order.

    Files are gzip-compressed, so each is read back whole by one task in
    line order.  Every file starts with a byte order mark: the reader drops
    one there, so a mark that belongs to the text is kept.
    """
    first = F.when(F.col("line_no") == 1, F.concat(F.lit(BOM), "line")).otherwise(F.col("line"))
    ln = distinct_lines(lines).select("upload_id", "line_no", first.alias("line"))
    (ln.repartition("upload_id").sortWithinPartitions("upload_id", "line_no")
     .select("upload_id", F.col("line").alias("value"))
     .write.mode("errorifexists").partitionBy("upload_id").option("compression", "gzip").text(out))


def read_text_lines(spark, path: str) -> DataFrame:
    """Read text files as (file, line_no, line): physical lines split at ``\\n``.

    A ``\\r`` before the ``\\n`` belongs to the line ending and is removed,
    and Spark's line reader drops a byte order mark at the start of a file.
    Line numbers follow the read order within each (unsplittable) file.
    """
    raw = (spark.read.option("lineSep", "\n").text(path)
           .withColumn("__file", F.input_file_name())
           .withColumn("__order", F.monotonically_increasing_id()))
    w = Window.partitionBy("__file").orderBy("__order")
    return raw.select("*", F.row_number().over(w).cast("bigint").alias("line_no"),
                      F.regexp_replace("value", r"\r\z", "").alias("line")).drop("value", "__order")
