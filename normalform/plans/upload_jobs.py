"""Upload jobs: import every uploaded file as an all-text table named after its path.

The uploads arrive as a table of raw lines (see :mod:`normalform.sources.uploads`).
Importing validates each file before anything is written, writes each
successful upload as a Parquet table under ``<out>/tables`` and
returns one status line per upload.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from normalform.operators.column_order import column_order
from normalform.plans.customers import CUSTOMER_COLUMNS
from normalform.session import reliable_checkpoint, scratch_dir
from normalform.sources import uploads as up
from normalform.sources.tables import committed_versions, read_committed, read_table, read_versions, write_together


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "upload_lines")


def import_uploads(spark: SparkSession, lines: DataFrame, out: str,
                   existing: DataFrame | None = None, table_root: str | None = None) -> DataFrame:
    """Import uploads under ``out/tables`` (or ``table_root``); returns the status per upload.

    ``existing`` (table_name) lists tables imported before; an upload whose
    name is among them fails with ``table_exists``.  Headers are validated
    before anything is written, and a failed upload writes nothing.  A
    repeated import replaces its own tables.
    """
    table_root = table_root or f"{out}/tables"
    recs = up.records(lines).persist()
    status = up.import_status(lines, recs)
    if existing is not None:
        taken = existing.select("table_name").distinct().withColumn("__taken", F.lit(True))
        status = (status.join(taken, "table_name", "left")
                  .withColumn("error", F.when(F.col("__taken"), "table_exists").otherwise(F.col("error")))
                  .withColumn("status", F.when(F.col("__taken"), "failed").otherwise(F.col("status")))
                  .withColumn("columns", F.when(F.col("__taken"), None).otherwise(F.col("columns")))
                  .withColumn("rows", F.when(F.col("__taken"), None).otherwise(F.col("rows")))
                  .drop("__taken"))
    status = status.select("upload_id", "table_name", "status", "error", "columns", "rows").persist()
    headers = up.upload_summary(recs).select("upload_id", "header")
    up.write_tables(recs, status.where(F.col("status") == "ok").join(headers, "upload_id"), table_root)
    status.write.mode("errorifexists").parquet(f"{out}/status")
    status.unpersist()
    recs.unpersist()
    return spark.read.parquet(f"{out}/status")


def import_named(spark: SparkSession, lines: DataFrame, out: str) -> DataFrame:
    """Import uploads under their file names, a newer file replacing the table of its name.

    The name is the last part of the path, unchanged.  The latest valid upload
    of a name counts; a failed one leaves the table as it was.  Table folders
    are named by a digest, so names may hold any character and differ in case
    only.  Returns one row per table under ``out``, those of earlier imports
    included: (table_name, upload_id, columns, rows).
    """
    recs = up.records(lines).persist()
    names = lines.select("upload_id", F.regexp_extract("path", r"[^/\\]*\z", 0).alias("table_name")).distinct()
    valid = (up.upload_summary(recs).where("own_error IS NULL").drop("table_name")
             .join(names.where("table_name <> ''"), "upload_id"))
    kept = ["upload_id", "header", "columns", "rows"]
    latest = (valid.groupBy("table_name").agg(F.max_by(F.struct(*kept), "upload_id").alias("u"))
              .select("table_name", *[f"u.{c}" for c in kept]).persist())
    up.write_tables(recs, latest.withColumn("table_name", F.sha2("table_name", 256)), f"{out}/tables")
    tables = latest.select("table_name", "upload_id", F.col("columns").cast("int"), "rows")
    runs = committed_versions(spark, f"{out}/imports")
    if runs:
        before = read_committed(spark, f"{out}/imports/{runs[-1]}", ["tables"])["tables"]
        tables = before.join(tables.select("table_name"), "table_name", "left_anti").unionByName(tables)
    run = runs[-1] + 1 if runs else 1
    written = write_together(spark, {"tables": tables}, f"{out}/imports/{run}")["tables"]
    latest.unpersist()
    recs.unpersist()
    return written


def upload_import_replace(spark: SparkSession, folder: str) -> DataFrame:
    """Import every upload under its file name, newer files replacing older ones."""
    return import_named(spark, _lines(spark, folder), scratch_dir(spark, "upload_import_replace"))


def upload_table_names(spark: SparkSession, folder: str) -> DataFrame:
    """The table name each upload is imported under."""
    return up.table_names(_lines(spark, folder))


def upload_header_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Column names in the header of every upload."""
    return up.header_columns(up.records(_lines(spark, folder)))


def upload_import_status(spark: SparkSession, folder: str) -> DataFrame:
    """Import every upload and report the outcome per file."""
    out = scratch_dir(spark, "upload_import")
    import_uploads(spark, _lines(spark, folder), out)
    return spark.read.parquet(f"{out}/status")


def upload_import_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Cells of the successfully imported uploads in long form."""
    lines = _lines(spark, folder)
    recs = up.records(lines)
    return up.cells(recs, up.import_status(lines, recs))


def upload_positional_load(spark: SparkSession, folder: str) -> DataFrame:
    """Customer uploads loaded by position into the all-text customer columns."""
    return up.positional_rows(up.records(_lines(spark, folder)), CUSTOMER_COLUMNS)


def load_by_position(spark: SparkSession, rows: DataFrame, customers: DataFrame, out: str) -> dict[str, DataFrame]:
    """Write uploaded customer rows, but set aside the uploads whose columns stand in another order.

    ``rows`` are positional rows of all uploads and ``customers`` shows what
    each column holds.  Writes and returns ``customers``, ``quarantine`` and
    ``order``, the column found at every position of every upload.
    """
    rows = reliable_checkpoint(rows)
    order = write_together(spark, {"order": column_order(rows, "upload_id", customers)}, f"{out}/order")["order"]
    swapped = order.where("swapped").select("upload_id").distinct()
    loaded = write_together(spark, {"customers": rows.join(swapped, "upload_id", "left_anti"),
                                    "quarantine": rows.join(swapped, "upload_id", "left_semi")}, f"{out}/loaded")
    return {**loaded, "order": order}


def upload_bad_records(spark: SparkSession, folder: str) -> DataFrame:
    """Malformed records of the uploads with their line numbers."""
    return up.bad_records(up.records(_lines(spark, folder)))


def upload_text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Uploads written as text files and read back as physical lines."""
    out = f"{scratch_dir(spark, 'upload_text')}/files"
    up.write_text_files(_lines(spark, folder), out)
    back = up.read_text_lines(spark, out)
    return back.select(F.col("upload_id").cast("bigint"), "line_no", "line")


def mode_steps(summary: DataFrame) -> DataFrame:
    """What each write mode does with every valid upload, in upload order.

    ``create`` and ``create_if_absent`` keep the first table of a name, and
    ``replace`` the last.  Columns: upload_id, table_name, header, mode,
    outcome, rows (of the table after the step) and stays (the table holds this
    upload in the end).
    """
    of_name = Window.partitionBy("table_name")
    first = F.col("upload_id") == F.min("upload_id").over(of_name)
    steps = summary.where("own_error IS NULL").select(
        "upload_id", "table_name", "header", F.col("rows").alias("own_rows"), first.alias("first"),
        (F.col("upload_id") == F.max("upload_id").over(of_name)).alias("last"),
        F.min_by("rows", "upload_id").over(of_name).alias("first_rows"))

    def step(mode: str, otherwise: str, rows: str, stays: str) -> Column:
        return F.struct(F.lit(mode).alias("mode"), F.when(F.col("first"), "created").otherwise(otherwise).alias("outcome"),
                        F.col(rows).alias("rows"), F.col(stays).alias("stays"))

    return steps.select("upload_id", "table_name", "header", F.inline(F.array(
        step("create", "table_exists", "first_rows", "first"),
        step("create_if_absent", "skipped", "first_rows", "first"),
        step("replace", "replaced", "own_rows", "last"))))


def write_mode_tables(recs: DataFrame, steps: DataFrame, root: str) -> None:
    """Write the tables that ``steps`` leave, named ``<mode>__<table_name>``, under ``root``."""
    up.write_tables(recs, steps.where("stays").withColumn("table_name", F.concat("mode", F.lit("__"), "table_name")), root)


def write_modes(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """Apply every write mode to the uploads that parse cleanly, in upload order, then drop the tables.

    Each mode (``create``, ``create_if_absent``, ``replace``) has its own name
    space in a new folder, which is removed at the end.  Returns one row per
    upload and mode, and per table for the drop:
    (upload_id, table_name, mode, outcome, rows after the step).
    """
    root = scratch_dir(spark, "table_write_modes")
    recs = up.records(lines).persist()
    steps = reliable_checkpoint(mode_steps(up.upload_summary(recs)))
    write_mode_tables(recs, steps, root)
    recs.unpersist()
    folder = spark._jvm.org.apache.hadoop.fs.Path(root)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
    dropped = steps.where("stays").select(
        F.lit(None).cast("bigint").alias("upload_id"), "table_name", F.concat(F.lit("drop_"), "mode").alias("mode"),
        F.lit("dropped").alias("outcome"), F.lit(None).cast("bigint").alias("rows"))
    return steps.select(dropped.columns).unionByName(dropped)


def table_write_modes(spark: SparkSession, folder: str) -> DataFrame:
    """Create, create-if-absent, replace and drop the upload tables."""
    return write_modes(spark, _lines(spark, folder))


def lines_of_files(spark: SparkSession, paths: list[str], delimiter: str = ",") -> DataFrame:
    """Delimited files on storage as upload lines: one upload per file, lines numbered from 1."""
    from normalform.sources.uploads import read_text_lines

    lines = read_text_lines(spark, paths)
    ids = lines.select("__file").distinct()
    numbered = ids.withColumn("upload_id", F.dense_rank().over(Window.orderBy("__file")).cast("bigint"))
    return (lines.join(F.broadcast(numbered), "__file")
            .select("upload_id", F.url_decode("__file").alias("path"), F.lit(delimiter).alias("delimiter"),
                    "line_no", "line"))


def import_csv_files(spark: SparkSession, paths: list[str], out: str, delimiter: str = ",",
                     replace: bool = False) -> DataFrame:
    """Import CSV files as all-text tables under ``out/tables``; one status row per file.

    Tables imported by earlier calls into the same ``out`` count as existing:
    without ``replace`` a file with a taken name fails with ``table_exists``;
    with ``replace`` it replaces the table.  A file that fails validation
    writes nothing, so an existing table stays intact.
    """
    runs = committed_versions(spark, f"{out}/imports")
    existing = None
    if runs and not replace:
        prior = read_versions(spark, f"{out}/imports", runs, "status")
        existing = prior.where(F.col("status") == "ok").select("table_name")
    run = (runs[-1] + 1) if runs else 1
    status = import_uploads(spark, lines_of_files(spark, paths, delimiter), f"{out}/work/{run}-{uuid.uuid4().hex}",
                            existing=existing, table_root=f"{out}/tables")
    return write_together(spark, {"status": status}, f"{out}/imports/{run}")["status"]
