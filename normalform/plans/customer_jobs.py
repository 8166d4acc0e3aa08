"""Customer jobs over a folder of input tables.

Jobs that change the customer table write the new table, its audit log and
the quarantined rows together under a fresh folder in the session's shared
working folder, then return the requested output read back.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from normalform.plans import audit_runs
from normalform.plans import customers as cu
from normalform.plans import feed as fd
from normalform.plans.customers import KEY
from normalform.session import scratch_dir
from normalform.sources import uploads as up
from normalform.sources.tables import read_table, write_together

# The moment the point-in-time state is rebuilt for.
STATE_MOMENT = datetime(2025, 1, 1, 0, 0, 0)


def _customers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "customer_file")


def _updates(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "customer_updates")


def _feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "customer_feed")


def customer_key_cast_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Customer keys that the audit cannot log as 32-bit integers."""
    return cu.key_failures(_customers(spark, folder))


def customer_row_json(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer row with its JSON image."""
    return cu.row_images(_customers(spark, folder))


def upsert_batch_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert batches rejected for repeating a key."""
    return cu.batch_rejects(_updates(spark, folder))


def customer_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The customer table after every upsert batch, written and read back."""
    table = cu.upsert(_customers(spark, folder), _updates(spark, folder))
    out = write_together(spark, {"customers": table}, scratch_dir(spark, "customer_upsert"))
    return out["customers"]


def customer_insert_ignore(spark: SparkSession, folder: str) -> DataFrame:
    """The customer table after insert-only loads of every batch."""
    table = cu.insert_ignore(_customers(spark, folder), _updates(spark, folder))
    out = write_together(spark, {"customers": table}, scratch_dir(spark, "customer_insert_ignore"))
    return out["customers"]


def customer_upsert_audit(spark: SparkSession, folder: str, at: datetime | None = None) -> DataFrame:
    """The audit log of the audited upsert; table, log and quarantine are written together."""
    table, log, quarantine = cu.upsert_audited(_customers(spark, folder), _updates(spark, folder), at)
    out = write_together(spark, {"customers": table, "audit_log": log, "quarantine": quarantine},
                         scratch_dir(spark, "customer_upsert_audit"))
    return out["audit_log"]


def customer_update_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The audit log of the gender clean-up."""
    table, log, quarantine = cu.clean_gender_audited(_customers(spark, folder))
    out = write_together(spark, {"customers": table, "audit_log": log, "quarantine": quarantine},
                         scratch_dir(spark, "customer_update_audit"))
    return out["audit_log"]


def customer_delete_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The audit log of deleting nameless customers."""
    table, log, quarantine = cu.delete_nameless_audited(_customers(spark, folder))
    out = write_together(spark, {"customers": table, "audit_log": log, "quarantine": quarantine},
                         scratch_dir(spark, "customer_delete_audit"))
    return out["audit_log"]


def customer_state_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """The customer table as it stood at the start of 2025."""
    return fd.applied_table(_customers(spark, folder), _feed(spark, folder), before=STATE_MOMENT)


def customer_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Version history of every customer changed by the feed."""
    return fd.versions(_feed(spark, folder))


def audit_activity_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily change counts by operation from the feed's audit log."""
    return fd.daily_activity(_customers(spark, folder), _feed(spark, folder))


def customer_rebuild_from_log(spark: SparkSession, folder: str) -> DataFrame:
    """The customer table rebuilt from the snapshot and the feed's audit log alone."""
    customers = _customers(spark, folder)
    log = fd.audit_log(customers, _feed(spark, folder))
    out = write_together(spark, {"audit_log": log}, scratch_dir(spark, "customer_audit_log"))
    return fd.replay_log(customers, out["audit_log"])


def customer_csv_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The customer table after merging the uploaded customer files, file after file."""
    out = scratch_dir(spark, "customer_csv_upsert")
    records = up.records(read_table(spark, folder, "upload_lines"))
    loaded = write_together(spark, {"rows": up.positional_rows(records, cu.CUSTOMER_COLUMNS)}, f"{out}/loaded")
    table = cu.upsert_files(_customers(spark, folder), loaded["rows"])
    return write_together(spark, {"customers": table}, f"{out}/merged")["customers"]


def customer_audit_runs(spark: SparkSession, folder: str) -> DataFrame:
    """One audit log over four runs: upserts, gender clean-up, deletes of nameless customers, change feed."""
    out = scratch_dir(spark, "customer_audit_runs")
    updates, feed = _updates(spark, folder), _feed(spark, folder)
    for change in (lambda table: cu.upsert_audited(table, updates), cu.clean_gender_audited,
                   cu.delete_nameless_audited, lambda table: audit_runs.apply_feed_audited(table, feed)):
        audit_runs.run_audited(spark, out, _customers(spark, folder), change)
    return audit_runs.whole_log(spark, out)


def customer_feed_versions_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """The version of every customer that was valid at the start of 2025."""
    return fd.versions_as_of(_customers(spark, folder), _feed(spark, folder), STATE_MOMENT)


def customer_field_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Every single value that the change feed changed, with old and new value."""
    return fd.field_changes(fd.audit_log(_customers(spark, folder), _feed(spark, folder)))


def customer_log_erasure(spark: SparkSession, folder: str) -> DataFrame:
    """The feed's audit log without the personal data of customers who no longer exist.

    The erased log is complete in its own folder before it replaces the stored
    one, so a stop in between loses no row.
    """
    customers, feed = _customers(spark, folder), _feed(spark, folder)
    out = scratch_dir(spark, "customer_log_erasure")
    fd.audit_log(customers, feed).write.parquet(f"{out}/audit_log")
    fd.erased_log(spark.read.parquet(f"{out}/audit_log"),
                  fd.applied_table(customers, feed)).write.parquet(f"{out}/erased")
    spark.read.parquet(f"{out}/erased").write.mode("overwrite").parquet(f"{out}/audit_log")
    return spark.read.parquet(f"{out}/audit_log").drop("log_id")


def customer_month_end_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Customers per segment at every month's end; the whole tables are written, a folder for each month."""
    out = scratch_dir(spark, "customer_month_ends")
    fd.month_end_tables(_customers(spark, folder), _feed(spark, folder)).repartition("month", KEY).write.partitionBy(
        "month").parquet(out)
    tables = spark.read.parquet(out).where(~F.col("deleted"))
    return tables.groupBy("month", "segment").agg(F.count(F.lit(1)).alias("customers"))
