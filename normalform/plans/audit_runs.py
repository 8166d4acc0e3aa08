"""Audited changes to the customer table, run after run, on one table and one log.

Every run starts from the table that the run before left and writes its new
table, its log rows and its quarantined rows together under ``<out>/<run>``.
The log is the log rows of all committed runs: a run only adds to it, and its
ids follow the last one.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from normalform.operators.keys import dense_ids
from normalform.plans import feed as fd
from normalform.sources.tables import committed_versions, read_committed, read_versions, write_together

#: From the customer table to (new table, log rows numbered from 1, quarantined rows).
AuditedChange = Callable[[DataFrame], tuple[DataFrame, DataFrame, DataFrame]]


def apply_feed_audited(customers: DataFrame, feed: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Apply the change feed: (new table, log, quarantined changes)."""
    log = dense_ids(fd.audit_log(customers, feed).drop("log_id"), "log_id", ["seq"])
    return fd.applied_table(customers, feed), log, fd.valid_changes(feed)[1]


def run_audited(spark: SparkSession, out: str, customers: DataFrame, change: AuditedChange) -> None:
    """Apply ``change`` to the table under ``out`` (at first: ``customers``) and extend its log."""
    runs = committed_versions(spark, out)
    last_id, now = 0, datetime.now(timezone.utc).replace(tzinfo=None)
    if runs:
        customers = read_committed(spark, f"{out}/{runs[-1]}", ["customers"])["customers"]
        last = whole_log(spark, out).agg(F.max("log_id").alias("id"), F.max("timestamp").alias("time")).first()
        last_id, now = last["id"] or 0, max(now, last["time"] or now)
    run = runs[-1] + 1 if runs else 1
    table, log, quarantine = change(customers)
    entries = log.select(
        (F.col("log_id") + last_id).alias("log_id"), F.lit(run).alias("run"), "customer_id", "operation_type",
        "old_data", "new_data", F.lit(now).cast("timestamp_ntz").alias("timestamp"))
    write_together(spark, {"customers": table, "audit_log": entries, "quarantine": quarantine}, f"{out}/{run}")


def whole_log(spark: SparkSession, out: str) -> DataFrame:
    """The log rows of all runs under ``out``."""
    return read_versions(spark, out, committed_versions(spark, out), "audit_log")
