"""The customer change feed: audit log, versions, point-in-time state, replay.

The feed holds INSERT/UPDATE/DELETE rows for the imported customer table,
ordered by ``seq``.  These functions give its effect as batch results; the
``streaming`` package keeps the same results current as the feed arrives.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from normalform.functions.images import row_json
from normalform.functions.text import int32_or_null
from normalform.operators import changes as ch
from normalform.operators.audit import image
from normalform.operators.ordered import neighbours
from normalform.plans.customers import CUSTOMER_COLUMNS, KEY

LOG_COLUMNS = ["seq", "log_id", "customer_id", "operation_type", "old_data", "new_data"]


def valid_changes(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid changes, quarantined changes) of the feed."""
    return ch.split_feed(feed, KEY)


def audit_log(customers: DataFrame, feed: DataFrame, with_time: bool = False) -> DataFrame:
    """One log row per change that takes effect, identified by ``seq``.

    ``INSERT`` when the key was absent before, ``UPDATE`` when present (even
    if nothing changes), ``DELETE`` when a present row is removed.  A delete
    of an absent key logs nothing.  ``log_id`` is the change's ``seq``, so it
    is unique and increases with it.
    """
    valid, _ = valid_changes(feed)
    extra = ["changed_at"] if with_time else []
    steps = ch.resolve(customers.select(*CUSTOMER_COLUMNS), valid, KEY, CUSTOMER_COLUMNS,
                       extra=extra)
    return log_from_steps(steps, with_time)


def log_from_steps(steps: DataFrame, with_time: bool = False) -> DataFrame:
    op = (F.when(F.col("__op") == "DELETE", "DELETE")
          .when(F.col("old").isNull(), "INSERT").otherwise("UPDATE"))
    cols = [F.col("seq"), F.col("seq").alias("log_id"),
            int32_or_null("__key").alias("customer_id"), op.alias("operation_type"),
            image("old", CUSTOMER_COLUMNS).alias("old_data"),
            image("new", CUSTOMER_COLUMNS).alias("new_data")]
    if with_time:
        cols.append(F.col("changed_at"))
    return steps.where("logged").select(*cols)


def applied_table(customers: DataFrame, feed: DataFrame,
                  before: datetime | None = None) -> DataFrame:
    """The customer table after the feed (only changes before ``before`` if given)."""
    valid, _ = valid_changes(feed)
    if before is not None:
        valid = valid.where(F.col("changed_at") < F.lit(before).cast("timestamp_ntz"))
    return ch.final_table(customers.select(*CUSTOMER_COLUMNS), valid, KEY, CUSTOMER_COLUMNS)


def versions(feed: DataFrame) -> DataFrame:
    """Version history: one row per INSERT/UPDATE change with its validity interval.

    ``valid_to`` is the ``changed_at`` of the key's next change in ``seq``
    order (an update or a delete), NULL for the current version.
    """
    valid, _ = valid_changes(feed)
    nxt = neighbours(valid, KEY, "seq", F.col("changed_at"), prev_col=None, next_col="valid_to")
    return nxt.where(F.col("__op") != "DELETE").select(
        KEY, "seq", *[c for c in CUSTOMER_COLUMNS if c != KEY],
        F.col("changed_at").alias("valid_from"), "valid_to",
        F.col("valid_to").isNull().alias("is_current"))


def daily_activity(customers: DataFrame, feed: DataFrame) -> DataFrame:
    """Per calendar day of change and operation: log rows and distinct customers."""
    log = audit_log(customers, feed, with_time=True)
    return (log.groupBy(F.to_date("changed_at").alias("day"), "operation_type")
            .agg(F.count(F.lit(1)).alias("changes"),
                 F.countDistinct("customer_id").alias("customers")))


_IMAGE_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in CUSTOMER_COLUMNS])


def replay_log(snapshot: DataFrame, log: DataFrame) -> DataFrame:
    """Rebuild the table from a snapshot and the audit log alone.

    Reading the log in ``log_id`` order, INSERT adds the row of ``new_data``,
    UPDATE replaces the row keyed by ``old_data`` with ``new_data``, DELETE
    removes the row of ``old_data``.  Per key only its last log row matters.
    """
    parsed = log.select(
        "log_id", "operation_type",
        F.from_json("old_data", _IMAGE_SCHEMA).alias("old"),
        F.from_json("new_data", _IMAGE_SCHEMA).alias("new"))
    keyed = parsed.withColumn("__key", F.coalesce(F.col("old.customer_id"), F.col("new.customer_id")))
    last = keyed.groupBy("__key").agg(
        F.max_by(F.struct("operation_type", "new"), F.col("log_id")).alias("l"))
    kept = last.where(F.col("l.operation_type") != "DELETE").select(
        *[F.col(f"l.new.{c}").alias(c) for c in CUSTOMER_COLUMNS])
    touched = keyed.select(F.col("__key").alias(KEY)).distinct()
    untouched = snapshot.select(*CUSTOMER_COLUMNS).join(touched, KEY, "left_anti")
    return untouched.unionByName(kept)


def versions_as_of(customers: DataFrame, feed: DataFrame, moment: datetime) -> DataFrame:
    """The version of every customer that was valid at ``moment``.

    A row of the customer file is its key's first version, valid until the
    key's first change.  Late changes can leave several versions of a key valid
    at once; the one with the highest ``seq`` counts.
    """
    valid, _ = valid_changes(feed)
    until = valid.groupBy(KEY).agg(F.min_by("changed_at", "seq").alias("valid_to"))
    first = customers.select(*CUSTOMER_COLUMNS).join(until, KEY, "left").select(
        "*", F.lit(None).cast("bigint").alias("seq"), F.lit(None).cast("timestamp_ntz").alias("valid_from"))
    at = F.lit(moment).cast("timestamp_ntz")
    holding = versions(feed).drop("is_current").unionByName(first).where(
        (F.col("valid_from").isNull() | (F.col("valid_from") <= at))
        & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
    values = ["seq", *[c for c in CUSTOMER_COLUMNS if c != KEY], "valid_from", "valid_to"]
    latest = F.max_by(F.struct(*values), F.coalesce("seq", F.lit(ch.FIRST)))
    return holding.groupBy(KEY).agg(latest.alias("v")).select(KEY, *[F.col(f"v.{c}").alias(c) for c in values])


def field_changes(log: DataFrame) -> DataFrame:
    """Every single value that an update changed: (seq, customer_id, column_name, old_value, new_value)."""
    images = log.where(F.col("operation_type") == "UPDATE").select(
        "seq", "customer_id", F.from_json("old_data", _IMAGE_SCHEMA).alias("old"),
        F.from_json("new_data", _IMAGE_SCHEMA).alias("new"))
    values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"old.{c}").alias("old_value"),
                                F.col(f"new.{c}").alias("new_value")) for c in CUSTOMER_COLUMNS if c != KEY])
    return images.select("seq", "customer_id", F.inline(values)).where(
        ~F.col("old_value").eqNullSafe(F.col("new_value")))


def erased_log(log: DataFrame, customers: DataFrame) -> DataFrame:
    """The log without the personal data of customers who are no longer in the table.

    Every row stays; in the images of such a customer only ``customer_id``
    keeps its value, so replaying the log still gives the same table.
    """
    image_key = F.from_json(F.coalesce("new_data", "old_data"), _IMAGE_SCHEMA)[KEY]
    present = customers.select(F.col(KEY).alias("__key"), F.lit(True).alias("__present")).distinct()
    blank = row_json(F.col("__key").alias(KEY),
                     *[F.lit(None).cast("string").alias(c) for c in CUSTOMER_COLUMNS if c != KEY])
    erased = {c: F.when(F.col("__present").isNull() & F.col(c).isNotNull(), blank).otherwise(F.col(c))
              for c in ("old_data", "new_data")}
    return (log.withColumn("__key", image_key).join(present, "__key", "left")
            .withColumns(erased).select(*log.columns))


def month_end_tables(customers: DataFrame, feed: DataFrame) -> DataFrame:
    """The customer table at the end of every month in which the feed has changes.

    A row of the table has ``month`` (its first day) and the ``seq`` of the
    change that made it (below all changes for a row of the file).  Deleted
    customers stay as rows with ``deleted``, so that :func:`state_from_snapshot`
    can tell whether a later change replaces them.  A change counts from the
    month of its ``changed_at`` on, in ``seq`` order.
    """
    months = sorted(r["month"] for r in feed.select(F.trunc("changed_at", "month").alias("month")).distinct().collect())
    valid, _ = valid_changes(feed)
    row = F.struct("seq", *[c for c in CUSTOMER_COLUMNS if c != KEY], "deleted")
    first = customers.select(*CUSTOMER_COLUMNS, F.lit(ch.FIRST).alias("seq"), F.lit(False).alias("deleted"),
                             F.lit("0001-01-01").cast("date").alias("since"))
    changes = valid.select(*CUSTOMER_COLUMNS, "seq", (F.col("__op") == "DELETE").alias("deleted"),
                           F.trunc("changed_at", "month").alias("since"))
    # One row per customer and month, so the windows hold at most as many rows as there are months.
    monthly = first.unionByName(changes).groupBy(KEY, "since").agg(F.max_by(row, "seq").alias("row"))
    order = Window.partitionBy(KEY).orderBy("since")
    states = monthly.select(KEY, "since", F.max("row").over(order).alias("row"), F.lead("since").over(order).alias("until"))
    covered = F.filter(F.array(*map(F.lit, months)).cast("array<date>"), lambda m: (m >= F.col("since")) & (
        F.col("until").isNull() | (m < F.col("until"))))
    return states.select(F.explode(covered).alias("month"), KEY, "row.*").select(
        "month", *CUSTOMER_COLUMNS, "seq", "deleted")


def state_from_snapshot(snapshots: DataFrame, feed: DataFrame, moment: datetime) -> DataFrame:
    """The customer table as of ``moment`` from the last month end before it and the changes since.

    ``snapshots`` are stored :func:`month_end_tables`; with a folder for each
    month only one is read, and of the feed only the changes of less than a month,
    or of all later months if the feed was quiet.
    """
    at = F.lit(moment).cast("timestamp_ntz")
    ends = snapshots.select("month").distinct().where(F.add_months("month", 1).cast("timestamp_ntz") <= at)
    month = ends.agg(F.max("month")).first()[0]
    if month is None:
        raise ValueError("no month ended before this moment")
    valid, _ = valid_changes(feed.where((F.col("changed_at") >= F.add_months(F.lit(month), 1).cast("timestamp_ntz"))
                                        & (F.col("changed_at") < at)))
    changes = valid.select(*CUSTOMER_COLUMNS, "seq", (F.col("__op") == "DELETE").alias("deleted"))
    rows = snapshots.where(F.col("month") == month).drop("month").unionByName(changes)
    row = F.struct(*[c for c in CUSTOMER_COLUMNS if c != KEY], "deleted")
    last = rows.groupBy(KEY).agg(F.max_by(row, "seq").alias("row"))
    return last.where(~F.col("row.deleted")).select(KEY, "row.*").select(*CUSTOMER_COLUMNS)
