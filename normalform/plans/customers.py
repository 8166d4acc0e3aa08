"""The imported customer table: upserts, insert-only loads and audited edits.

The customer table is an all-text import keyed by ``customer_id``.  Batches
of changes are merged by key; the audited variants also produce the audit
log, and quarantine rows whose key cannot be logged as a 32-bit integer.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from normalform.functions.images import row_json
from normalform.functions.text import int32_or_null, strip_spaces
from normalform.operators import merge
from normalform.operators.audit import image, key_cast_failures
from normalform.operators.keys import dense_ids

CUSTOMER_COLUMNS = ["customer_id", "customer_name", "gender", "segment", "country", "city",
                    "state", "age"]
KEY = "customer_id"
BATCH = "batch_id"


def batches_by_position(updates: DataFrame) -> DataFrame:
    """Read upsert batches by position: ``batch_id`` then the eight customer columns."""
    return merge.by_position(updates, CUSTOMER_COLUMNS, skip=1)


def row_images(customers: DataFrame) -> DataFrame:
    """Each row with its JSON image as the audit log stores it."""
    return customers.select(KEY, row_json(*CUSTOMER_COLUMNS).alias("row_json"))


def upsert(customers: DataFrame, updates: DataFrame) -> DataFrame:
    """The table after applying every upsert batch in ``batch_id`` order, without audit."""
    return merge.upsert_batches(customers.select(*CUSTOMER_COLUMNS), batches_by_position(updates),
                                KEY, BATCH)


def upsert_files(customers: DataFrame, loaded: DataFrame) -> DataFrame:
    """The table after merging customer files, loaded by position, in ``upload_id`` order.

    A file that repeats a key is rejected whole.
    """
    return merge.upsert_batches(customers.select(*CUSTOMER_COLUMNS), loaded, KEY, "upload_id")


def batch_rejects(updates: DataFrame) -> DataFrame:
    """Batches that repeat a key: (batch_id, customer_id, copies)."""
    return merge.rejected_batches(batches_by_position(updates), KEY, BATCH)


def insert_ignore(customers: DataFrame, updates: DataFrame) -> DataFrame:
    """The table after insert-only loads of every batch."""
    return merge.insert_ignore_batches(customers.select(*CUSTOMER_COLUMNS),
                                       batches_by_position(updates), KEY, BATCH)


def _clock(at: datetime | None):
    if at is None:
        return F.current_timestamp().cast("timestamp_ntz")
    return F.lit(at).cast("timestamp_ntz")


def upsert_audited(customers: DataFrame, updates: DataFrame, at: datetime | None = None
                   ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Upsert with audit: returns (new table, audit log, quarantined batch rows).

    Batches repeating a key are rejected; rows whose key is NULL or not a
    32-bit integer are quarantined.  Each applied row logs ``INSERT`` (key
    absent before) or ``UPDATE`` with the row before it, which is the file
    row or the same key's row from the latest earlier batch.  ``log_id``
    follows application order (batch, then key) and ``timestamp`` is the
    time the job applies the batches (``at`` pins it).
    """
    base = customers.select(*CUSTOMER_COLUMNS)
    ok = merge.accepted_rows(batches_by_position(updates), KEY, BATCH)
    valid = int32_or_null(KEY).isNotNull()
    quarantine = ok.where(~valid | F.col(KEY).isNull())
    applied = ok.where(valid)

    row = F.struct(*CUSTOMER_COLUMNS)
    seeds = (base.join(applied.select(KEY).distinct(), KEY, "left_semi")
             .select(F.lit(None).cast("bigint").alias(BATCH), *CUSTOMER_COLUMNS))
    history = applied.select(BATCH, *CUSTOMER_COLUMNS).unionByName(seeds)
    history = merge.previous_in_order(history, KEY, BATCH, row, "old")
    steps = history.where(F.col(BATCH).isNotNull()).withColumn("new", row)

    logged = steps.select(
        BATCH, F.col(KEY).alias("__key"),
        int32_or_null(KEY).alias("customer_id"),
        F.when(F.col("old").isNull(), "INSERT").otherwise("UPDATE").alias("operation_type"),
        image("old", CUSTOMER_COLUMNS).alias("old_data"),
        image("new", CUSTOMER_COLUMNS).alias("new_data"),
        _clock(at).alias("timestamp"))
    log = dense_ids(logged, "log_id", [BATCH, "__key"]).select(
        "log_id", "customer_id", "operation_type", "old_data", "new_data", "timestamp")

    keyed = applied.select(BATCH, *CUSTOMER_COLUMNS)
    latest = merge.latest_per_key(keyed, KEY, BATCH).select(*CUSTOMER_COLUMNS)
    table = base.join(keyed.select(KEY).distinct(), KEY, "left_anti").unionByName(latest)
    return table, log, quarantine


def _audited_edit(changes: DataFrame, op: str) -> DataFrame:
    logged = changes.select(
        F.col("__key"),
        int32_or_null("__key").alias("customer_id"),
        F.lit(op).alias("operation_type"),
        image("old", CUSTOMER_COLUMNS).alias("old_data"),
        image("new", CUSTOMER_COLUMNS).alias("new_data"))
    return dense_ids(logged, "log_id", ["customer_id", "__key"]).select(
        "log_id", "customer_id", "operation_type", "old_data", "new_data")


def clean_gender_audited(customers: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Normalize gender codes in place with audit: (new table, log, quarantine).

    A gender that is not NULL and not exactly ``M`` or ``F`` becomes the
    upper-case first character of its space-trimmed value.  Rows whose key
    is not a 32-bit integer are left unchanged and quarantined.
    """
    base = customers.select(*CUSTOMER_COLUMNS)
    g = F.col("gender")
    wants = g.isNotNull() & ~g.isin("M", "F")
    valid = int32_or_null(KEY).isNotNull()
    quarantine = base.where(wants & ~valid)
    fixed = F.upper(F.substring(strip_spaces(g), 1, 1))
    table, changes = merge.update_where(base, wants & valid, {"gender": fixed})
    log = _audited_edit(changes.withColumn("__key", F.col("old.customer_id")), "UPDATE")
    return table, log, quarantine


def delete_nameless_audited(customers: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Delete customers without a name with audit: (new table, log, quarantine).

    A name that is NULL or only spaces is nameless.  Rows whose key is not a
    32-bit integer stay and are quarantined.
    """
    base = customers.select(*CUSTOMER_COLUMNS)
    name = F.col("customer_name")
    nameless = name.isNull() | (strip_spaces(name) == "")
    valid = int32_or_null(KEY).isNotNull()
    quarantine = base.where(nameless & ~valid)
    table, removed = merge.delete_where(base, nameless & valid)
    changes = removed.select(F.col(KEY).alias("__key"), F.struct(*CUSTOMER_COLUMNS).alias("old"),
                             F.lit(None).cast(removed.select(F.struct(*CUSTOMER_COLUMNS).alias("s"))
                                              .schema["s"].dataType).alias("new"))
    return table, _audited_edit(changes, "DELETE"), quarantine


def key_failures(customers: DataFrame) -> DataFrame:
    """Customer keys that are not 32-bit integers."""
    return key_cast_failures(customers, KEY).select(KEY)
