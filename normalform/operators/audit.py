"""Audit logs: one row per changed row with JSON images before and after.

A log row is (log_id, key as integer, operation_type, old_data, new_data
[, timestamp]).  Images are compact JSON objects of the whole row in table
order, NULL fields kept.  Logs are derived from the operations themselves,
so an update that changes nothing is still logged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from normalform.functions.images import row_json
from normalform.functions.text import int32_or_null

LOG_COLUMNS = ["log_id", "customer_id", "operation_type", "old_data", "new_data"]


def image(struct_col: str, cols: list[str]) -> Column:
    """JSON of a struct column's fields ``cols`` (NULL when the struct is NULL)."""
    s = F.col(struct_col)
    return F.when(s.isNotNull(), row_json(*[s[c].alias(c) for c in cols]))


def log_rows(changes: DataFrame, op: Column, key: Column, cols: list[str],
             old: str = "old", new: str = "new") -> DataFrame:
    """Audit columns for changes holding ``old``/``new`` struct images.

    ``key`` is the logged key text; it is logged as a 32-bit integer.
    Other columns of ``changes`` are kept for ordering.
    """
    return changes.select(
        "*",
        int32_or_null(key).alias("customer_id"),
        op.alias("operation_type"),
        image(old, cols).alias("old_data"),
        image(new, cols).alias("new_data"),
    )


def key_cast_failures(df: DataFrame, key: str) -> DataFrame:
    """Rows whose key cannot be logged because it is not a 32-bit integer."""
    return df.where(int32_or_null(key).isNull())
