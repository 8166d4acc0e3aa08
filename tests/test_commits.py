"""Writes that stop halfway or run twice: invented rows, made to fail on purpose."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from normalform.functions.text import int32_or_null
from normalform.plans.customers import CUSTOMER_COLUMNS
from normalform.sources.tables import committed_versions, read_committed, write_together
from normalform.streaming.feed import FeedApplier


def test_a_failed_write_can_be_repeated(spark, tmp_dir):
    good = spark.range(3)
    broken = spark.range(1).select(F.raise_error(F.lit("stopped")).alias("x"))
    with pytest.raises(Exception, match="stopped"):
        write_together(spark, {"a": good, "b": broken}, f"{tmp_dir}/7")
    assert committed_versions(spark, tmp_dir) == []
    write_together(spark, {"a": good, "b": good}, f"{tmp_dir}/7")
    assert committed_versions(spark, tmp_dir) == [7]
    again = write_together(spark, {"a": spark.range(9), "b": good}, f"{tmp_dir}/7")
    assert again["a"].count() == 3 == read_committed(spark, f"{tmp_dir}/7", ["b"])["b"].count()


def test_a_feed_batch_can_be_replayed(spark, tmp_dir):
    row = ["1", "Ann", "F", "Consumer", "France", "Paris", "Paris", "30"]
    schema = ", ".join(f"{c} string" for c in CUSTOMER_COLUMNS)
    base = spark.createDataFrame([row], schema)
    change = spark.createDataFrame([["2", *row[1:]]], schema).select(
        F.lit(1).cast("bigint").alias("seq"), F.lit("INSERT").alias("op"), "*",
        F.lit("2024-01-01").cast("timestamp_ntz").alias("changed_at"))
    for _ in range(2):
        applier = FeedApplier(spark, base, tmp_dir)
        applier(change, 0)
    table, log = applier.read(applier.latest())
    assert (table.count(), log.count()) == (2, 1)


def test_a_number_before_a_line_break_is_no_integer(spark):
    rows = spark.createDataFrame([("12",), ("12\n",)], "t string")
    assert [r[0] for r in rows.select(int32_or_null("t")).collect()] == [12, None]
