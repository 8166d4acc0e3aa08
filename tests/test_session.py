"""Session settings that keep tasks small."""

from __future__ import annotations

from pyspark.sql import functions as F


def test_shuffled_rows_are_dealt_to_small_partitions(spark):
    setting = "spark.sql.adaptive.coalescePartitions.parallelismFirst"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")  # only the size of a partition counts then
    try:
        # Random numbers hardly compress: these rows take more than 16 MB.
        rows = spark.range(2_000_000).select(F.rand(1).alias("x")).repartition("x")
        assert rows.select(F.spark_partition_id()).distinct().count() > 1
    finally:
        spark.conf.set(setting, before)
