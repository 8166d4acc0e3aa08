"""Steps of a long job, each written to the shared folder before the next reads it."""

from __future__ import annotations

from pyspark.sql import DataFrame

from normalform.session import scratch_dir, shuffles_deleted


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df``, written to a new folder and read back.

    Its shuffle files are deleted when it is written, so a job needs disk for
    one step at a time.
    """
    spark = df.sparkSession
    out = scratch_dir(spark, name)
    with shuffles_deleted(spark):
        df.write.parquet(out)
    return spark.read.parquet(out)
