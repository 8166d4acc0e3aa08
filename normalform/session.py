"""Session settings and the shared working folder.

Every job expects ANSI casts, UTC session time and adaptive execution.  Jobs
that write intermediate tables or streaming checkpoints put them under the
folder named by ``spark.checkpoint.dir``; on a cluster that folder must be
shared storage.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Small partitions: what a task reads and holds in memory does not grow with the tables.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Rows with long texts go to Python a few at a time.
    "spark.sql.execution.arrow.maxBytesPerBatch": "16777216",
}

# Rows of numbers and short texts that one task may take from a shuffle.
ROWS_PER_PARTITION = 250_000

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs rely on to an existing session."""
    for key, value in _SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is the one that ``spark.checkpoint.dir`` (or ``setCheckpointDir``)
    names, or else a folder in the session's warehouse, which every executor
    reaches as well.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        sc.setCheckpointDir(sc.getConf().get("spark.checkpoint.dir", f"{warehouse}/_checkpoints"))
    return sc.getCheckpointDir()


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one job run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def temporary_dir(spark: SparkSession, name: str) -> Iterator[str]:
    """A new folder like that of :func:`scratch_dir`, deleted at the end of this block."""
    path = scratch_dir(spark, name)
    try:
        yield path
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def shuffles_deleted(spark: SparkSession) -> Iterator[None]:
    """The shuffle files of every query made and run within this block are deleted as soon as it ends."""
    before = spark.conf.get(_CLEANUP, "false")
    spark.conf.set(_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_CLEANUP, before)


@contextmanager
def partitions_at_least(spark: SparkSession, n: int) -> Iterator[None]:
    """Queries run within this block read files in, and shuffle to, at least ``n`` partitions.

    A number that follows the rows keeps what one task reads and holds from
    growing with the tables; small neighbours are still merged.
    """
    shuffled, read = "spark.sql.shuffle.partitions", "spark.sql.files.minPartitionNum"
    before = {key: spark.conf.get(key, None) for key in (shuffled, read)}
    for key in before:
        spark.conf.set(key, str(max(n, int(before[key] or spark.conf.get(shuffled)))))
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def reliable_checkpoint(df):
    """Checkpoint ``df`` to the shared checkpoint folder (set up on first use) and return it.

    The rows are written out and lineage is cut, so a lost executor does not
    force recomputation, and nondeterministic steps (sampled range bounds,
    row order) are fixed for every later reader.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
