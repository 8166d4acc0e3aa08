"""Reading input tables and writing output tables with explicit modes."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from normalform.session import configure

_MARKER = "attempt string"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``folder`` (``<folder>/<name>.parquet``)."""
    configure(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def write_together(spark: SparkSession, outputs: dict[str, DataFrame], folder: str,
                   buckets: str | None = None,
                   before_commit: Callable[[dict[str, DataFrame], str], None] | None = None) -> dict[str, DataFrame]:
    """Write several tables under ``folder`` and mark them committed together.

    Tables with a column named ``buckets`` get a folder for each of its values.
    ``before_commit`` gets the written tables and their folder before they are
    marked; if it raises an error, nothing is committed.

    Every attempt writes to its own folder, and a marker written last names the
    attempt that counts.  A run that stopped halfway therefore leaves nothing
    in the way, and repeating a committed write changes nothing.  Returns the
    committed tables.
    """
    if _attempt(spark, folder) is None:
        attempt = uuid.uuid4().hex

        def write(item) -> None:
            name, df = item
            if buckets in df.columns:
                df.repartition(buckets).write.partitionBy(buckets).parquet(f"{folder}/{attempt}/{name}")
            else:
                df.write.mode("errorifexists").parquet(f"{folder}/{attempt}/{name}")

        # The tables are independent jobs; submitting them together lets them share the cluster.
        with ThreadPoolExecutor(max_workers=max(1, len(outputs))) as pool:
            list(pool.map(write, outputs.items()))
        if before_commit:
            before_commit(_read_attempt(spark, f"{folder}/{attempt}", {n: df.schema for n, df in outputs.items()}),
                          f"{folder}/{attempt}")
        spark.createDataFrame([(attempt,)], _MARKER).coalesce(1).write.json(f"{folder}/_committed/{attempt}")
    return read_committed(spark, folder, {name: df.schema for name, df in outputs.items()})


def _attempt(spark: SparkSession, folder: str) -> str | None:
    """The attempt that a folder's marker names; None if nothing is committed."""
    try:
        return spark.read.schema(_MARKER).json(f"{folder}/_committed/*").agg({"attempt": "min"}).first()[0]
    except AnalysisException:
        return None


def read_committed(spark: SparkSession, folder: str, names: list[str] | dict[str, StructType]) -> dict[str, DataFrame]:
    """Read tables written by :func:`write_together`; fails if not committed.

    ``names`` may map them to their schemas, which a table in buckets needs if it is empty.
    """
    attempt = _attempt(spark, folder)
    if attempt is None:
        raise FileNotFoundError(f"no committed tables in {folder}")
    return _read_attempt(spark, f"{folder}/{attempt}", names if isinstance(names, dict) else dict.fromkeys(names))


def _read_attempt(spark: SparkSession, folder: str, schemas: dict[str, StructType | None]) -> dict[str, DataFrame]:
    return {n: (spark.read.schema(schema) if schema else spark.read).parquet(f"{folder}/{n}")
            for n, schema in schemas.items()}


def read_versions(spark: SparkSession, parent: str, versions: list[int], name: str) -> DataFrame:
    """The table ``name`` of several committed folders ``parent/<N>``, one after another."""
    return spark.read.parquet(*(f"{parent}/{v}/{_attempt(spark, f'{parent}/{v}')}/{name}" for v in versions))


def committed_versions(spark: SparkSession, parent: str, prefix: str = "") -> list[int]:
    """Numbers N of the folders ``parent/<prefix><N>`` that carry a commit marker."""
    try:
        markers = spark.read.schema(_MARKER).json(f"{parent}/{prefix}*/_committed/*").select(
            F.regexp_extract(F.input_file_name(), rf"/{prefix}([0-9]+)/_committed/", 1).alias("v"))
        return sorted({int(r.v) for r in markers.distinct().collect() if r.v})
    except AnalysisException:
        return []
