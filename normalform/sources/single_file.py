"""One text file, written by many tasks.

Spark writes a file in one task, which then reads all rows.  Here the lines are
put in order first; their sizes tell every partition where its lines belong,
and each writes them at that place in the file.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_single_file(lines: DataFrame, folder: str) -> None:
    """Write the text column ``value`` of ``lines``, in its order, as the only file of the new ``folder``.

    Every line ends with ``\\n``.  Parts can be written side by side where
    ``folder`` is a ``file:`` path that all workers mount.  Other storage has no
    writing in the middle of a file, so one task writes there.
    """
    if not folder.startswith("file:"):
        lines.select("value").coalesce(1).write.option("lineSep", "\n").text(folder)
        return
    local = "/" + folder.removeprefix("file:").lstrip("/")
    # Both passes read the stored partitions.
    stored = lines.select(F.col("value").cast("binary").alias("value")).persist()
    sizes = stored.groupBy(F.spark_partition_id().alias("part")).agg(F.sum(F.octet_length("value") + 1).alias("size"))
    starts, end = {}, 0
    for part, size in sorted(sizes.collect()):
        starts[part] = end
        end += size
    os.makedirs(local)
    path = f"{local}/part-00000.txt"
    with open(path, "xb") as file:
        file.truncate(end)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with open(path, "r+b") as file:
            file.seek(starts.get(TaskContext.get().partitionId(), 0))
            for batch in batches:
                file.writelines(line + b"\n" for line in batch.column("value").to_pylist())
        yield from ()

    stored.mapInArrow(write, "written bigint").collect()
    stored.unpersist()
