"""Import uploads continuously as their lines arrive.

Uploads arrive complete and in ``upload_id`` order.  Each micro-batch
imports the uploads it holds; names imported by earlier batches count as
taken, so ``table_exists`` is decided in upload order across batches.  The
batch's status rows go to ``status/<batch id>`` with a commit marker and its
tables to ``tables/<name>``; a replayed batch rewrites the same outputs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from normalform.plans.upload_jobs import import_uploads
from normalform.session import scratch_dir
from normalform.sources.tables import committed_versions, read_versions, write_together
from normalform.streaming.common import run_to_end, table_stream


def import_stream(spark: SparkSession, folder: str, out: str,
                  files_per_batch: int | None = None) -> DataFrame:
    """Run the incremental import until the available lines are consumed; return all statuses."""

    def step(batch: DataFrame, batch_id: int) -> None:
        versions = committed_versions(spark, f"{out}/status")
        if batch_id in versions:
            return
        earlier = [v for v in versions if v < batch_id]
        taken = None
        if earlier:
            prior = read_versions(spark, f"{out}/status", earlier, "status")
            taken = prior.where(F.col("status") == "ok").select("table_name")
        work = f"{out}/work/{batch_id}-{uuid.uuid4().hex}"
        status = import_uploads(spark, batch, work, existing=taken, table_root=f"{out}/tables")
        write_together(spark, {"status": status}, f"{out}/status/{batch_id}")

    stream = table_stream(spark, folder, "upload_lines", files_per_batch)
    query = (stream.writeStream.foreachBatch(step).option("checkpointLocation", f"{out}/checkpoint")
             .trigger(availableNow=True).start())
    run_to_end(query)
    done = committed_versions(spark, f"{out}/status")
    return read_versions(spark, f"{out}/status", done, "status")


def upload_import_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Statuses of every upload imported from the upload stream."""
    return import_stream(spark, folder, scratch_dir(spark, "upload_import_incremental"))
