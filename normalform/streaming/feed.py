"""Keep the customer table and its audit log current from the change feed stream.

Table, log and stored changes lie in buckets of keys, and every bucket has its
own latest version, so a batch reads and writes only the buckets it touches.
Each micro-batch of new changes (redeliveries dropped by a streaming
``dropDuplicates`` on ``seq``) is appended to the change store.  The keys it
touches are then re-resolved from all of their stored changes, in ``seq``
order, against the customer file; so a change that arrives after a later
one of the same key is still applied in ``seq`` order.  The touched buckets
of the table and the log, with these keys replaced, are written under
``state/<batch id>`` with a commit marker.  A replayed batch writes them anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from normalform.operators import changes as ch
from normalform.plans.customers import CUSTOMER_COLUMNS, KEY
from normalform.plans.feed import log_from_steps
from normalform.session import scratch_dir
from normalform.sources.tables import committed_versions, read_committed, read_table, write_together
from normalform.streaming.common import run_to_end, table_stream


BUCKET = "bucket"
BUCKETS = 32
_TABLE = ", ".join(f"{c} string" for c in CUSTOMER_COLUMNS) + f", {BUCKET} int"
_LOG = ("seq bigint, log_id bigint, customer_id int, operation_type string, old_data string, new_data string, "
        f"{BUCKET} int")


class FeedApplier:
    """The ``foreachBatch`` step of the feed job, with its output folder.

    More ``buckets`` make a small batch on a large table cheaper.  A folder
    keeps the number it was begun with.
    """

    def __init__(self, spark: SparkSession, base: DataFrame, out: str, buckets: int = BUCKETS):
        self.spark = spark
        self.out = out
        begun = write_together(spark, {"buckets": spark.range(buckets, buckets + 1)}, f"{out}/layout")
        self.buckets = begun["buckets"].first()["id"]
        self.base = write_together(spark, {"base": self.in_buckets(base.select(*CUSTOMER_COLUMNS))},
                                   f"{out}/base", BUCKET)["base"]

    def in_buckets(self, rows: DataFrame, key: str = KEY) -> DataFrame:
        return rows.withColumn(BUCKET, F.pmod(F.xxhash64(key), F.lit(self.buckets)).cast("int"))

    def latest(self, before: int | None = None) -> dict[int, int]:
        """The batch that last wrote each bucket, of those ``before`` a batch if given."""
        done = [v for v in committed_versions(self.spark, f"{self.out}/state") if before is None or v < before]
        found: dict[int, int] = {}
        for version in done:
            rows = read_committed(self.spark, f"{self.out}/state/{version}", ["touched"])["touched"].collect()
            found |= {row["number"]: version for row in rows}
        return found

    def read(self, latest: dict[int, int], wanted: set[int] | None = None) -> tuple[DataFrame, DataFrame]:
        """Table and log of the ``wanted`` buckets (all if None), each from its latest version."""
        wanted = set(range(self.buckets)) if wanted is None else wanted
        table = self.base.where(F.col(BUCKET).isin(*(wanted - set(latest)))).select(*CUSTOMER_COLUMNS, BUCKET)
        log = self.spark.createDataFrame([], _LOG)
        for version in sorted({latest[b] for b in wanted if b in latest}):
            mine = F.col(BUCKET).isin(*(b for b in wanted if latest.get(b) == version))
            tables = read_committed(self.spark, f"{self.out}/state/{version}", {"table": _TABLE, "log": _LOG})
            table = table.unionByName(tables["table"].where(mine))
            log = log.unionByName(tables["log"].where(mine))
        return table, log

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.spark
        if batch_id in committed_versions(spark, f"{self.out}/state"):
            return
        changes = self.in_buckets(batch)
        changes.repartition(BUCKET).write.mode("overwrite").partitionBy(BUCKET).parquet(
            f"{self.out}/changes/batch={batch_id}")
        store = spark.read.schema(changes.withColumn("batch", F.lit(0)).schema).parquet(f"{self.out}/changes")
        stored = store.where(F.col("batch") == batch_id)
        numbers = stored.select(F.col(BUCKET).alias("number")).distinct().coalesce(1)
        buckets = {row["number"] for row in numbers.collect()}
        _, quarantined = ch.split_feed(stored.drop("batch", BUCKET), KEY)
        touched = stored.select(KEY).where(F.col(KEY).isNotNull()).distinct()
        inside = F.col(BUCKET).isin(*buckets)
        valid, _ = ch.split_feed(store.where(inside & (F.col("batch") <= batch_id)).drop("batch", BUCKET), KEY)
        mine = valid.join(touched, KEY, "left_semi")
        base = self.base.where(inside).join(touched, KEY, "left_semi").select(*CUSTOMER_COLUMNS)
        steps = ch.resolve(base, mine, KEY, CUSTOMER_COLUMNS)
        rows = ch.final_table(base, mine, KEY, CUSTOMER_COLUMNS)
        old_table, old_log = self.read(self.latest(batch_id), buckets)
        table = old_table.join(touched, KEY, "left_anti").select(*CUSTOMER_COLUMNS).unionByName(rows)
        text = F.get_json_object(F.coalesce("new_data", "old_data"), f"$.{KEY}")
        old_log = (old_log.drop(BUCKET).withColumn("__key", text)
                   .join(touched.withColumnRenamed(KEY, "__key"), "__key", "left_anti"))
        log = old_log.unionByName(log_from_steps(steps).withColumn("__key", text))
        write_together(spark, {"table": self.in_buckets(table), "log": self.in_buckets(log, "__key").drop("__key"),
                               "quarantine": quarantined, "touched": numbers},
                       f"{self.out}/state/{batch_id}", BUCKET)


def apply_feed(spark: SparkSession, base: DataFrame, feed_folder: str, out: str,
               files_per_batch: int | None = None, buckets: int = BUCKETS) -> dict[str, DataFrame]:
    """Run the feed job until the available feed is consumed; return the latest table and log."""
    stream = table_stream(spark, feed_folder, "customer_feed", files_per_batch).dropDuplicates(["seq"])
    applier = FeedApplier(spark, base, out, buckets)
    query = (stream.writeStream.foreachBatch(applier)
             .option("checkpointLocation", f"{out}/checkpoint")
             .trigger(availableNow=True).start())
    run_to_end(query)
    table, log = applier.read(applier.latest())
    return {"table": table.drop(BUCKET), "log": log.drop(BUCKET)}


def dedupe_feed(spark: SparkSession, feed_folder: str, out: str,
                files_per_batch: int | None = None) -> DataFrame:
    """Pass the feed on with redelivered changes dropped; return everything written."""
    stream = table_stream(spark, feed_folder, "customer_feed", files_per_batch).dropDuplicates(["seq"])
    query = (stream.writeStream.format("parquet").option("path", f"{out}/rows")
             .option("checkpointLocation", f"{out}/checkpoint")
             .trigger(availableNow=True).start())
    run_to_end(query)
    return spark.read.parquet(f"{out}/rows")


def customer_feed_apply(spark: SparkSession, folder: str) -> DataFrame:
    """The customer table kept current from the change feed stream."""
    out = apply_feed(spark, read_table(spark, folder, "customer_file"), folder,
                     scratch_dir(spark, "customer_feed"))
    return out["table"]


def customer_feed_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The audit log of every effective change of the feed stream."""
    out = apply_feed(spark, read_table(spark, folder, "customer_file"), folder,
                     scratch_dir(spark, "customer_feed"))
    return out["log"]


def customer_feed_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """The feed stream with redelivered changes removed."""
    return dedupe_feed(spark, folder, scratch_dir(spark, "customer_feed_dedupe"))
