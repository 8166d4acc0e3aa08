"""Streaming jobs: stopped and restarted part-way, they end where the batch jobs end.

Each input table is cut into four files in its row order; the job first
sees two of them (one file per micro-batch), stops, and is restarted with
all four in the same output folder.
"""

from __future__ import annotations

import os

import duckdb

from normalform.plans import feed as fd
from normalform.plans.rentals import distinct_rentals, rental_orphans
from normalform.plans.upload_jobs import import_uploads
from normalform.streaming import feed as fs
from normalform.streaming import uploads as us


def _cut(source: str, table: str, target: str, parts: int = 4, whole: str | None = None) -> list[str]:
    """Write ``table`` as ``parts`` files under ``target/<table>/`` in row order; return their paths.

    With ``whole``, rows sharing that column's value stay in one file (in
    the column's order), as complete uploads arrive.
    """
    os.makedirs(f"{target}/{table}", exist_ok=True)
    con = duckdb.connect()
    order = f"dense_rank() OVER (ORDER BY {whole}) * 1000000 + file_row_number" if whole else "file_row_number"
    con.execute(f"CREATE VIEW t0 AS SELECT * FROM read_parquet('{source}/{table}.parquet', file_row_number=true)")
    con.execute(f"CREATE VIEW t AS SELECT *, "
                f"{'dense_rank() OVER (ORDER BY ' + whole + ')' if whole else 'file_row_number'} AS __rn FROM t0")
    n = con.execute("SELECT max(__rn) + 1 FROM t").fetchall()[0][0]
    paths = []
    for i in range(parts):
        lo, hi = i * n // parts, (i + 1) * n // parts
        path = f"{target}/hold/{table}-{i}.parquet"
        os.makedirs(os.path.dirname(path), exist_ok=True)
        con.execute(f"COPY (SELECT * EXCLUDE (__rn, file_row_number) FROM t WHERE __rn >= {lo} AND __rn < {hi} "
                    f"ORDER BY {order}) "
                    f"TO '{path}' (FORMAT PARQUET)")
        paths.append(path)
    return paths


def _release(paths: list[str], target: str, table: str, start: int) -> None:
    for i, p in enumerate(paths):
        dest = f"{target}/{table}/part-{i}.parquet"
        if not os.path.exists(dest):
            with open(p, "rb") as src, open(dest, "wb") as out:
                out.write(src.read())
            os.utime(dest, (start + i, start + i))


def _run_twice(spark, odd, tmp_dir, table, run, whole=None):
    paths = _cut(odd, table, tmp_dir, whole=whole)
    _release(paths[:2], tmp_dir, table, 1_700_000_000)
    run(f"{tmp_dir}/out")
    _release(paths, tmp_dir, table, 1_700_000_000)
    return run(f"{tmp_dir}/out")


def _same(a, b):
    assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)


def test_feed_apply_and_audit_after_restart(spark, odd, tmp_dir):
    out = _run_twice(spark, odd, tmp_dir, "customer_feed",
                     lambda o: fs.apply_feed(spark, spark.read.parquet(f"{odd}/customer_file.parquet"),
                                             tmp_dir, o, files_per_batch=1))
    base = spark.read.parquet(f"{odd}/customer_file.parquet")
    feed = spark.read.parquet(f"{odd}/customer_feed.parquet")
    _same(out["table"], fd.applied_table(base, feed))
    _same(out["log"].select(*fd.LOG_COLUMNS), fd.audit_log(base, feed))


def test_feed_dedupe_after_restart(spark, odd, tmp_dir):
    got = _run_twice(spark, odd, tmp_dir, "customer_feed",
                     lambda o: fs.dedupe_feed(spark, tmp_dir, o, files_per_batch=1))
    want = spark.read.parquet(f"{odd}/customer_feed.parquet").dropDuplicates(["seq"])
    _same(got, want)


def test_upload_import_after_restart(spark, odd, tmp_dir):
    got = _run_twice(spark, odd, tmp_dir, "upload_lines",
                     lambda o: us.import_stream(spark, tmp_dir, o, files_per_batch=1), whole="upload_id")
    lines = spark.read.parquet(f"{odd}/upload_lines.parquet")
    want = import_uploads(spark, lines, f"{tmp_dir}/batch")
    _same(got, want)


def test_a_batch_rewrites_only_the_buckets_it_touches(spark, tmp_dir):
    # Made-up customers and changes; the third change arrives late and belongs before the second.
    columns = "customer_id string, customer_name string, gender string, segment string, country string, " \
              "city string, state string, age string"
    base = spark.createDataFrame([(str(k), f"name {k}", *"abcdef") for k in range(200)], columns)
    applier = fs.FeedApplier(spark, base, tmp_dir, 16)
    changes = [(5, "UPDATE", "7", "new"), (3, "DELETE", "7", None), (4, "INSERT", "7", "again"), (6, "insert", "900", "x")]
    fields = f"seq long, op string, {columns}, changed_at timestamp_ntz"

    def batch(*rows):
        return spark.createDataFrame([(s, op, key, name, *[None] * 7) for s, op, key, name in rows], fields)

    for number, row in enumerate(changes):
        applier(batch(row), number)
        applier(batch(row), number)  # a replay
    assert sorted(applier.latest()) == sorted({r.bucket for r in applier.in_buckets(batch(*changes)).collect()})
    assert sum(spark.read.parquet(f"{tmp_dir}/state/{k}/*/table/").count() for k in range(4)) < 100
    table, log = applier.read(applier.latest())
    _same(table.drop("bucket"), fd.applied_table(base, batch(*changes)))
    _same(log.select(*fd.LOG_COLUMNS), fd.audit_log(base, batch(*changes)))


def _in_parts(spark, odd, tmp_dir, table):
    """``table`` as a folder of several files, as Spark writes large tables; returns its rows."""
    rows = spark.read.parquet(f"{odd}/{table}.parquet")
    rows.repartition(3).write.parquet(f"{tmp_dir}/{table}.parquet")
    return rows


def test_feed_dedupe_of_a_table_in_parts(spark, odd, tmp_dir):
    feed = _in_parts(spark, odd, tmp_dir, "customer_feed")
    _same(fs.customer_feed_dedupe(spark, tmp_dir), feed.dropDuplicates(["seq"]))


def test_upload_import_of_a_table_in_parts(spark, odd, tmp_dir):
    lines = _in_parts(spark, odd, tmp_dir, "upload_lines")
    _same(us.upload_import_incremental(spark, tmp_dir), import_uploads(spark, lines, f"{tmp_dir}/batch"))
