"""Month-end tables against full replays of the feed."""

from __future__ import annotations

import datetime
import random

from normalform.plans import feed as fd


def test_month_ends_and_snapshots_equal_full_replays(spark, odd, tmp_dir):
    customers = spark.read.parquet(f"{odd}/customer_file.parquet")
    feed = spark.read.parquet(f"{odd}/customer_feed.parquet")
    fd.month_end_tables(customers, feed).write.partitionBy("month").parquet(f"{tmp_dir}/months")
    tables = spark.read.parquet(f"{tmp_dir}/months")
    months = sorted(r.month for r in tables.select("month").distinct().collect())
    assert months == sorted({r.changed_at.date().replace(day=1) for r in feed.select("changed_at").collect()})

    def same(found, moment):
        expected = fd.applied_table(customers, feed, before=moment)
        assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()

    month = months[len(months) // 2]
    end = datetime.datetime.combine((month + datetime.timedelta(days=32)).replace(day=1), datetime.time())
    ended = tables.where(tables.month == month).where("not deleted")
    same(ended.select(*fd.CUSTOMER_COLUMNS), end)
    rng = random.Random(8)
    for _ in range(2):
        moment = datetime.datetime.combine(rng.choice(months[1:]), datetime.time()) + datetime.timedelta(days=rng.random() * 27)
        same(fd.state_from_snapshot(tables, feed, moment), moment)
