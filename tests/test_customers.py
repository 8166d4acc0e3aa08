"""Customer merges and the change feed against plain sequential Python replays."""

from __future__ import annotations

import datetime
import json

import duckdb
import pytest
from pyspark.sql import functions as F

from normalform.functions.text import INT32_MAX, INT32_MIN
from normalform.plans import customers as cu
from normalform.plans import feed as fd

COLS = cu.CUSTOMER_COLUMNS


def _int32(text):
    if text is None:
        return None
    t = text.strip(" ")
    body = t[1:] if t[:1] in "+-" else t
    if not body.isdigit() or not body.isascii():
        return None
    v = int(t)
    return v if INT32_MIN <= v <= INT32_MAX else None


def _rows(folder, table, order=None):
    sql = f"SELECT * FROM '{folder}/{table}.parquet'" + (f" ORDER BY {order}" if order else "")
    return duckdb.sql(sql).fetchall()


def _replay_upsert(base, updates, audited=False):
    table = [list(r) for r in base]
    index = {r[0]: i for i, r in enumerate(table) if r[0] is not None}
    log = []
    for b in sorted({u[0] for u in updates}):
        rows = [list(u[1:]) for u in updates if u[0] == b]
        keys = [r[0] for r in rows if r[0] is not None]
        if len(keys) != len(set(keys)):
            continue
        for r in sorted(rows, key=lambda r: (r[0] is None, r[0] or "")):
            if audited and _int32(r[0]) is None:
                continue
            if r[0] is not None and r[0] in index:
                old = table[index[r[0]]]
                log.append(("UPDATE", tuple(old), tuple(r)))
                table[index[r[0]]] = r
            else:
                log.append(("INSERT", None, tuple(r)))
                table.append(r)
                if r[0] is not None:
                    index[r[0]] = len(table) - 1
    return sorted(map(tuple, table), key=repr), log


@pytest.mark.parametrize("which", ["odd", "medium"])
def test_upsert_equals_sequential_replay(spark, which, request):
    folder = request.getfixturevalue(which)
    base, updates = _rows(folder, "customer_file"), _rows(folder, "customer_updates")
    want, _ = _replay_upsert(base, updates)
    got = cu.upsert(spark.read.parquet(f"{folder}/customer_file.parquet"),
                    spark.read.parquet(f"{folder}/customer_updates.parquet")).collect()
    assert sorted(map(tuple, got), key=repr) == want


def test_upsert_audit_equals_sequential_replay(spark, medium):
    odd = medium
    base, updates = _rows(odd, "customer_file"), _rows(odd, "customer_updates")
    want_table, want_log = _replay_upsert(base, updates, audited=True)
    at = datetime.datetime(2025, 1, 1, 12, 0)
    table, log, _ = cu.upsert_audited(spark.read.parquet(f"{odd}/customer_file.parquet"),
                                      spark.read.parquet(f"{odd}/customer_updates.parquet"), at)
    assert sorted(map(tuple, table.collect()), key=repr) == want_table
    rows = log.orderBy("log_id").collect()
    assert [r.log_id for r in rows] == list(range(1, len(rows) + 1))
    got = [(r.operation_type, None if r.old_data is None else tuple(json.loads(r.old_data).values()),
            tuple(json.loads(r.new_data).values())) for r in rows]
    assert got == want_log
    assert len(rows) > 0 and {r.timestamp for r in rows} == {at}
    assert all(r.customer_id == _int32(json.loads(r.new_data)["customer_id"]) for r in rows)


def test_insert_ignore_keeps_first_new_row(spark):
    schema = "customer_id string, customer_name string, gender string, segment string, country string, " \
             "city string, state string, age string"
    base = spark.createDataFrame([("1", "A", None, None, None, None, None, None)], schema)
    updates = spark.createDataFrame([
        (1, "1", "changed", None, None, None, None, None, None),
        (1, "2", "b", None, None, None, None, None, None),
        (1, "2", "a", None, None, None, None, None, None),
        (1, None, "n1", None, None, None, None, None, None),
        (2, "2", "0", None, None, None, None, None, None),
        (2, None, "n2", None, None, None, None, None, None),
    ], "batch_id bigint, " + schema)
    got = sorted((r.customer_id or "", r.customer_name) for r in cu.insert_ignore(base, updates).collect())
    assert got == [("", "n1"), ("", "n2"), ("1", "A"), ("2", "a")]


def test_repeated_key_rejects_whole_batch(spark):
    schema = "customer_id string, customer_name string, gender string, segment string, country string, " \
             "city string, state string, age string"
    base = spark.createDataFrame([("1", "A", None, None, None, None, None, None)], schema)
    updates = spark.createDataFrame([
        (1, "1", "x", None, None, None, None, None, None),
        (1, "1", "y", None, None, None, None, None, None),
        (1, "3", "z", None, None, None, None, None, None),
    ], "batch_id bigint, " + schema)
    assert [tuple(r) for r in cu.batch_rejects(updates).collect()] == [(1, "1", 2)]
    assert [r.customer_name for r in cu.upsert(base, updates).collect()] == ["A"]


def _replay_feed(base, feed, before=None):
    table = {r[0]: tuple(r) for r in base}
    seen, log, versions = set(), [], {}
    for row in sorted(feed, key=lambda r: r[0]):
        seq, op, key, values, changed_at = row[0], row[1], row[2], row[2:10], row[10]
        if seq in seen:
            continue
        seen.add(seq)
        op = (op or "").strip(" ").upper()
        if op not in ("INSERT", "UPDATE", "DELETE") or _int32(key) is None:
            continue
        if before is not None and not changed_at < before:
            continue
        old = table.get(key)
        if op == "DELETE":
            if old is not None:
                log.append((seq, "DELETE", old, None))
                del table[key]
        else:
            log.append((seq, "INSERT" if old is None else "UPDATE", old, tuple(values)))
            table[key] = tuple(values)
    return sorted(table.values(), key=repr), log


def test_feed_equals_sequential_replay(spark, odd):
    base, feed = _rows(odd, "customer_file"), _rows(odd, "customer_feed")
    want_table, want_log = _replay_feed(base, feed)
    b = spark.read.parquet(f"{odd}/customer_file.parquet")
    f = spark.read.parquet(f"{odd}/customer_feed.parquet")
    assert sorted(map(tuple, fd.applied_table(b, f).collect()), key=repr) == want_table
    log = fd.audit_log(b, f).orderBy("seq").collect()
    got = [(r.seq, r.operation_type, None if r.old_data is None else tuple(json.loads(r.old_data).values()),
            None if r.new_data is None else tuple(json.loads(r.new_data).values())) for r in log]
    assert got == want_log
    assert sorted(map(tuple, fd.replay_log(b, fd.audit_log(b, f)).collect()), key=repr) == want_table


def test_state_as_of_equals_replay(spark, odd):
    base, feed = _rows(odd, "customer_file"), _rows(odd, "customer_feed")
    moment = datetime.datetime(2025, 1, 1)
    want, _ = _replay_feed(base, feed, before=moment)
    got = fd.applied_table(spark.read.parquet(f"{odd}/customer_file.parquet"),
                           spark.read.parquet(f"{odd}/customer_feed.parquet"), before=moment).collect()
    assert sorted(map(tuple, got), key=repr) == want


@pytest.mark.parametrize("name", ["Female", " m ", "X"])
def test_gender_cleanup_logs_update(spark, name):
    schema = "customer_id string, customer_name string, gender string, segment string, country string, " \
             "city string, state string, age string"
    base = spark.createDataFrame([("5", "A", name, None, None, None, None, None),
                                  ("C-1", "B", "male", None, None, None, None, None)], schema)
    table, log, quarantine = cu.clean_gender_audited(base)
    fixed = name.strip(" ")[0].upper()
    assert {r.customer_id: r.gender for r in table.collect()} == {"5": fixed, "C-1": "male"}
    assert [r.customer_id for r in quarantine.collect()] == ["C-1"]
    [entry] = log.collect()
    assert entry.operation_type == "UPDATE" and json.loads(entry.new_data)["gender"] == fixed
    assert entry.customer_id == 5 and entry.log_id == 1
    assert table.where(F.col("customer_id") == "5").count() == 1


def test_append_checks_key_and_fills_missing_columns(spark):
    from normalform.operators.checks import ConstraintViolation
    from normalform.operators.merge import append_rows

    target = spark.createDataFrame([(1, "a", 5)], "id int, name string, age int")
    rows = spark.createDataFrame([("2", "b")], "id string, name string")
    out = append_rows(target, rows, key=["id"])
    assert sorted(map(tuple, out.collect())) == [(1, "a", 5), (2, "b", None)]
    with pytest.raises(ConstraintViolation):
        append_rows(target, spark.createDataFrame([(1, "again")], "id int, name string"), key=["id"])
