"""Audit runs, versions at a moment, value changes and log erasure against plain Python replays."""

from __future__ import annotations

import datetime
import json

from normalform.plans import customer_jobs as jobs
from normalform.plans import customers as cu
from normalform.plans import feed as fd
from tests.test_customers import _int32, _replay_feed, _replay_upsert, _rows

MOMENT = datetime.datetime(2025, 1, 1)
SCHEMA = ", ".join(f"{c} string" for c in cu.CUSTOMER_COLUMNS)


def _image(text):
    return None if text is None else tuple(json.loads(text).values())


def test_audit_runs_continue_one_table_and_log(spark, medium):
    base, feed = _rows(medium, "customer_file"), _rows(medium, "customer_feed")
    table, upserts = _replay_upsert(base, _rows(medium, "customer_updates"), audited=True)
    want = [(1, *entry) for entry in upserts]
    cleaned = []
    for row in table:
        if row[2] is not None and row[2] not in ("M", "F") and _int32(row[0]) is not None:
            new = (*row[:2], row[2].strip(" ")[:1].upper(), *row[3:])
            want.append((2, "UPDATE", row, new))
            row = new
        cleaned.append(row)
    nameless = [r for r in cleaned if not (r[1] or "").strip(" ") and _int32(r[0]) is not None]
    want += [(3, "DELETE", r, None) for r in nameless]
    table, changes = _replay_feed([r for r in cleaned if r not in nameless], feed)
    want += [(4, op, old, new) for _, op, old, new in changes]

    log = jobs.customer_audit_runs(spark, medium)
    rows = log.orderBy("log_id").collect()
    assert sorted(((r.run, r.operation_type, _image(r.old_data), _image(r.new_data)) for r in rows), key=repr) \
        == sorted(want, key=repr)
    assert len({r.log_id for r in rows}) == len(rows) and {r.run for r in rows} == {1, 2, 3, 4}
    assert [r.run for r in rows] == sorted(r.run for r in rows)
    assert [r.timestamp for r in rows] == sorted(r.timestamp for r in rows)
    rebuilt = fd.replay_log(spark.read.parquet(f"{medium}/customer_file.parquet"), log)
    assert sorted(map(tuple, rebuilt.collect()), key=repr) == table


def test_versions_at_a_moment(spark, odd):
    versions = {r[0]: [(None, r[1:], None)] for r in _rows(odd, "customer_file")}
    seen = set()
    for seq, op, *values, changed_at in sorted(_rows(odd, "customer_feed"), key=lambda r: r[0]):
        op = (op or "").strip(" ").upper()
        if seq in seen or op not in ("INSERT", "UPDATE", "DELETE") or _int32(values[0]) is None:
            continue
        seen.add(seq)
        held = versions.setdefault(values[0], [])
        if held and len(held[-1]) == 3:
            held[-1] = (*held[-1], changed_at)
        if op != "DELETE":
            held.append((seq, tuple(values[1:]), changed_at))
    want = {}
    for key, held in versions.items():
        for seq, values, since, *until in held:
            if (since is None or since <= MOMENT) and (not until or until[0] > MOMENT):
                want[key] = (key, seq, *values, since, until[0] if until else None)
    got = jobs.customer_feed_versions_as_of(spark, odd).collect()
    assert want and sorted(map(tuple, got), key=repr) == sorted(want.values(), key=repr)


def test_changed_values_and_erased_log(spark, odd):
    table, log = _replay_feed(_rows(odd, "customer_file"), _rows(odd, "customer_feed"))
    want = [(seq, _int32(old[0]), column, a, b) for seq, op, old, new in log if op == "UPDATE"
            for column, a, b in zip(cu.CUSTOMER_COLUMNS, old, new) if a != b]
    got = jobs.customer_field_changes(spark, odd).collect()
    assert want and sorted(map(tuple, got), key=repr) == sorted(want, key=repr)

    present = {r[0] for r in table}

    def erased(row):
        return row if row is None or row[0] in present else (row[0], *[None] * 7)

    result = jobs.customer_log_erasure(spark, odd)
    got = [(r.seq, r.operation_type, _image(r.old_data), _image(r.new_data)) for r in result.collect()]
    assert sorted(got, key=repr) == sorted(((s, op, erased(a), erased(b)) for s, op, a, b in log), key=repr)
    rebuilt = fd.replay_log(spark.read.parquet(f"{odd}/customer_file.parquet"),
                            result.withColumnRenamed("seq", "log_id"))
    assert sorted(map(tuple, rebuilt.collect()), key=repr) == table


def test_customer_files_merge_in_order(spark):
    def row(key, name, *upload):
        return (*upload, key, name, *[None] * 6)

    base = spark.createDataFrame([row("1", "A"), row("2", "B"), row("3", "C")], SCHEMA)
    loaded = spark.createDataFrame(
        [row("1", "first", 1), row(None, "keyless", 1), row("1", None, 2), row("", "empty", 2),
         row("2", "x", 3), row("2", "y", 3), row("3", "never", 3)], f"upload_id bigint, {SCHEMA}")
    got = [(r.customer_id, r.customer_name) for r in cu.upsert_files(base, loaded).collect()]
    assert sorted(got, key=repr) == sorted(
        [("1", None), ("2", "B"), ("3", "C"), ("", "empty"), (None, "keyless")], key=repr)
