"""Parsing uploaded files: made-up files with every awkward case, checked
against a character-by-character reading, plus the import outcomes."""

from __future__ import annotations

import hashlib

import duckdb

from normalform.plans import upload_jobs
from normalform.sources import uploads as up
from tests.csv_reference import files, parse

SCHEMA = "upload_id bigint, path string, delimiter string, line_no bigint, line string"

# Made-up uploads for the test: quoting, CRLF endings, an open quote, a BOM,
# repeated and empty header names, a blank trailing line.
FILES = {
    1: ("C:\\in\\2024 Sales-v1.final.csv", ",",
        ["\ufeffid,name,note", '1,"Smith, J","said ""hi"""', '2,,""', '3,"two\r', 'lines",x']),
    2: ("/in/a.csv", "\t", ["a\tb\r", "1\t2\r", "3\t4\r"]),
    3: ("/in/a.csv", ",", ["a,b", "5,6"]),
    4: ("dup.csv", ";", ["x;X", "1;2"]),
    5: ("empty name.csv", ",", ["a,,c", "1,2,3"]),
    6: ("open.csv", ",", ["a,b", '1,"never closed', "2,3"]),
    7: ("bad count.csv", "|", ["a|b", "1|2|3", ""]),
    8: ("header only.csv", ",", ['"x,y",z']),
    9: ("export.v2", ",", ["k,v", 'a"b,c"d,e']),
    10: ("first field empty.csv", ",", ["a,b,c", ",x,y", ",,", "x,,\r\r"]),
    11: ("first name empty.csv", ",", [",b", ",2"]),
    12: ("/in/.csv", ",", ["a,b", "7,8"]),
}


def _rows():
    out = []
    for u, (path, d, lines) in FILES.items():
        for i, line in enumerate(lines, start=1):
            out.append((u, path, d, i, line))
    return out


def test_records_match_reference_reading(spark):
    lines = spark.createDataFrame(_rows(), SCHEMA)
    got = {(r.upload_id, r.record_no): (r.line_no, None if r.fields is None else list(r.fields))
           for r in up.records(lines).collect()}
    want = {}
    for u, (_, d, text, lns) in files(_rows()).items():
        for k, rec in enumerate(parse(text, d, lns), start=1):
            want[(u, k)] = rec
    assert got == want
    assert got[(1, 2)] == (2, ["1", "Smith, J", 'said "hi"'])
    assert got[(1, 3)] == (3, ["2", None, ""])
    assert got[(1, 4)] == (4, ["3", "two\r\nlines", "x"])
    assert got[(9, 2)] == (2, ["ab,cd", "e"])
    assert got[(10, 2)] == (2, [None, "x", "y"]) and got[(10, 3)] == (3, [None, None, None])
    assert got[(11, 1)] == (1, [None, "b"])


def test_table_names(spark):
    lines = spark.createDataFrame(_rows(), SCHEMA)
    names = {r.upload_id: r.table_name for r in up.table_names(lines).collect()}
    assert names[1] == "_2024_Sales_v1_final"
    assert names[2] == "a" and names[9] == "export"


def test_import_status(spark, tmp_dir):
    lines = spark.createDataFrame(_rows(), SCHEMA)
    status = {r.upload_id: (r.status, r.error, r.columns, r.rows)
              for r in upload_jobs.import_uploads(spark, lines, tmp_dir).collect()}
    assert status[1] == ("ok", None, 3, 3)
    assert status[2] == ("ok", None, 2, 2)
    assert status[3] == ("failed", "table_exists", None, None)
    assert status[4][1] == "duplicate_column"
    assert status[5][1] == "empty_column"
    assert status[6][1] == "unterminated_quote"
    assert status[7][1] == "field_count"
    assert status[8] == ("ok", None, 2, 0)
    assert status[11][1] == "empty_column"
    nameless = spark.read.parquet(up.table_path(f"{tmp_dir}/tables", ""))
    assert [tuple(r) for r in nameless.collect()] == [("7", "8")]
    assert spark.read.parquet(up.table_path(f"{tmp_dir}/tables", "header_only")).columns == ["x,y", "z"]
    table = spark.read.parquet(up.table_path(f"{tmp_dir}/tables", "_2024_Sales_v1_final"))
    assert table.columns == ["id", "name", "note"]
    assert sorted(table.collect()) == sorted([("1", "Smith, J", 'said "hi"'), ("2", None, ""),
                                              ("3", "two\r\nlines", "x")])


def test_bad_records(spark):
    lines = spark.createDataFrame(_rows(), SCHEMA)
    bad = {(r.upload_id, r.line_no): (r.reason, r.fields) for r in up.bad_records(up.records(lines)).collect()}
    assert bad == {(6, 2): ("unterminated_quote", None), (7, 2): ("field_count", 3),
                   (7, 3): ("field_count", 1)}


def test_text_lines_round_trip(spark, tmp_dir):
    lines = spark.createDataFrame(_rows(), SCHEMA)
    up.write_text_files(lines, f"{tmp_dir}/files")
    back = up.read_text_lines(spark, f"{tmp_dir}/files").select("upload_id", "line_no", "line")
    want = sorted((u, i, l.removesuffix("\r")) for u, _, _, i, l in _rows())
    got = sorted((int(r.upload_id), r.line_no, r.line) for r in back.collect())
    assert got == want


def test_records_on_odd_tables(spark, odd):
    path = f"{odd}/upload_lines.parquet"
    rows = duckdb.sql(f"SELECT upload_id, path, delimiter, line_no, line FROM '{path}'").fetchall()
    want = {}
    for u, (_, d, text, lns) in files(rows).items():
        for k, rec in enumerate(parse(text, d, lns), start=1):
            want[(u, k)] = rec
    got = {(r.upload_id, r.record_no): (r.line_no, None if r.fields is None else list(r.fields))
           for r in up.records(spark.read.parquet(path)).collect()}
    assert got == want


def test_import_csv_files_from_storage(spark, tmp_dir):
    # Made-up CSV files for the test.
    with open(f"{tmp_dir}/2024 Sales-v1.final.csv", "w", newline="") as f:
        f.write('id,note\n1,"a, b"\n2,\n3,""\n')
    with open(f"{tmp_dir}/bad.csv", "w", newline="") as f:
        f.write("a,A\n1,2\n")
    status = {r.table_name: (r.status, r.error, r.rows) for r in upload_jobs.import_csv_files(
        spark, [f"{tmp_dir}/2024 Sales-v1.final.csv", f"{tmp_dir}/bad.csv"], f"{tmp_dir}/out").collect()}
    assert status == {"_2024_Sales_v1_final": ("ok", None, 3), "bad": ("failed", "duplicate_column", None)}
    table = spark.read.parquet(up.table_path(f"{tmp_dir}/out/tables", "_2024_Sales_v1_final"))
    assert sorted(table.collect()) == sorted([("1", "a, b"), ("2", None), ("3", "")])


def test_cells_and_positional_rows(spark):
    lines = spark.createDataFrame(_rows(), SCHEMA)
    recs = up.records(lines)
    cells = {(r.upload_id, r.row_no, r.position): r.value
             for r in up.cells(recs, up.import_status(lines, recs)).collect()}
    assert cells[(1, 2, 2)] is None and cells[(1, 2, 3)] == ""
    assert cells[(1, 3, 2)] == "two\r\nlines"
    assert not any(u in (3, 4, 5, 6, 7, 8, 11) for u, _, _ in cells)
    three = up.positional_rows(recs, ["x", "y", "z"]).collect()
    assert sorted((r.upload_id, r.row_no) for r in three) == [
        (1, 1), (1, 2), (1, 3), (5, 1), (10, 1), (10, 2), (10, 3)]
    two = {(r.upload_id, r.row_no): (r.x, r.y) for r in up.positional_rows(recs, ["x", "y"]).collect()}
    assert two == {(2, 1): ("1", "2"), (2, 2): ("3", "4"), (3, 1): ("5", "6"), (4, 1): ("1", "2"),
                   (9, 1): ("ab,cd", "e"), (11, 1): (None, "2"), (12, 1): ("7", "8")}


def test_import_again_replace_and_keep_on_failure(spark, tmp_dir):
    # Made-up CSV files for the test.
    good, bad = f"{tmp_dir}/src/people.csv", f"{tmp_dir}/src2/people.csv"
    import os
    os.makedirs(os.path.dirname(good))
    os.makedirs(os.path.dirname(bad))
    with open(good, "w") as f:
        f.write("id,name\n1,a\n")
    with open(bad, "w") as f:
        f.write("id,name\n1,a,extra\n")
    out = f"{tmp_dir}/out"
    first = upload_jobs.import_csv_files(spark, [good], out).collect()
    assert [(r.status, r.error) for r in first] == [("ok", None)]
    again = upload_jobs.import_csv_files(spark, [good], out).collect()
    assert [(r.status, r.error) for r in again] == [("failed", "table_exists")]
    newer = f"{tmp_dir}/src3/people.csv"
    os.makedirs(os.path.dirname(newer))
    with open(newer, "w") as f:
        f.write("id,name\n2,b\n3,c\n")
    replaced = upload_jobs.import_csv_files(spark, [newer], out, replace=True).collect()
    assert [(r.status, r.rows) for r in replaced] == [("ok", 2)]
    broken = upload_jobs.import_csv_files(spark, [bad], out, replace=True).collect()
    assert [(r.status, r.error) for r in broken] == [("failed", "field_count")]
    assert sorted(map(tuple, spark.read.parquet(up.table_path(f"{out}/tables", "people")).collect())) == [("2", "b"), ("3", "c")]


def _expected_status(rows):
    from tests.csv_reference import files, parse
    import re

    def name(path):
        base = re.sub(r"^.*[/\\]", "", path)
        stem = re.sub(r"\.[^.]*$", "", base)
        safe = re.sub(r"[^A-Za-z0-9_]", "_", stem)
        return re.sub(r"^([0-9])", r"_\1", safe)

    out, imported = {}, set()
    for u, (path, d, text, lns) in sorted(files(rows).items()):
        recs = parse(text, d, lns)
        head = [h or "" for h in (recs[0][1] or [])]
        body = recs[1:]
        t = name(path)
        if t in imported:
            err = "table_exists"
        elif len({h.lower() for h in head}) < len(head):
            err = "duplicate_column"
        elif "" in head:
            err = "empty_column"
        elif any(f is None for _, f in recs):
            err = "unterminated_quote"
        elif any(len(f) != len(head) for _, f in body):
            err = "field_count"
        else:
            err = None
            imported.add(t)
        out[u] = (t, "failed" if err else "ok", err, None if err else len(head), None if err else len(body))
    return out


def test_import_status_matches_reference_reading(spark, odd, medium):
    for folder in (odd, medium):
        path = f"{folder}/upload_lines.parquet"
        rows = duckdb.sql(f"SELECT upload_id, path, delimiter, line_no, line FROM '{path}'").fetchall()
        lines = spark.read.parquet(path)
        recs = up.records(lines)
        got = {r.upload_id: (r.table_name, r.status, r.error, r.columns, r.rows)
               for r in up.import_status(lines, recs).collect()}
        assert got == _expected_status(rows)


def test_named_import_replaces_by_name(spark, tmp_dir):
    # Made-up uploads for the test: a replacement, a failed newer file, names apart in case only, no name.
    files_in = [("/in/A b.csv", ["x,y", "1,2"]), ("C:\\up\\A b.csv", ["z", "3", "4"]), ("a b.csv", ["x", "5"]),
                ("/other/a b.csv", ["x", "6,7"]), ("/in/", ["x", "8"]), ("é.csv", ["only"])]
    rows = [(u, path, ",", i, line) for u, (path, lines) in enumerate(files_in, 1)
            for i, line in enumerate(lines, 1)]
    lines = spark.createDataFrame(rows, SCHEMA)
    want = [("A b.csv", 2, 1, 2), ("a b.csv", 3, 1, 1), ("é.csv", 6, 1, 0)]
    for _ in range(2):
        assert sorted(map(tuple, upload_jobs.import_named(spark, lines, tmp_dir).collect())) == want
    newer = spark.createDataFrame([(9, "a b.csv", ",", 1, "n"), (9, "a b.csv", ",", 2, "v")], SCHEMA)
    got = sorted(map(tuple, upload_jobs.import_named(spark, newer, tmp_dir).collect()))
    assert got == [want[0], ("a b.csv", 9, 1, 1), want[2]]
    folder = up.table_path(f"{tmp_dir}/tables", hashlib.sha256(b"A b.csv").hexdigest())
    assert sorted(r.z for r in spark.read.parquet(folder).collect()) == ["3", "4"]


def test_write_modes(spark, tmp_dir):
    # Made-up uploads: three of one name, the last with another header, one without rows and a broken one.
    texts = {1: ("a.csv", ["x,y", "1,2", "3,4"]), 2: ("a.csv", ["x,y", "5,6"]), 3: ("a.csv", ["z", "7", "8", "9"]),
             4: ("b.csv", ["x,y"]), 5: ("b.csv", ["x,x", "1,2"])}
    lines = spark.createDataFrame([(u, path, ",", i, line) for u, (path, text) in texts.items()
                                   for i, line in enumerate(text, start=1)], SCHEMA)
    name = {r.path: r.table_name for r in up.table_names(lines).collect()}
    a, b = name["a.csv"], name["b.csv"]
    want = {(None, n, f"drop_{mode}", "dropped", None) for n in (a, b) for mode in ("create", "create_if_absent", "replace")}
    for mode, again in (("create", "table_exists"), ("create_if_absent", "skipped")):
        want |= {(1, a, mode, "created", 2), (2, a, mode, again, 2), (3, a, mode, again, 2), (4, b, mode, "created", 0)}
    want |= {(1, a, "replace", "created", 2), (2, a, "replace", "replaced", 1), (3, a, "replace", "replaced", 3),
             (4, b, "replace", "created", 0)}
    got = [tuple(r) for r in upload_jobs.write_modes(spark, lines).collect()]
    assert len(got) == len(want) and set(got) == want

    recs = up.records(lines)
    upload_jobs.write_mode_tables(recs, upload_jobs.mode_steps(up.upload_summary(recs)), tmp_dir)
    for mode, rows in (("create", [("1", "2"), ("3", "4")]), ("create_if_absent", [("1", "2"), ("3", "4")]),
                       ("replace", [("7",), ("8",), ("9",)])):
        table = spark.read.parquet(up.table_path(tmp_dir, f"{mode}__{a}"))
        assert sorted(map(tuple, table.collect())) == rows
        assert spark.read.parquet(up.table_path(tmp_dir, f"{mode}__{b}")).columns == ["x", "y"]


def test_tables_are_written_in_one_pass_over_the_records(spark, tmp_dir):
    # Made-up uploads with three headers, and one without rows.
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    schema = "upload_id bigint, record_no bigint, fields array<string>"
    recs = spark.createDataFrame([(u, n, [f"{u}{n}"] * u) for u in (1, 2, 3) for n in (1, 2, 3)] + [(4, 1, ["a"])], schema)
    heads = [(u, f"t{u}", ["a", "b", "c"][:u], 2) for u in (1, 2, 3)] + [(4, "t4", ["a"], 0)]
    imported = spark.createDataFrame(heads, "upload_id bigint, table_name string, header array<string>, rows bigint")
    up.write_tables(recs.mapInArrow(count, schema), imported, tmp_dir)
    assert read.value == 10
    for u, name, header, rows in heads:
        table = spark.read.parquet(up.table_path(tmp_dir, name))
        assert table.columns == header
        assert sorted(map(tuple, table.collect())) == [(f"{u}{n}",) * u for n in (2, 3)][:rows]
