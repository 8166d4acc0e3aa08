"""A CSV file read in many small byte ranges against a reading character by character."""

from __future__ import annotations

import random

import pytest

from normalform.sources.large_csv import import_large_csv
from tests.csv_reference import parse


def invented(rng, n):
    """Made-up records with quotes, line breaks, delimiters, empty and missing values."""
    pieces = ["a", "\n", '"', ",", "é", " ", "\r", "\n\n", "long " * 9]
    lines = ['id,"odd\nname",text']
    for k in range(n):
        values = []
        for _ in range(2):
            value = "".join(rng.choices(pieces, k=rng.choice([0, 1, 3, 12])))
            quoted = '"' + value.replace('"', '""') + '"'
            values.append(rng.choice(["", quoted]))
        lines.append(f"{k},{values[0]},{values[1]}")
    return "\n".join(lines) + "\n"


@pytest.mark.parametrize("size", ["300", "100000"])
def test_ranges_of_any_size_give_the_same_records(spark, tmp_dir, size):
    text = invented(random.Random(int(size)), 150)
    with open(f"{tmp_dir}/file.csv", "w", encoding="utf-8", newline="") as file:
        file.write(text)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    try:
        table = import_large_csv(spark, f"{tmp_dir}/file.csv", f"{tmp_dir}/out")
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    expected = parse(text[:-1], ",", range(1, text.count("\n") + 1))
    assert table.columns == ["record_no", "first_line", *expected[0][1]]
    assert [tuple(r) for r in table.orderBy("record_no").collect()] == [
        (k, first, *fields) for k, (first, fields) in enumerate(expected[1:], 1)]


@pytest.mark.parametrize("text", ['a,b\n1,2\n3\n', 'a,b\n1,"2\n'])
def test_a_broken_record_fails_the_import(spark, tmp_dir, text):
    with open(f"{tmp_dir}/file.csv", "w", encoding="utf-8") as file:
        file.write(text)
    with pytest.raises(Exception, match="line 3 does not have 2 fields|inside a quoted field"):
        import_large_csv(spark, f"{tmp_dir}/file.csv", f"{tmp_dir}/out")
