"""Column rules on small made-up values, including awkward ones."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from normalform.functions import (
    fit_length,
    int32_or_null,
    name_from_path,
    row_json,
    sorted_join,
    split_list,
    strict_date_or_null,
    strip_spaces,
)


def _one(spark, values, expr, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_int32_rule(spark):
    values = ["12", " 007 ", "+5", "-2147483648", "2147483648", "1.0", "m123", "", None, "0000000000012", "1 2"]
    assert _one(spark, values, int32_or_null) == [12, 7, 5, -2147483648, None, None, None, None, None, 12, None]


def test_strict_date_rule(spark):
    values = ["2019-02-03", "2019-2-3", "2019-02-30", "1999", "03-02-2019", "2019-02-03x", None]
    want = [datetime.date(2019, 2, 3), datetime.date(2019, 2, 3), None, None, None, None, None]
    assert _one(spark, values, strict_date_or_null) == want


def test_split_and_trim_keep_empty_tokens(spark):
    got = _one(spark, ["Comedy,", "", "a, b ,c", "\tx "], lambda c: F.transform(split_list(c, ","), strip_spaces))
    assert got == [["Comedy", ""], [""], ["a", "b", "c"], ["\tx"]]


def test_fit_length(spark):
    got = _one(spark, ["F ", "Male", "F", None, "ab   "], lambda c: fit_length(c, 2))
    assert got == ["F ", None, "F", None, "ab"]


def test_name_from_path(spark):
    paths = ["C:\\in\\2024 Sales-v1.final.csv", "/in/a.csv", "export.v2", "Übersicht_März.tsv", "noext"]
    assert _one(spark, paths, name_from_path) == ["_2024_Sales_v1_final", "a", "export", "_bersicht_M_rz", "noext"]


def test_row_json_keeps_nulls_and_order(spark):
    df = spark.createDataFrame([("7", None, 'say "é"\n')], "id string, city string, note string")
    got = df.select(row_json("id", "city", "note")).first()[0]
    assert got == '{"id":"7","city":null,"note":"say \\"é\\"\\n"}'


def test_sorted_join(spark):
    df = spark.createDataFrame([(["b", "", "A", "b"],), ([],)], "v array<string>")
    assert [r[0] for r in df.select(sorted_join("v")).collect()] == [", A, b, b", None]
