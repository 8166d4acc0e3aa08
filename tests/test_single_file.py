"""One file written by many tasks holds all lines in order."""

from __future__ import annotations

import os

import pytest

from normalform.sources.single_file import write_single_file


@pytest.mark.parametrize("scheme", ["file:", ""])
def test_lines_keep_their_order_in_one_file(spark, tmp_dir, scheme):
    # Made-up lines of many lengths; some partitions have no rows.
    lines = spark.range(0, 2000, 1, 7).selectExpr("repeat('é', id % 50) || id as value", "id").where("id % 3 = 0 and id > 500")
    write_single_file(lines, f"{scheme}{tmp_dir}/out")
    files = [n for n in os.listdir(f"{tmp_dir}/out") if n.startswith("part-")]
    assert len(files) == 1
    with open(f"{tmp_dir}/out/{files[0]}", encoding="utf-8") as file:
        assert file.read() == "".join(f"{'é' * (k % 50)}{k}\n" for k in range(501, 2000, 3))
    assert spark.read.text(f"{scheme}{tmp_dir}/out").count() == 500
