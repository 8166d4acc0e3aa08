"""The order of a file's columns, from its values alone."""

from __future__ import annotations

from itertools import permutations

import numpy as np

from normalform.operators.column_order import column_order, likeliest_columns


def test_assignment_equals_trying_all_orders():
    rng = np.random.default_rng(9)
    for size in (1, 2, 4, 6):
        for _ in range(40):
            scores = rng.integers(-9, 9, (size, size)).astype(float)
            total = max(sum(scores[p, c] for p, c in enumerate(order)) for order in permutations(range(size)))
            found = likeliest_columns(scores)
            assert sorted(found) == list(range(size))
            assert sum(scores[p, c] for p, c in enumerate(found)) == total


def test_exchanged_columns_are_found(spark, medium):
    known = spark.read.parquet(f"{medium}/customer_file.parquet")
    columns = known.columns
    rows = [tuple(r) for r in known.orderBy("customer_id").limit(600).collect()]
    files = [(k // 30, *row) for k, row in enumerate(rows)]
    moved = [(100 + f, row[2], row[1], row[0], row[3], *row[5:7], row[4], row[7]) for f, *row in files]
    schema = "file long, " + ", ".join(f"{c} string" for c in columns)
    blank = [(200, *[None] * 8)]
    found = column_order(spark.createDataFrame(files + moved + blank, schema), "file", known).collect()
    for row in found:
        source = [2, 1, 0, 3, 5, 6, 4, 7] if 100 <= row.file < 200 else range(8)
        assert row.column_name == columns[source[row.position - 1]]
        assert row.swapped == (row.column_name != columns[row.position - 1])
    assert len(found) == 41 * 8
