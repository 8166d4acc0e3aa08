"""Previous and next rows per key when one key holds most rows and spans partitions."""

from __future__ import annotations

from pyspark.sql import functions as F

from normalform.operators.ordered import neighbours


def test_neighbours_match_plain_lag_and_lead(spark):
    rows = [("hot", i, f"v{i}") for i in range(0, 3000, 3)]
    rows += [("cold", i, f"c{i}") for i in (5, 1, 9)]
    rows += [(None, 7, "n"), ("solo", 4, "s")]
    df = spark.createDataFrame(rows, "k string, o long, v string")
    got = neighbours(df, "k", "o", F.col("v"), prev_col="p", next_col="n", partitions=7)
    result = {(r.k, r.o): (r.p, r.n) for r in got.collect()}
    want = {}
    by_key = {}
    for k, o, v in rows:
        by_key.setdefault(k, []).append((o, v))
    for k, items in by_key.items():
        items.sort()
        for i, (o, v) in enumerate(items):
            if k is None:
                want[(k, o)] = (None, None)
                continue
            want[(k, o)] = (items[i - 1][1] if i > 0 else None,
                            items[i + 1][1] if i + 1 < len(items) else None)
    assert result == want
