"""Dependencies, odd formats and similar names against plain searches."""

from __future__ import annotations

import os
import re
import unicodedata
from collections import Counter
from glob import glob
from itertools import combinations

import numpy as np
from normalform.operators.formats import odd_formats
from normalform.operators.spellings import similar_names


def plain_format(value, coarse):
    out = "".join("a" if unicodedata.category(c)[0] in "LM" else "9" if c in "0123456789" else c for c in value)
    out = re.sub("a( a)+", "a", re.sub("a+", "a", out))
    return re.sub("9+", "9", out) if coarse else out


def plain_odd(values):
    chosen = []
    for coarse in (False, True):
        counts = Counter(plain_format(v, coarse) for v in values)
        usual, covered = set(), 0
        for pattern, n in sorted(counts.items(), key=lambda p: (-p[1], p[0])):
            if covered * 100 < 95 * len(values):
                usual.add(pattern)
                covered += n
        chosen.append((usual, {p: n for p, n in counts.items() if p not in usual}))
    return chosen[0][1] if len(chosen[0][0]) <= len(chosen[1][0]) else chosen[1][1]


def test_odd_formats_of_real_columns(spark, small):
    tables = {n: spark.read.parquet(f"{small}/{n}.parquet") for n in ("movie_file", "customer_file")}
    expected = set()
    for name, table in tables.items():
        rows = table.collect()
        for k, column in enumerate(table.columns):
            values = [r[k] for r in rows if r[k] is not None]
            expected |= {(name, column, p, n) for p, n in plain_odd(values).items()}
    assert {tuple(r) for r in odd_formats(tables).collect()} == expected
    # Made-up dates: one written the other way round.
    dates = spark.createDataFrame([("2024-01-02",)] * 60 + [("02-01-2024",), (None,)], "day string")
    assert [tuple(r) for r in odd_formats({"t": dates}).collect()] == [("t", "day", "99-99-9999", 1)]


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_similar_names_equal_all_comparisons(spark):
    # Made-up names, short and long, each with a few copies that differ by up to three edits.
    rng = np.random.default_rng(7)
    names = {"", "é", "ab", "ba"}
    for k in range(60):
        name = [chr(97 + int(c)) for c in rng.integers(0, 5, [4, 9, 39, 41, 43, 90][k % 6])]
        for edits in range(4):
            copy = list(name)
            for _ in range(edits):
                at = int(rng.integers(0, len(copy)))
                copy[at:at + int(rng.integers(0, 2))] = ["", "é", "𝒜"][int(rng.integers(0, 3))]
            names.add("".join(copy))
    expected = {(a, b, distance(a, b)) for a, b in combinations(sorted(names), 2)
                if abs(len(a) - len(b)) <= 2 and distance(a, b) <= 2}
    frame = spark.createDataFrame([(n,) for n in [*names, *names, None]], "name string")
    assert {tuple(r) for r in similar_names(frame).collect()} == expected
