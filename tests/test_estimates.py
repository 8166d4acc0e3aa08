"""Approximate and learned jobs, checked against exact answers and held-out data."""

from __future__ import annotations

import itertools
import math
import re

import duckdb
import numpy as np
import pytest

from normalform.operators.similarity import similar_pairs


def test_near_duplicate_plots_against_all_pairs(spark, odd):
    rows = duckdb.sql(f"SELECT movie_id, fullplot FROM '{odd}/movie_file.parquet' "
                      "WHERE movie_id IS NOT NULL AND fullplot IS NOT NULL").fetchall()
    sets = {}
    for mid, text in rows:
        sets.setdefault(mid, []).append(frozenset(w for w in re.split(r"\s+", text.lower()) if w))
    exact = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        exact[(a, b)] = max((len(x & y) / len(x | y)) if (x | y) else 1.0 for x in sets[a] for y in sets[b])
    raw = spark.read.parquet(f"{odd}/movie_file.parquet")
    got = {(r.a, r.b): r.similarity for r in similar_pairs(raw, "movie_id", "fullplot", 0.9).collect()}
    assert {k for k, v in exact.items() if v >= 0.95} <= set(got)
    assert all(exact[k] >= 0.85 and abs(v - exact[k]) <= 0.05 * exact[k] for k, v in got.items())
