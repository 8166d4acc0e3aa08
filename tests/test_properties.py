"""Properties: CSV round trips of arbitrary text, and upserts that settle."""

from __future__ import annotations

import uuid

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from normalform.plans import customers as cu
from normalform.sources.csv_files import NULL_SENTINEL, export_csv, read_csv_declared

# Text with the characters that make CSV hard; the NULL sentinel is left out.
TRICKY = st.text(alphabet=st.sampled_from(list('ab ,"\n\r\té') + ["x"]), max_size=12)
CELLS = st.one_of(st.none(), TRICKY.filter(lambda s: NULL_SENTINEL not in s))


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(CELLS, CELLS), min_size=1, max_size=25))
def test_csv_round_trip(spark, tmp_dir, rows):
    path = f"{tmp_dir}/{uuid.uuid4().hex}"
    export_csv(spark.createDataFrame(rows, "a string, b string"), path)
    back = read_csv_declared(spark, path, ["a", "b"]).collect()
    assert sorted(map(tuple, back), key=repr) == sorted(rows, key=repr)


def test_upsert_twice_settles(spark, medium):
    base = spark.read.parquet(f"{medium}/customer_file.parquet")
    updates = spark.read.parquet(f"{medium}/customer_updates.parquet")
    once = cu.upsert(base, updates)
    keyed = updates.where("customer_id IS NOT NULL")
    twice = cu.upsert(once, keyed)
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)
