"""Merging the renter records of one person, on rows worked out by hand."""

from __future__ import annotations

import datetime

from normalform.plans.identity import merge_renters


def test_merged_renters_take_rentals_and_first_known_values(spark):
    # Made-up people for the test: 5, 3 and 9 are linked by mail and phone, 4 stands alone.
    renters = spark.createDataFrame([
        (5, "E", None, 50, "1", "x@a"), (3, None, "", None, None, " X@A "), (9, "N", "F", 9, "1", None),
        (4, None, None, None, None, "no mail")],
        "customer_id bigint, customer_name string, gender string, age int, phone string, email string")
    day, at = datetime.date(2025, 1, 1), datetime.datetime(2025, 1, 2)
    rentals = spark.createDataFrame(
        [(5, 1, day, None, at), (5, 1, day, None, at), (9, 1, day, None, at), (3, 2, day, None, at),
         (None, 1, day, None, at), (77, 1, day, None, at)],
        "customer_id bigint, movie_id bigint, rental_date date, return_date date, recorded_at timestamp_ntz")
    out = merge_renters(renters, rentals)
    got = sorted(tuple(r) for r in out["renters"].select(
        "customer_id", "records", "customer_name", "gender", "age", "phone", "email", "rentals").collect())
    assert got == [(3, 3, "E", "", 50, "1", " X@A ", 3), (4, 1, None, None, None, None, "no mail", 0)]
    assert sorted(map(tuple, out["renter_ids"].collect())) == [(3, 3), (4, 4), (5, 3), (9, 3)]
    moved = [(r.customer_id, r.movie_id) for r in out["rentals"].collect()]
    assert sorted(moved, key=repr) == sorted([(3, 1), (3, 1), (3, 2), (None, 1), (77, 1)], key=repr)
