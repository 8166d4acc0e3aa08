"""The rental database: loaded whole, loaded again, and refused when a key is broken."""

from __future__ import annotations

import pytest

from normalform.operators.checks import ConstraintViolation
from normalform.plans import rental_database as db
from normalform.plans.rental_database_sql import RENTAL_DATABASE_LOAD_SQL
from normalform.sources.csv_files import read_csv_declared
from normalform.sources.tables import committed_versions, read_committed
from tests.oracle import assert_same, duck

INPUTS = ("movie_file", "renters", "rentals")


def _inputs(spark, folder):
    return [spark.read.parquet(f"{folder}/{name}.parquet") for name in INPUTS]


def test_counts_match_reference(spark, odd):
    assert_same(db.rental_database_load(spark, odd), duck(odd), RENTAL_DATABASE_LOAD_SQL)


def test_second_run_gives_the_same_tables(spark, small, tmp_dir):
    inputs = _inputs(spark, small)
    for _ in range(2):
        db.load_database(spark, *inputs, tmp_dir)
    assert committed_versions(spark, tmp_dir, "v") == [1, 2]
    names = [*db.PRIMARY_KEYS, db.REPORT]
    first, second = (read_committed(spark, f"{tmp_dir}/v{n}", names) for n in (1, 2))
    for name in names:
        assert first[name].count() == second[name].count() > 0
        assert first[name].exceptAll(second[name]).isEmpty()
    exported = read_csv_declared(spark, f"{tmp_dir}/v2/*/{db.REPORT}_csv", second[db.REPORT].columns)
    assert exported.count() == second[db.REPORT].count()


def test_nothing_is_published_when_a_key_repeats(spark, small, tmp_dir):
    movie_file, renters, rentals = _inputs(spark, small)
    with pytest.raises(ConstraintViolation, match="customers"):
        db.load_database(spark, movie_file, renters.unionAll(renters), rentals, tmp_dir)
    assert committed_versions(spark, tmp_dir, "v") == []


def test_missing_references_are_found(spark, small, tmp_dir):
    db.load_database(spark, *_inputs(spark, small), tmp_dir)
    tables = read_committed(spark, f"{tmp_dir}/v1", list(db.PRIMARY_KEYS))
    db.check_references(tables)
    for _, column, parent in db.FOREIGN_KEYS:
        with pytest.raises(ConstraintViolation, match=f"missing_{column}"):
            db.check_references({**tables, parent: tables[parent].limit(0)})


def test_partitions_follow_the_rows(spark, small, tmp_dir, monkeypatch):
    monkeypatch.setattr(db, "ROWS_PER_PARTITION", 100)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    db.load_database(spark, *_inputs(spark, small), tmp_dir)
    rentals = read_committed(spark, f"{tmp_dir}/v1", ["rentals"])["rentals"]
    assert len(rentals.inputFiles()) > 2 * int(before)
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
