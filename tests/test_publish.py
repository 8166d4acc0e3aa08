"""Report publishing, reruns and retirement: views, CSV round trips, stable ids, cascades."""

from __future__ import annotations

import datetime
import glob

from pyspark.sql import functions as F

from normalform.plans import catalog, catalog_load, publish
from normalform.sources.csv_files import export_csv, read_csv_declared
from normalform.sources.tables import read_committed

TEXT = "a string, b string, c string"


def test_csv_round_trip_keeps_every_value(spark, tmp_dir):
    # Made-up values for the test: NULL, empty, quotes, delimiters, line breaks, padding.
    rows = [(None, "", 'a"b'), (" pad ", "x,y", "l1\nl2"), ("\r\nz", '""', "plain"), ("é", "\t", None)]
    df = spark.createDataFrame(rows, TEXT)
    export_csv(df, f"{tmp_dir}/out")
    back = read_csv_declared(spark, f"{tmp_dir}/out", ["a", "b", "c"])
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)
    files = glob.glob(f"{tmp_dir}/out/**/part-*", recursive=True)
    texts = [open(p, newline="", encoding="utf-8").read() for p in files]
    assert texts and all(t.startswith("a,b,c\n") for t in texts)
    text = "".join(texts)
    assert '"a""b"' in text and ',"",' in text and '" pad "' in text


def test_csv_export_writes_partitions_where_they_lie(spark, tmp_dir):
    export_csv(spark.range(0, 90, 1, 3), f"{tmp_dir}/out")
    texts = [open(p, encoding="utf-8").read() for p in glob.glob(f"{tmp_dir}/out/**/part-*", recursive=True)]
    assert sorted(t.count("\n") for t in texts) == [1, 31, 31, 31]
    assert all(t.startswith("id\n") and t.count("id") == 1 for t in texts)


def test_csv_export_of_no_rows_has_a_header(spark, tmp_dir):
    export_csv(spark.range(0), f"{tmp_dir}/out")
    assert spark.read.text(f"{tmp_dir}/out").collect() == [("id",)]
    export_csv(spark.range(0, 9, 1, 3), f"{tmp_dir}/one", single_file=True)
    (path,) = glob.glob(f"{tmp_dir}/one/part-*")
    assert open(path, encoding="utf-8").read().split() == ["id", *"012345678"]


def test_view_can_be_defined_twice(spark, medium):
    first = publish.rental_report_view(spark, medium).count()
    again = publish.rental_report_view(spark, medium).count()
    assert first == again > 0


def test_catalog_rerun_keeps_tables_and_ids(spark, odd, tmp_dir):
    raw = spark.read.parquet(f"{odd}/movie_file.parquet")
    one = {r.table_name: r.rows for r in catalog_load.normalize_catalog(spark, raw, tmp_dir).collect()}
    two = {r.table_name: r.rows for r in catalog_load.normalize_catalog(spark, raw, tmp_dir).collect()}
    assert one == two
    for t in ["genres", "directors"]:
        v1 = read_committed(spark, f"{tmp_dir}/v1", [t])[t].collect()
        v2 = read_committed(spark, f"{tmp_dir}/v2", [t])[t].collect()
        assert sorted(map(tuple, v1)) == sorted(map(tuple, v2))


def test_refresh_keeps_old_ids_and_repeat_adds_nothing(spark, odd, tmp_dir):
    raw = spark.read.parquet(f"{odd}/movie_file.parquet")
    first = raw.where(F.col("lastupdated") < "2015-01-01")
    once = catalog_load.incremental_dimensions(spark, [first, raw], f"{tmp_dir}/a")
    twice = catalog_load.incremental_dimensions(spark, [first, raw, raw], f"{tmp_dir}/b")
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    early = {r.name: r.genre_id for r in catalog.genre_dimension(first).collect()}
    later = {r.name: r.id for r in once.where("dimension = 'genre'").collect()}
    assert all(later[n] == i for n, i in early.items())
    assert sorted(later) == sorted(r.name for r in catalog.genre_dimension(raw).collect())


def test_cascade_keeps_rented_movies(spark):
    cols = "movie_id string, title string, year string, rating string, runtime string, genre string, " \
           "released string, director string"
    raw = spark.createDataFrame([("1", "Old", "1920", None, None, "A", None, "D"),
                                 ("2", "Old rented", "1925", None, None, "A", None, "D"),
                                 ("3", "New", "1990", None, None, "B", None, "E")], cols)
    from normalform.plans.model import RentalTables
    renters = spark.createDataFrame([(7, "R", None, 30, None, None)],
                                    "customer_id bigint, customer_name string, gender string, age int, "
                                    "phone string, email string")
    day = datetime.date(2025, 1, 1)
    events = spark.createDataFrame([(7, 2, day, None, datetime.datetime(2025, 1, 1))],
                                   "customer_id bigint, movie_id bigint, rental_date date, return_date date, "
                                   "recorded_at timestamp_ntz")
    tables = RentalTables(movie_file=raw, renters=renters, rental_events=events)
    movies, blocked, links = catalog_load.retire_movies(tables)
    assert sorted(r.movie_id for r in movies.collect()) == [2, 3]
    assert [(r.movie_id, r.rentals) for r in blocked.collect()] == [(2, 1)]
    assert sorted((r.link, r.movie_id) for r in links.collect()) == [
        ("director", 2), ("director", 3), ("genre", 2), ("genre", 3)]
