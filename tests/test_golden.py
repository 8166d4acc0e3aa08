"""A small invented rental shop: its catalog is normalized, its rentals are loaded and reported."""

from __future__ import annotations

import datetime

from normalform.plans import catalog, rentals

FIELDS = "movie_id string, title string, year string, rating string, runtime string, genre string, " \
         "released string, director string"
# Made-up films: a padded genre, a repeated one, two directors in one cell, no genre, no director, no title.
CATALOG = [
    ("10", "Glass Harbour", "2001", "PG", "95 min", "Drama, Crime", "2001-03-04", "Ida Voss"),
    ("20", "The Ninth Ferry", "2004", None, "80 min", "Crime,Crime, Sea ", None, "Ida Voss, Tom Abel"),
    ("30", "Low Tide", "2010", None, None, None, "2010-12-31", "Tom Abel"),
    ("40", "Salt", "2011", None, None, "Sea", None, None),
    ("50", None, "2012", None, None, "Lost", None, "Tom Abel"),
]
# Made-up customers and rentals: one still open, one of a film without a genre, two that point at nothing.
CUSTOMERS = [(1, "Mara Lund", 33), (2, "Otto Finn", None)]
RENTALS = [(1, 10, 2, 9), (2, 10, 3, None), (1, 30, 5, 6), (1, 99, 5, 6), (7, 10, 5, 6)]


def _day(number):
    return number and datetime.date(2024, 5, number)


def _shop(spark):
    raw = spark.createDataFrame(CATALOG, FIELDS)
    customers = spark.createDataFrame(
        [(i, name, None, age, None, None) for i, name, age in CUSTOMERS],
        "customer_id bigint, customer_name string, gender string, age int, phone string, email string")
    events = spark.createDataFrame(
        [(c, m, _day(begin), _day(end), datetime.datetime(2024, 5, begin)) for c, m, begin, end in RENTALS],
        "customer_id bigint, movie_id bigint, rental_date date, return_date date, recorded_at timestamp_ntz")
    return raw, customers, events


def test_catalog_in_normal_form(spark):
    raw, _, _ = _shop(spark)
    genres, directors = catalog.genre_dimension(raw), catalog.director_dimension(raw)
    assert [(r.genre_id, r.name) for r in genres.orderBy("genre_id").collect()] == [
        (1, "Crime"), (2, "Drama"), (3, "Lost"), (4, "Sea")]
    assert [r.name for r in directors.orderBy("director_id").collect()] == ["Ida Voss", "Tom Abel"]
    assert sorted(r.movie_id for r in catalog.movie_entity(raw).collect()) == [10, 20, 30, 40]
    links = catalog.genre_links(raw, genres).join(genres, "genre_id")
    assert sorted((r.movie_id, r.name) for r in links.collect()) == [
        (10, "Crime"), (10, "Drama"), (20, "Crime"), (20, "Sea"), (40, "Sea"), (50, "Lost")]
    for match, expected in (("whole", [(10, 1), (30, 2), (50, 2)]), ("token", [(10, 1), (20, 1), (20, 2), (30, 2), (50, 2)])):
        assert sorted(map(tuple, catalog.director_links(raw, directors, match).collect())) == expected


def test_rentals_loaded_and_reported(spark):
    raw, customers, events = _shop(spark)
    movies, genres, directors = catalog.movie_entity(raw), catalog.genre_dimension(raw), catalog.director_dimension(raw)
    orphans = rentals.rental_orphans(events, customers, movies)
    assert sorted((r.movie_id, r.missing) for r in orphans.collect()) == [(10, "customer"), (99, "movie")]
    loaded = rentals.rental_load(events, customers, movies)
    report = rentals.rental_report(movies, catalog.director_links(raw, directors), directors, loaded,
                                   customers, catalog.genre_links(raw, genres), genres)
    found = {(r.movie_title, r.customer_name, r.director_name, r.age, r.genre_names, r.return_date) for r in report.collect()}
    assert found == {("Glass Harbour", "Mara Lund", "Ida Voss", 33, "Crime, Drama", _day(9)),
                     ("Glass Harbour", "Otto Finn", "Ida Voss", None, "Crime, Drama", None)}


def test_look_alike_rentals_repeat_genres(spark):
    raw = spark.createDataFrame([("1", "T", "2000", None, "1 min", "B,A", None, "D")],
                                "movie_id string, title string, year string, rating string, runtime string, "
                                "genre string, released string, director string")
    movies, genres, directors = catalog.movie_entity(raw), catalog.genre_dimension(raw), catalog.director_dimension(raw)
    customers = spark.createDataFrame([(1, "X", None, 30, None, None), (2, "X", None, 30, None, None)],
                                      "customer_id bigint, customer_name string, gender string, age int, "
                                      "phone string, email string")
    day = datetime.date(2025, 1, 1)
    events = spark.createDataFrame([(1, 1, day, day, datetime.datetime(2025, 1, 1)),
                                    (2, 1, day, day, datetime.datetime(2025, 1, 2))],
                                   "customer_id bigint, movie_id bigint, rental_date date, return_date date, "
                                   "recorded_at timestamp_ntz")
    loaded = rentals.rental_load(events, customers, movies)
    report = rentals.rental_report(movies, catalog.director_links(raw, directors), directors, loaded,
                                   customers, catalog.genre_links(raw, genres), genres)
    assert [r.genre_names for r in report.collect()] == ["A, A, B, B"]
