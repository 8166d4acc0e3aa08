"""The impact of deletions, counted row by row."""

from __future__ import annotations

from collections import Counter

from normalform.plans.catalog_jobs import delete_impact
from normalform.plans.model import RentalTables


def test_impact_equals_counting_row_by_row(spark, odd):
    tables = RentalTables.from_folder(spark, odd)
    movies = {r.movie_id for r in tables.movies.collect()}
    genre_links = [r for r in tables.movie_genres.collect() if r.movie_id in movies]
    director_links = [r for r in tables.movie_directors.collect() if r.movie_id in movies]
    rentals = tables.loaded_rentals.collect()
    links = {"movies": Counter(r.movie_id for r in genre_links + director_links),
             "genres": Counter(r.genre_id for r in genre_links), "directors": Counter(r.director_id for r in director_links)}
    uses = {"movies": Counter(r.movie_id for r in rentals), "customers": Counter(r.customer_id for r in rentals)}
    ids = {"movies": movies, "genres": {r.genre_id for r in tables.genres.collect()},
           "directors": {r.director_id for r in tables.directors.collect()},
           "customers": {r.customer_id for r in tables.customers.collect()}}
    expected = {(name, i, links.get(name, {}).get(i, 0), uses.get(name, {}).get(i, 0), not uses.get(name, {}).get(i, 0))
                for name, rows in ids.items() for i in rows}
    found = [tuple(r) for r in delete_impact(spark, odd).collect()]
    assert len(found) == len(expected) and set(found) == expected
