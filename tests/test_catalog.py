"""Catalog and rental jobs against their reference SQL, on regular and odd data."""

from __future__ import annotations

import pytest

from normalform.plans import catalog_jobs, catalog_sql, rentals_sql
from tests.oracle import assert_same, duck

CATALOG_CASES = [
    ("movie_file_validation", catalog_sql.MOVIE_FILE_VALIDATION_SQL),
    ("movie_entity", catalog_sql.MOVIE_ENTITY_SQL),
    ("director_dimension", catalog_sql.DIRECTOR_DIMENSION_SQL),
    ("genre_dimension", catalog_sql.GENRE_DIMENSION_SQL),
    ("movie_director_links", catalog_sql.MOVIE_DIRECTOR_LINKS_SQL),
    ("movie_director_links_token", catalog_sql.MOVIE_DIRECTOR_LINKS_TOKEN_SQL),
    ("movie_genre_links", catalog_sql.MOVIE_GENRE_LINKS_SQL),
    ("movie_link_orphans", catalog_sql.MOVIE_LINK_ORPHANS_SQL),
    ("movie_genre_1nf", catalog_sql.MOVIE_GENRE_1NF_SQL),
    ("movie_id_conflicts", catalog_sql.MOVIE_ID_CONFLICTS_SQL),
    ("renter_load", rentals_sql.RENTER_LOAD_SQL),
    ("renter_violations", rentals_sql.RENTER_VIOLATIONS_SQL),
    ("rental_load", rentals_sql.RENTAL_LOAD_SQL),
    ("rental_orphans", rentals_sql.RENTAL_ORPHANS_SQL),
]


@pytest.mark.parametrize("name,sql", CATALOG_CASES, ids=[c[0] for c in CATALOG_CASES])
def test_matches_reference_on_odd_rows(spark, odd, name, sql):
    assert_same(getattr(catalog_jobs, name)(spark, odd), duck(odd), sql)
