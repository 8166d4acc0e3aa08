"""Reference SQL (DuckDB) for the catalog load jobs."""

from normalform.plans.catalog_sql import CATALOG_CTES, DIRECTORS_CTE, GENRES_CTE
from normalform.plans.rentals_sql import RENTAL_CTES

_RETIRE = """
targets AS (SELECT movie_id FROM movies WHERE year IS NOT NULL AND year < 1930),
blocked AS (SELECT t.movie_id, count(*) AS rentals FROM targets t
            JOIN loaded_rentals r ON r.movie_id = t.movie_id GROUP BY t.movie_id),
deleted AS (SELECT movie_id FROM targets WHERE movie_id NOT IN (SELECT movie_id FROM blocked))"""

MOVIE_DELETE_BLOCKERS_SQL = f"WITH {RENTAL_CTES}, {_RETIRE} SELECT movie_id, rentals FROM blocked"

MOVIE_DELETE_CASCADE_SQL = f"""
WITH {RENTAL_CTES}, {_RETIRE}
SELECT 'genre' AS link, movie_id, genre_id AS linked_id FROM movie_genres
  WHERE movie_id IN (SELECT movie_id FROM movies) AND movie_id NOT IN (SELECT movie_id FROM deleted)
UNION ALL
SELECT 'director', movie_id, director_id FROM movie_directors
  WHERE movie_id IN (SELECT movie_id FROM movies) AND movie_id NOT IN (SELECT movie_id FROM deleted)
"""

MOVIE_CATALOG_3NF_SQL = f"""
WITH {CATALOG_CTES},
orphans AS (
  SELECT movie_id FROM movie_genres WHERE movie_id NOT IN (SELECT movie_id FROM movies)
  UNION ALL SELECT movie_id FROM movie_directors WHERE movie_id NOT IN (SELECT movie_id FROM movies))
SELECT 'movies' AS table_name, count(*) AS rows FROM movies
UNION ALL SELECT 'genres', count(*) FROM genres
UNION ALL SELECT 'directors', count(*) FROM directors
UNION ALL SELECT 'movie_genres', count(*) FROM movie_genres WHERE movie_id IN (SELECT movie_id FROM movies)
UNION ALL SELECT 'movie_directors', count(*) FROM movie_directors WHERE movie_id IN (SELECT movie_id FROM movies)
UNION ALL SELECT 'rejected_rows', count(*) FROM (SELECT DISTINCT * EXCLUDE (mid, yr, rd, fails) FROM mf_ok WHERE fails)
UNION ALL SELECT 'orphan_links', count(*) FROM orphans
"""

_FIRST = "movie_file_first AS (SELECT * FROM movie_file WHERE lastupdated IS NOT NULL AND lastupdated < '2015-01-01')"


def _refresh(dim: str, cte: str, col: str) -> str:
    first = cte.replace("FROM movie_file,", "FROM movie_file_first,").replace(f"{dim} AS (", f"{dim}_1 AS (")
    return f"""{first},
{cte},
{dim}_2 AS (
  SELECT name, {col} AS id FROM {dim}_1
  UNION ALL
  SELECT name, (SELECT coalesce(max({col}), 0) FROM {dim}_1) + row_number() OVER (ORDER BY name) AS id
  FROM {dim} WHERE name NOT IN (SELECT name FROM {dim}_1)
)"""


CATALOG_INCREMENTAL_REFRESH_SQL = f"""
WITH {_FIRST}, {_refresh('genres', GENRES_CTE, 'genre_id')}, {_refresh('directors', DIRECTORS_CTE, 'director_id')}
SELECT 'genre' AS dimension, name, CAST(id AS BIGINT) AS id FROM genres_2
UNION ALL SELECT 'director', name, CAST(id AS BIGINT) FROM directors_2
"""
