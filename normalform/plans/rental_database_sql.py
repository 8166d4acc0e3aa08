"""Reference SQL (DuckDB) for loading the whole rental database."""

from normalform.plans.rentals_sql import RENTAL_CTES

RENTAL_DATABASE_LOAD_SQL = f"""
WITH {RENTAL_CTES},
report AS (
  SELECT DISTINCT r.movie_id, md.director_id, c.customer_name, c.age, r.rental_date, r.return_date
  FROM loaded_rentals r JOIN customers c ON c.customer_id = r.customer_id
  JOIN movies m ON m.movie_id = r.movie_id JOIN movie_directors md ON md.movie_id = r.movie_id
  JOIN movie_genres mg ON mg.movie_id = r.movie_id),
genre_orphans AS (SELECT * FROM movie_genres WHERE movie_id NOT IN (SELECT movie_id FROM movies)),
director_orphans AS (SELECT * FROM movie_directors WHERE movie_id NOT IN (SELECT movie_id FROM movies))
SELECT 'customers' AS table_name, (SELECT count(*) FROM customers) AS loaded,
       (SELECT count(*) FROM renters) - (SELECT count(*) FROM customers) AS quarantined
UNION ALL SELECT 'movies', (SELECT count(*) FROM movies),
  (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (mid, yr, rd, fails) FROM mf_ok WHERE fails))
UNION ALL SELECT 'genres', (SELECT count(*) FROM genres), 0
UNION ALL SELECT 'directors', (SELECT count(*) FROM directors), 0
UNION ALL SELECT 'movie_genres', (SELECT count(*) FROM movie_genres) - (SELECT count(*) FROM genre_orphans),
  (SELECT count(*) FROM genre_orphans)
UNION ALL SELECT 'movie_directors', (SELECT count(*) FROM movie_directors) - (SELECT count(*) FROM director_orphans),
  (SELECT count(*) FROM director_orphans)
UNION ALL SELECT 'rentals', (SELECT count(*) FROM loaded_rentals),
  (SELECT count(*) FROM tagged_rentals WHERE missing IS NOT NULL)
UNION ALL SELECT 'customer_view_rentals', (SELECT count(*) FROM report), 0
"""
