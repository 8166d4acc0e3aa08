"""Reference SQL (DuckDB) for the catalog tables, over a view ``movie_file``."""

from normalform.plans.sql_rules import date_sql, int32_sql, rtrim_len_sql

# The catalog with its typed values and a per-row failure flag.
STAGED_CATALOG_CTE = f"""
mf AS (
  SELECT *, {int32_sql('movie_id')} AS mid, {int32_sql('year')} AS yr, {date_sql('released')} AS rd
  FROM movie_file
),
mf_ok AS (
  SELECT *, (mid IS NULL
     OR (title IS NOT NULL AND year IS NOT NULL AND yr IS NULL)
     OR (title IS NOT NULL AND released IS NOT NULL AND rd IS NULL)
     OR (title IS NOT NULL AND coalesce({rtrim_len_sql('rating')}, 0) > 50)
     OR (title IS NOT NULL AND coalesce({rtrim_len_sql('runtime')}, 0) > 40)) AS fails
  FROM mf
)"""

MOVIES_CTE = """
movies AS (
  SELECT movie_id, title, year, rating, runtime_minutes, release_date FROM (
    SELECT mid AS movie_id, title, yr AS year, rating, runtime AS runtime_minutes, rd AS release_date,
           row_number() OVER (PARTITION BY mid ORDER BY title ASC NULLS LAST, yr ASC NULLS LAST,
             rating ASC NULLS LAST, runtime ASC NULLS LAST, rd ASC NULLS LAST) AS rn
    FROM mf_ok WHERE title IS NOT NULL AND NOT fails) WHERE rn = 1
)"""

DIRECTORS_CTE = """
directors AS (
  SELECT CAST(row_number() OVER (ORDER BY name) AS BIGINT) AS director_id, name FROM (
    SELECT DISTINCT trim(t.tok, ' ') AS name
    FROM movie_file, unnest(string_split(director, ',')) AS t(tok)
    WHERE director IS NOT NULL AND director NOT IN ('', 'N/A')) x
  WHERE name NOT IN ('', 'N/A')
)"""

GENRES_CTE = """
genres AS (
  SELECT CAST(row_number() OVER (ORDER BY name) AS BIGINT) AS genre_id, name FROM (
    SELECT DISTINCT trim(t.tok, ' ') AS name
    FROM movie_file, unnest(string_split(genre, ',')) AS t(tok)
    WHERE genre IS NOT NULL) x
)"""

DIRECTOR_LINKS_CTE = """
movie_directors AS (
  SELECT DISTINCT mf.mid AS movie_id, d.director_id
  FROM mf JOIN directors d ON mf.director = d.name
  WHERE mf.mid IS NOT NULL
)"""

DIRECTOR_TOKEN_LINKS_CTE = """
movie_directors_token AS (
  SELECT DISTINCT mf.mid AS movie_id, d.director_id
  FROM mf, unnest(string_split(mf.director, ',')) AS t(tok), directors d
  WHERE mf.mid IS NOT NULL AND mf.director IS NOT NULL AND mf.director NOT IN ('', 'N/A')
    AND trim(t.tok, ' ') = d.name
)"""

GENRE_LINKS_CTE = """
movie_genres AS (
  SELECT DISTINCT mf.mid AS movie_id, g.genre_id
  FROM mf, unnest(string_split(mf.genre, ',')) AS t(tok), genres g
  WHERE mf.mid IS NOT NULL AND mf.genre IS NOT NULL AND trim(t.tok, ' ') = g.name
)"""

CATALOG_CTES = ",".join([STAGED_CATALOG_CTE, MOVIES_CTE, DIRECTORS_CTE, GENRES_CTE,
                         DIRECTOR_LINKS_CTE, DIRECTOR_TOKEN_LINKS_CTE, GENRE_LINKS_CTE])

MOVIE_FILE_VALIDATION_SQL = f"""
WITH {STAGED_CATALOG_CTE}
SELECT DISTINCT movie_id, rule, value FROM (
  SELECT movie_id, 'movie_id' AS rule, movie_id AS value FROM mf WHERE mid IS NULL
  UNION ALL SELECT movie_id, 'year', year FROM mf
    WHERE title IS NOT NULL AND year IS NOT NULL AND yr IS NULL
  UNION ALL SELECT movie_id, 'released', released FROM mf
    WHERE title IS NOT NULL AND released IS NOT NULL AND rd IS NULL
  UNION ALL SELECT movie_id, 'rating', rating FROM mf
    WHERE title IS NOT NULL AND {rtrim_len_sql('rating')} > 50
  UNION ALL SELECT movie_id, 'runtime', runtime FROM mf
    WHERE title IS NOT NULL AND {rtrim_len_sql('runtime')} > 40)
"""

MOVIE_ENTITY_SQL = f"WITH {CATALOG_CTES} SELECT * FROM movies"
DIRECTOR_DIMENSION_SQL = f"WITH {CATALOG_CTES} SELECT director_id, name FROM directors"
GENRE_DIMENSION_SQL = f"WITH {CATALOG_CTES} SELECT genre_id, name FROM genres"
MOVIE_DIRECTOR_LINKS_SQL = f"WITH {CATALOG_CTES} SELECT movie_id, director_id FROM movie_directors"
MOVIE_DIRECTOR_LINKS_TOKEN_SQL = (
    f"WITH {CATALOG_CTES} SELECT movie_id, director_id FROM movie_directors_token")
MOVIE_GENRE_LINKS_SQL = f"WITH {CATALOG_CTES} SELECT movie_id, genre_id FROM movie_genres"

MOVIE_LINK_ORPHANS_SQL = f"""
WITH {CATALOG_CTES}
SELECT 'genre' AS link, movie_id, genre_id AS linked_id FROM movie_genres
  WHERE movie_id NOT IN (SELECT movie_id FROM movies)
UNION ALL
SELECT 'director', movie_id, director_id FROM movie_directors
  WHERE movie_id NOT IN (SELECT movie_id FROM movies)
"""

MOVIE_GENRE_1NF_SQL = """
SELECT movie_id, title, trim(t.tok, ' ') AS genre
FROM movie_file, unnest(string_split(genre, ',')) AS t(tok)
WHERE genre IS NOT NULL
"""

MOVIE_ID_CONFLICTS_SQL = """
SELECT movie_id, count(*) AS versions
FROM (SELECT DISTINCT * FROM movie_file WHERE movie_id IS NOT NULL)
GROUP BY movie_id HAVING count(*) >= 2
"""

_PROFILED = ["movie_id", "title", "year", "rating", "runtime", "genre", "released", "director",
             "imdbrating", "imdbvotes", "plot", "fullplot", "language", "country", "awards",
             "lastupdated", "type"]

MOVIE_FILE_PROFILE_SQL = f"""
WITH u AS (SELECT unnest([{", ".join(f"{{'c': '{c}', 'v': {c}}}" for c in _PROFILED)}]) AS s FROM movie_file)
SELECT s.c AS column_name,
       count(*) FILTER (WHERE s.v IS NULL) AS nulls,
       count(*) FILTER (WHERE s.v = '') AS empty_values,
       count(*) FILTER (WHERE s.v = 'N/A') AS na_values,
       count(DISTINCT s.v) AS distinct_values,
       CAST(coalesce(max(length(s.v)), 0) AS INTEGER) AS max_length
FROM u GROUP BY 1
"""
