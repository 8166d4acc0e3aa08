"""Reference SQL (DuckDB) for the rental analytics."""

from normalform.plans.catalog_sql import CATALOG_CTES

_D = "d AS (SELECT DISTINCT customer_id, movie_id, rental_date, return_date, recorded_at FROM rentals)"

MOVIE_RENTAL_COUNTS_SQL = f"""
WITH {_D}
SELECT movie_id, count(*) AS rentals, count(DISTINCT customer_id) AS renters,
       count(*) FILTER (WHERE return_date IS NULL) AS open_rentals
FROM d WHERE movie_id IS NOT NULL GROUP BY movie_id
"""

TOP_MOVIES_MONTHLY_SQL = f"""
WITH {_D},
c AS (SELECT date_trunc('month', rental_date)::DATE AS month, movie_id, count(*) AS rentals
      FROM d WHERE movie_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY rentals DESC, movie_id) AS rank FROM c)
SELECT month, CAST(rank AS INTEGER) AS rank, movie_id, rentals FROM r WHERE rank <= 10
"""

DIRECTOR_RENTAL_RANKING_SQL = f"""
WITH {CATALOG_CTES}, {_D},
per AS (SELECT md.director_id, count(*) AS rentals, count(DISTINCT d.movie_id) AS movies
        FROM d JOIN movie_directors_token md ON d.movie_id = md.movie_id GROUP BY 1)
SELECT per.director_id, dr.name, rentals, movies,
       CAST(rank() OVER (ORDER BY rentals DESC) AS INTEGER) AS rank
FROM per JOIN directors dr ON dr.director_id = per.director_id
"""

GENRE_RENTALS_MONTHLY_SQL = f"""
WITH {CATALOG_CTES}, {_D}
SELECT date_trunc('month', d.rental_date)::DATE AS month, g.name AS genre, count(*) AS rentals
FROM d JOIN movie_genres mg ON d.movie_id = mg.movie_id JOIN genres g ON g.genre_id = mg.genre_id
GROUP BY 1, 2
"""

CUSTOMER_RENTAL_SUMMARY_SQL = f"""
WITH {_D}
SELECT customer_id, count(*) AS rentals, count(DISTINCT movie_id) AS movies,
       min(rental_date) AS first_rental, max(rental_date) AS last_rental,
       count(*) FILTER (WHERE return_date IS NULL) AS open_rentals,
       avg(CASE WHEN return_date >= rental_date THEN date_diff('day', rental_date, return_date) END)
         AS avg_days
FROM d WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

OVERDUE_RENTALS_SQL = f"""
WITH {_D}
SELECT d.customer_id, d.movie_id, d.rental_date, d.recorded_at, r.customer_name,
       CAST(date_diff('day', d.rental_date, DATE '2025-12-31') AS INTEGER) AS days_out
FROM d LEFT JOIN renters r ON r.customer_id = d.customer_id
WHERE d.return_date IS NULL AND d.rental_date <= DATE '2025-12-31' - INTERVAL 14 DAY
"""

RENTAL_DURATION_BY_GENRE_SQL = f"""
WITH {CATALOG_CTES}, {_D}
SELECT g.name AS genre, count(*) AS rentals,
       avg(date_diff('day', rental_date, return_date)) AS avg_days,
       CAST(max(date_diff('day', rental_date, return_date)) AS INTEGER) AS max_days
FROM d JOIN movie_genres mg ON d.movie_id = mg.movie_id JOIN genres g ON g.genre_id = mg.genre_id
WHERE return_date IS NOT NULL AND return_date >= rental_date
GROUP BY 1
"""

RENTALS_BY_AGE_BAND_SQL = f"""
WITH {_D}
SELECT CASE WHEN r.age IS NULL OR r.age < 0 OR r.age > 120 THEN 'unknown'
            WHEN r.age < 18 THEN '<18' WHEN r.age <= 24 THEN '18-24' WHEN r.age <= 34 THEN '25-34'
            WHEN r.age <= 49 THEN '35-49' WHEN r.age <= 64 THEN '50-64' ELSE '65+' END AS age_band,
       date_trunc('month', d.rental_date)::DATE AS month,
       count(*) AS rentals, count(DISTINCT d.customer_id) AS renters
FROM d LEFT JOIN renters r ON r.customer_id = d.customer_id
GROUP BY 1, 2
"""

CUSTOMER_MAX_CONCURRENT_RENTALS_SQL = f"""
WITH {_D},
k AS (SELECT customer_id, rental_date, coalesce(return_date, DATE '2025-12-31') AS last_day FROM d
      WHERE customer_id IS NOT NULL AND (return_date IS NULL OR return_date >= rental_date)),
days AS (SELECT customer_id, CAST(unnest(generate_series(rental_date, last_day, INTERVAL 1 DAY)) AS DATE) AS day
         FROM k),
per AS (SELECT customer_id, day, count(*) AS n FROM days GROUP BY 1, 2),
best AS (SELECT customer_id, max(n) AS m FROM per GROUP BY 1)
SELECT p.customer_id, CAST(b.m AS INTEGER) AS max_out, min(p.day) AS first_day
FROM per p JOIN best b ON p.customer_id = b.customer_id AND p.n = b.m
GROUP BY p.customer_id, b.m
"""

MOVIE_CO_RENTALS_SQL = """
WITH cm AS (SELECT DISTINCT customer_id, movie_id FROM rentals
            WHERE customer_id IS NOT NULL AND movie_id IS NOT NULL),
p AS (SELECT a.movie_id, b.movie_id AS other_movie_id, count(*) AS shared
      FROM cm a JOIN cm b ON a.customer_id = b.customer_id AND a.movie_id <> b.movie_id
      GROUP BY 1, 2 HAVING count(*) >= 2),
r AS (SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY shared DESC, other_movie_id) AS rank FROM p)
SELECT movie_id, CAST(rank AS INTEGER) AS rank, other_movie_id, shared FROM r WHERE rank <= 5
"""

TOP_MOVIES_HEAVY_HITTERS_APPROX_SQL = f"""
WITH {_D},
c AS (SELECT movie_id, count(*) AS n FROM d WHERE movie_id IS NOT NULL GROUP BY 1)
SELECT movie_id, n AS rentals_estimate FROM c WHERE n >= 0.01 * (SELECT sum(n) FROM c)
"""

RENTER_RETENTION_SQL = """
WITH m AS (SELECT DISTINCT customer_id, date_trunc('month', rental_date)::DATE AS month
           FROM rentals WHERE customer_id IS NOT NULL),
f AS (SELECT customer_id, min(month) AS cohort FROM m GROUP BY 1),
size AS (SELECT cohort, count(*) AS renters FROM f GROUP BY 1)
SELECT f.cohort, CAST(date_diff('month', f.cohort, m.month) AS INTEGER) AS months_since,
       any_value(size.renters) AS renters, count(DISTINCT m.customer_id) AS active
FROM m JOIN f ON m.customer_id = f.customer_id JOIN size ON size.cohort = f.cohort
GROUP BY 1, 2
"""

RENTAL_RETURN_CURVE_SQL = f"""
WITH {CATALOG_CTES}, {_D},
k AS (SELECT movie_id, return_date IS NOT NULL AND return_date <= DATE '2025-12-31' AS back,
             date_diff('day', rental_date, CASE WHEN return_date <= DATE '2025-12-31' THEN return_date
                                                ELSE DATE '2025-12-31' END) AS days
      FROM d WHERE rental_date <= DATE '2025-12-31' AND (return_date IS NULL OR return_date >= rental_date)),
g AS (SELECT g.name AS genre, k.days, k.back
      FROM k JOIN movie_genres mg ON k.movie_id = mg.movie_id JOIN genres g ON g.genre_id = mg.genre_id),
r AS (SELECT genre, days, count(*) AS returned FROM g WHERE back GROUP BY 1, 2),
a AS (SELECT r.genre, r.days, r.returned, count(*) AS at_risk
      FROM r JOIN g ON g.genre = r.genre AND g.days >= r.days GROUP BY 1, 2, 3)
SELECT genre, CAST(days AS INTEGER) AS days, at_risk, returned,
       product(1 - returned / at_risk) OVER (PARTITION BY genre ORDER BY days) AS still_out
FROM a
"""
