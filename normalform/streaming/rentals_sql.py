"""Reference SQL (DuckDB) for the rental stream jobs, as batch queries."""

_D = "d AS (SELECT DISTINCT customer_id, movie_id, rental_date, return_date, recorded_at FROM rentals)"

RENTAL_STREAM_DEDUPE_SQL = f"WITH {_D} SELECT * FROM d"

RENTAL_STREAM_DAILY_COUNTS_SQL = f"""
WITH {_D},
t AS (SELECT CASE WHEN return_date IS NOT NULL AND return_date >= rental_date THEN return_date
                  ELSE rental_date END AS day, recorded_at FROM d)
SELECT day, count(*) FILTER (WHERE recorded_at < day + INTERVAL 3 DAY) AS on_time,
       count(*) FILTER (WHERE recorded_at >= day + INTERVAL 3 DAY) AS late
FROM t GROUP BY day
"""

RENTAL_SESSIONS_SQL = f"""
WITH {_D},
k AS (SELECT * FROM d WHERE customer_id IS NOT NULL),
m AS (SELECT *, max(rental_date) OVER (PARTITION BY customer_id
          ORDER BY rental_date, recorded_at, movie_id, return_date
          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max FROM k),
s AS (SELECT *, sum(CASE WHEN prev_max IS NULL OR rental_date > prev_max + INTERVAL 2 DAY THEN 1 ELSE 0 END)
          OVER (PARTITION BY customer_id ORDER BY rental_date, recorded_at, movie_id, return_date
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM m)
SELECT customer_id, min(rental_date) AS session_start, max(rental_date) AS session_end,
       count(*) AS rentals, count(DISTINCT movie_id) AS movies
FROM s GROUP BY customer_id, sid
"""
