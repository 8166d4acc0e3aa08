"""Reference SQL (DuckDB) for customers, rentals and the rental report."""

from normalform.plans.catalog_sql import CATALOG_CTES

CUSTOMERS_CTE = """
customers AS (
  SELECT customer_id,
    CASE WHEN length(customer_name) > 100 THEN substr(customer_name, 1, 100) ELSE customer_name END AS customer_name,
    CASE WHEN length(gender) > 1 THEN substr(gender, 1, 1) ELSE gender END AS gender,
    age,
    CASE WHEN length(phone) > 20 THEN substr(phone, 1, 20) ELSE phone END AS phone,
    CASE WHEN length(email) > 100 THEN substr(email, 1, 100) ELSE email END AS email
  FROM renters
  WHERE customer_name IS NOT NULL
    AND length(rtrim(customer_name, ' ')) <= 100
    AND coalesce(length(rtrim(gender, ' ')), 0) <= 1
    AND coalesce(length(rtrim(phone, ' ')), 0) <= 20
    AND coalesce(length(rtrim(email, ' ')), 0) <= 100
)"""

RENTALS_CTE = """
distinct_rentals AS (
  SELECT DISTINCT customer_id, movie_id, rental_date, return_date, recorded_at FROM rentals
),
tagged_rentals AS (
  SELECT r.*,
    CASE WHEN r.customer_id IS NOT NULL AND c.customer_id IS NULL AND r.movie_id IS NOT NULL AND m.movie_id IS NULL THEN 'both'
         WHEN r.customer_id IS NOT NULL AND c.customer_id IS NULL THEN 'customer'
         WHEN r.movie_id IS NOT NULL AND m.movie_id IS NULL THEN 'movie' END AS missing
  FROM distinct_rentals r
  LEFT JOIN customers c ON r.customer_id = c.customer_id
  LEFT JOIN movies m ON r.movie_id = m.movie_id
),
loaded_rentals AS (
  SELECT CAST(row_number() OVER (ORDER BY recorded_at NULLS LAST, customer_id NULLS LAST,
           movie_id NULLS LAST, rental_date NULLS LAST, return_date NULLS LAST) AS BIGINT) AS rental_id,
         customer_id, movie_id, rental_date, return_date, recorded_at
  FROM tagged_rentals WHERE missing IS NULL
)"""

RENTAL_CTES = ",".join([CATALOG_CTES, CUSTOMERS_CTE, RENTALS_CTE])


RENTER_LOAD_SQL = f"WITH {CUSTOMERS_CTE} SELECT * FROM customers"

RENTAL_LOAD_SQL = f"WITH {RENTAL_CTES} SELECT * FROM loaded_rentals"

RENTAL_ORPHANS_SQL = f"""
WITH {RENTAL_CTES}
SELECT customer_id, movie_id, rental_date, return_date, recorded_at, missing
FROM tagged_rentals WHERE missing IS NOT NULL
"""

RENTER_VIOLATIONS_SQL = """
SELECT customer_id, 'name_null' AS rule, CAST(NULL AS VARCHAR) AS value FROM renters WHERE customer_name IS NULL
UNION ALL SELECT customer_id, 'name_length', customer_name FROM renters WHERE length(rtrim(customer_name, ' ')) > 100
UNION ALL SELECT customer_id, 'gender_length', gender FROM renters WHERE length(rtrim(gender, ' ')) > 1
UNION ALL SELECT customer_id, 'phone_length', phone FROM renters WHERE length(rtrim(phone, ' ')) > 20
UNION ALL SELECT customer_id, 'email_length', email FROM renters WHERE length(rtrim(email, ' ')) > 100
"""
