"""Reference SQL (DuckDB) for the customer jobs, over views of the input tables."""

from normalform.plans.sql_rules import int32_sql

_COLS = "customer_id, customer_name, gender, segment, country, city, state, age"
_OTHERS = "customer_name, gender, segment, country, city, state, age"


def _image(prefix: str) -> str:
    fields = ", ".join(f"'{c.strip()}': {prefix}{c.strip()}" for c in _COLS.split(","))
    return f"to_json({{{fields}}})"


CUSTOMER_KEY_CAST_FAILURES_SQL = f"""
SELECT customer_id FROM customer_file WHERE {int32_sql('customer_id')} IS NULL
"""

CUSTOMER_ROW_JSON_SQL = f"SELECT customer_id, {_image('')} AS row_json FROM customer_file"

UPSERT_BATCH_REJECTS_SQL = """
SELECT batch_id, customer_id, count(*) AS copies FROM customer_updates
WHERE customer_id IS NOT NULL GROUP BY batch_id, customer_id HAVING count(*) > 1
"""

_ACCEPTED_CTE = """
accepted AS (
  SELECT * FROM customer_updates
  WHERE batch_id NOT IN (SELECT batch_id FROM customer_updates WHERE customer_id IS NOT NULL
                         GROUP BY batch_id, customer_id HAVING count(*) > 1)
)"""

CUSTOMER_UPSERT_SQL = f"""
WITH {_ACCEPTED_CTE},
latest AS (
  SELECT {_COLS} FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY batch_id DESC) AS rn
    FROM accepted WHERE customer_id IS NOT NULL) WHERE rn = 1
)
SELECT {_COLS} FROM customer_file WHERE customer_id NOT IN (SELECT customer_id FROM latest)
UNION ALL SELECT {_COLS} FROM latest
UNION ALL SELECT {_COLS} FROM accepted WHERE customer_id IS NULL
"""

CUSTOMER_INSERT_IGNORE_SQL = f"""
WITH picked AS (
  SELECT {_COLS} FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY batch_id,
      customer_name NULLS LAST, gender NULLS LAST, segment NULLS LAST, country NULLS LAST,
      city NULLS LAST, state NULLS LAST, age NULLS LAST) AS rn
    FROM customer_updates
    WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customer_file))
  WHERE rn = 1
)
SELECT {_COLS} FROM customer_file
UNION ALL SELECT {_COLS} FROM picked
UNION ALL SELECT {_COLS} FROM customer_updates WHERE customer_id IS NULL
"""

CUSTOMER_UPDATE_AUDIT_SQL = f"""
WITH hit AS (
  SELECT *, upper(substr(trim(gender, ' '), 1, 1)) AS new_gender, {int32_sql('customer_id')} AS k
  FROM customer_file
  WHERE gender IS NOT NULL AND gender NOT IN ('M', 'F') AND {int32_sql('customer_id')} IS NOT NULL
)
SELECT CAST(row_number() OVER (ORDER BY k, customer_id) AS BIGINT) AS log_id, k AS customer_id,
       'UPDATE' AS operation_type, {_image('')} AS old_data,
       to_json({{'customer_id': customer_id, 'customer_name': customer_name, 'gender': new_gender,
                 'segment': segment, 'country': country, 'city': city, 'state': state, 'age': age}})
         AS new_data
FROM hit
"""

CUSTOMER_DELETE_AUDIT_SQL = f"""
WITH hit AS (
  SELECT *, {int32_sql('customer_id')} AS k FROM customer_file
  WHERE (customer_name IS NULL OR trim(customer_name, ' ') = '')
    AND {int32_sql('customer_id')} IS NOT NULL
)
SELECT CAST(row_number() OVER (ORDER BY k, customer_id) AS BIGINT) AS log_id, k AS customer_id,
       'DELETE' AS operation_type, {_image('')} AS old_data, CAST(NULL AS VARCHAR) AS new_data
FROM hit
"""

# Valid changes of the feed, one row per seq, with the normalized operation.
_CHANGES_CTE = f"""
once AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY seq) AS rn FROM customer_feed) WHERE rn = 1),
changes AS (
  SELECT *, upper(trim(op, ' ')) AS nop FROM once
  WHERE upper(trim(op, ' ')) IN ('INSERT', 'UPDATE', 'DELETE') AND {int32_sql('customer_id')} IS NOT NULL
)"""


def _applied_sql(where: str) -> str:
    return f"""
WITH {_CHANGES_CTE},
last_change AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY seq DESC) AS r
                 FROM changes WHERE {where}) WHERE r = 1
)
SELECT {_COLS} FROM customer_file
  WHERE customer_id NOT IN (SELECT customer_id FROM changes WHERE {where})
UNION ALL SELECT {_COLS} FROM last_change WHERE nop <> 'DELETE'
"""


CUSTOMER_FEED_APPLY_SQL = _applied_sql("TRUE")
CUSTOMER_STATE_AS_OF_SQL = _applied_sql("changed_at < TIMESTAMP '2025-01-01 00:00:00'")
CUSTOMER_REBUILD_FROM_LOG_SQL = CUSTOMER_FEED_APPLY_SQL

_LOG_CTE = f"""
{_CHANGES_CTE},
steps AS (
  SELECT seq, nop, customer_id, changed_at,
         CASE WHEN nop = 'DELETE' THEN NULL ELSE {_image('')} END AS new_img,
         FALSE AS seed FROM changes
  UNION ALL
  SELECT NULL, 'INSERT', customer_id, NULL, {_image('')}, TRUE FROM customer_file
  WHERE customer_id IN (SELECT customer_id FROM changes)
),
prev AS (
  SELECT *, lag(new_img) OVER (PARTITION BY customer_id ORDER BY seq NULLS FIRST) AS old_img FROM steps
),
log AS (
  SELECT seq, seq AS log_id, {int32_sql('customer_id')} AS customer_id,
         CASE WHEN nop = 'DELETE' THEN 'DELETE' WHEN old_img IS NULL THEN 'INSERT' ELSE 'UPDATE' END
           AS operation_type,
         old_img AS old_data, new_img AS new_data, changed_at
  FROM prev WHERE NOT seed AND (nop <> 'DELETE' OR old_img IS NOT NULL)
)"""

CUSTOMER_FEED_AUDIT_SQL = f"""
WITH {_LOG_CTE}
SELECT seq, log_id, customer_id, operation_type, old_data, new_data FROM log
"""

AUDIT_ACTIVITY_DAILY_SQL = f"""
WITH {_LOG_CTE}
SELECT CAST(changed_at AS DATE) AS day, operation_type, count(*) AS changes,
       count(DISTINCT customer_id) AS customers
FROM log GROUP BY 1, 2
"""

CUSTOMER_VERSIONS_SQL = f"""
WITH {_CHANGES_CTE},
nxt AS (SELECT *, lead(changed_at) OVER (PARTITION BY customer_id ORDER BY seq) AS valid_to FROM changes)
SELECT customer_id, seq, {_OTHERS}, changed_at AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM nxt WHERE nop <> 'DELETE'
"""

CUSTOMER_FEED_DEDUPE_SQL = """
SELECT seq, op, customer_id, customer_name, gender, segment, country, city, state, age, changed_at
FROM (SELECT *, row_number() OVER (PARTITION BY seq) AS rn FROM customer_feed) WHERE rn = 1
"""
