"""Reference SQL (DuckDB) for entity resolution; components by recursive walk."""

from normalform.plans.catalog_sql import CATALOG_CTES

_KEYS = r"""
k AS (
  SELECT customer_id, 'email' AS kind, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS key
  FROM renters WHERE email LIKE '%@%'
  UNION ALL SELECT customer_id, 'phone', phone FROM renters WHERE phone IS NOT NULL
)"""

RENTER_DUPLICATE_PAIRS_SQL = f"""
WITH {_KEYS},
p AS (SELECT DISTINCT a.customer_id AS customer_id_a, b.customer_id AS customer_id_b, a.kind
      FROM k a JOIN k b ON a.kind = b.kind AND a.key = b.key AND a.customer_id < b.customer_id)
SELECT customer_id_a, customer_id_b, CASE WHEN count(*) = 2 THEN 'both' ELSE min(kind) END AS reason
FROM p GROUP BY 1, 2
"""


def _components(edges_cte: str, node: str, comp: str, size: str) -> str:
    return f"""
WITH RECURSIVE {edges_cte},
und AS (SELECT a, b FROM e UNION SELECT b, a FROM e),
walk(node, label) AS (
  SELECT a, a FROM und
  UNION
  SELECT u.b, w.label FROM walk w JOIN und u ON u.a = w.node
),
comp AS (SELECT node, min(label) AS component FROM walk GROUP BY node)
SELECT node AS {node}, component AS {comp}, count(*) OVER (PARTITION BY component) AS {size}
FROM comp
"""


RENTER_IDENTITY_CLUSTERS_SQL = _components(
    f"""{_KEYS.strip()},
e AS (SELECT a.customer_id AS a, b.customer_id AS b FROM k a JOIN k b
      ON a.kind = b.kind AND a.key = b.key AND a.customer_id < b.customer_id)""",
    "customer_id", "cluster_id", "cluster_size")

CO_DIRECTOR_GROUPS_SQL = _components(
    f"""{CATALOG_CTES.strip()},
e AS (SELECT x.director_id AS a, y.director_id AS b FROM movie_directors_token x
      JOIN movie_directors_token y ON x.movie_id = y.movie_id AND x.director_id < y.director_id)""",
    "director_id", "group_id", "group_size")
