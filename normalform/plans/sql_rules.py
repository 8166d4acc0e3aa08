"""SQL spellings (DuckDB dialect) of the text rules, for reference queries.

Each reference query states in plain SQL what a job returns, so a test can
run it on another engine and compare.  These helpers spell the shared rules.
"""


def int32_sql(x: str) -> str:
    """SQL for the 32-bit integer written by text ``x`` (spaces, sign, digits), else NULL."""
    t = f"trim({x}, ' ')"
    return (f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') "
            f"AND length(regexp_replace({t}, '^[+-]?0*', '')) <= 10 "
            f"AND TRY_CAST({t} AS BIGINT) BETWEEN -2147483648 AND 2147483647 "
            f"THEN CAST(TRY_CAST({t} AS BIGINT) AS INTEGER) END)")


def date_sql(x: str) -> str:
    """SQL for the ``yyyy-M-d`` calendar date written by ``x``, else NULL."""
    return (f"(CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
            f"THEN CAST(try_strptime({x}, '%Y-%m-%d') AS DATE) END)")


def rtrim_len_sql(x: str) -> str:
    return f"length(rtrim({x}, ' '))"
