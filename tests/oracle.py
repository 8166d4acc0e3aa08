"""Compare a Spark result with a reference SQL query run by DuckDB."""

from __future__ import annotations

import datetime
import glob
import os

import duckdb
import pandas as pd


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
    return con


def _cell(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and v != v:
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime.datetime):
        return str(v.date()) if v.time() == datetime.time(0) else v.isoformat(sep=" ")
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        return str([_cell(x) for x in list(v)])
    if isinstance(v, bool):
        return str(v)
    if isinstance(v, float):
        return str(int(v)) if v.is_integer() else repr(round(v, 9))
    return str(v)


def normalized(df: pd.DataFrame) -> pd.DataFrame:
    rows = [tuple(_cell(v) for v in r) for r in df.astype(object).itertuples(index=False)]
    rows.sort(key=lambda r: tuple((v is None, v or "") for v in r))
    return pd.DataFrame(rows, columns=list(df.columns), dtype=object)


def assert_same(spark_df, con: duckdb.DuckDBPyConnection, sql: str) -> int:
    """Assert the DataFrame equals the SQL result as a multiset; return the row count."""
    got = spark_df.toPandas()
    want = con.execute(sql).df()
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    a, b = normalized(got), normalized(want)
    if not a.equals(b):
        merged = a.merge(b, how="outer", indicator=True)
        diff = merged[merged["_merge"] != "both"]
        raise AssertionError(f"{len(a)} vs {len(b)} rows; differences:\n{diff.head(20)}")
    return len(a)
