"""Comparing a Spark result with a DuckDB expected result as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ["locations", "load_runs", "fetches", "fetch_attempts", "readings", "legacy_readings", "asof_requests"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.9g}")
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, [tuple(_norm(x) for x in r) for r in rel.fetchall()]


def diff(spark_df, con, sql: str, limit: int = 5) -> str | None:
    """None when equal; otherwise a short description of the difference."""
    cols, want = rows_of_duck(con, sql)
    if list(spark_df.columns) != list(cols):
        return f"columns differ: {spark_df.columns} vs {cols}"
    got = rows_of_spark(spark_df)
    a, b = Counter(got), Counter(want)
    if a == b:
        return None
    only_got = list((a - b).elements())[:limit]
    only_want = list((b - a).elements())[:limit]
    return (f"{len(got)} vs {len(want)} rows; {sum((a - b).values())} only in Spark, "
            f"{sum((b - a).values())} only in SQL\n  spark: {only_got}\n  sql:   {only_want}")
