"""Compare a Spark DataFrame with a DuckDB result as multisets of normalized rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ["feed_reports", "position_store", "report_fixes", "zone_shapes"]


def duck(folder: str, inner: str = "") -> duckdb.DuckDBPyConnection:
    """The tables of a folder as views; ``inner`` names the files of tables that are folders."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet{inner and '/'}{inner}')")
    return con


def norm(v):
    if v is None:
        return None
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(norm(x) for x in r) for r in cur.fetchall()]


def diff(spark_df, con, sql: str, limit: int = 5) -> str | None:
    """None when equal, else a short description of the difference."""
    cols, expected = duck_rows(con, sql)
    got = spark_rows(spark_df)
    if [c.lower() for c in cols] != [c.lower() for c in spark_df.columns]:
        return f"columns differ: oracle {cols} vs query {spark_df.columns}"
    a, b = Counter(got), Counter(expected)
    if a == b:
        return None
    extra = list((a - b).elements())[:limit]
    missing = list((b - a).elements())[:limit]
    return f"rows {len(got)} vs {len(expected)}; only in query: {extra}; only in oracle: {missing}"
