"""Helpers to compare a Spark result with a DuckDB restatement, as multisets of rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import duckdb

FEED_TABLES = ("index_levels", "daily_closes", "instruments", "exchanges", "quote_lines")


def duck_connection(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """In-process DuckDB with one view per feed table (timestamps read as UTC)."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in FEED_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def normalize(value):
    if isinstance(value, Decimal):
        return value.normalize() if value != 0 else Decimal(0)
    if isinstance(value, float):
        return round(value, 10) if abs(value) < 1 else float(f"{value:.12g}")  # sums depend on their order beyond that
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    return value


def rows_of(records) -> Counter:
    return Counter(tuple(normalize(v) for v in r) for r in records)


def diff_rows(spark_df, con, sql: str, limit: int = 5) -> str:
    """Empty string when equal; else a short description of the difference."""
    cols = spark_df.columns
    got = rows_of(tuple(r) for r in spark_df.collect())
    rel = con.sql(sql)
    missing = [c for c in cols if c not in rel.columns]
    if missing:
        return f"restatement lacks columns {missing}"
    want = rows_of(con.sql(f"SELECT {', '.join(chr(34) + c + chr(34) for c in cols)} FROM ({sql})").fetchall())
    if got == want:
        return ""
    extra = list((got - want).items())[:limit]
    lost = list((want - got).items())[:limit]
    return f"spark rows={sum(got.values())} sql rows={sum(want.values())}\n only spark: {extra}\n only sql: {lost}"
