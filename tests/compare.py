"""Comparing Spark results with DuckDB results as multisets (or lists when order matters)."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ("drugs", "articles_csv", "articles_json", "trials", "product_nomenclature", "purchases", "purchase_files")


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return ("decimal", v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", float(f"{v:.9g}"))
    if isinstance(v, int):
        return ("int", v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df) -> list[tuple]:
    return [norm(tuple(r)) for r in df.collect()]


def sql_rows(con, sql: str) -> list[tuple]:
    return [norm(tuple(r)) for r in con.sql(sql).fetchall()]


def diff(a: list, b: list, ordered: bool) -> str:
    if ordered:
        if a == b:
            return ""
        for i, (x, y) in enumerate(zip(a, b)):
            if x != y:
                return f"row {i}: {x} != {y} (lengths {len(a)}, {len(b)})"
        return f"lengths differ: {len(a)} vs {len(b)}"
    ca, cb = Counter(a), Counter(b)
    if ca == cb:
        return ""
    only_a = list((ca - cb).elements())[:5]
    only_b = list((cb - ca).elements())[:5]
    return f"{len(a)} vs {len(b)} rows; only spark: {only_a}; only sql: {only_b}"
