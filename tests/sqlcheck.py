"""Compare a Spark result with the same question answered by DuckDB over the same Parquet files.

Rows are compared as multisets: both sides are put into a canonical order and matched value by
value, with a relative tolerance for floating-point numbers (the engines sum in different
orders).
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = [
    "tracks", "listeners", "plays", "assessments", "vle_sites", "student_info",
    "student_registration", "student_assessment", "trip_users", "trips", "venue_visits",
    "raw_pages", "customer", "orders", "lineitem", "documents", "passengers", "student_vle",
    "prices", "bank",
]


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        return (1, f"{v:.6e}")
    if isinstance(v, int) and not isinstance(v, bool):
        return (1, f"{float(v):.6e}")
    return (2, str(v))


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def mismatches(spark_rows, sql_rows, columns, limit: int = 5, rel: float = 1e-9):
    """Return a list of human-readable differences (empty when the results agree)."""
    left = sorted((tuple(_norm(r[c]) for c in columns) for r in spark_rows),
                  key=lambda t: tuple(_key(x) for x in t))
    right = sorted((tuple(_norm(x) for x in r) for r in sql_rows),
                   key=lambda t: tuple(_key(x) for x in t))
    problems = []
    if len(left) != len(right):
        problems.append(f"row count {len(left)} != {len(right)}")
        return problems
    for a, b in zip(left, right):
        if not all(_close(x, y, rel) for x, y in zip(a, b)):
            problems.append(f"{a} != {b}")
            if len(problems) >= limit:
                break
    return problems


def check(spark_df, con, sql: str, rel: float = 1e-9):
    columns = spark_df.columns
    rows = spark_df.collect()
    result = con.execute(sql)
    sql_cols = [d[0] for d in result.description]
    sql_rows = result.fetchall()
    if [c.lower() for c in sql_cols] != [c.lower() for c in columns]:
        idx = {c.lower(): i for i, c in enumerate(sql_cols)}
        sql_rows = [tuple(r[idx[c.lower()]] for c in columns) for r in sql_rows]
    return mismatches(rows, sql_rows, columns, rel=rel)
