"""Comparing a Spark answer with a DuckDB answer as multisets of rows."""

from __future__ import annotations

import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ["payroll_extract", "payroll_cleaned", "known_agencies", "known_titles", "known_employees"]


def duckdb_answer(base_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [dict(zip(cols, r)) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, Decimal):
        return Decimal(v).normalize() if v == v.to_integral_value() else v.normalize()
    if hasattr(v, "isoformat"):
        return v.isoformat()[:19]
    return v


def multiset(rows, cols):
    return Counter(tuple(_norm(r[c]) for c in cols) for r in rows)


def diff(spark_rows, duck_rows, cols):
    a, b = multiset(spark_rows, cols), multiset(duck_rows, cols)
    return a - b, b - a
