"""Helpers that compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("employees", "performance_ratings", "employee_feed", "attrition_risk", "salary_benchmarks",
          "wage_series", "pay_bands", "wage_responses", "embeddings")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (decimal.Decimal, float)):
        f = float(v)
        if math.isnan(f):
            return "NaN"
        return round(f, 6) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(type(x)), x if x is not None else 0) for x in row)


def normalise(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_key)


def compare(spark_df, con, sql: str, limit_diffs: int = 5):
    """Return a list of differences between the Spark rows and the SQL rows (empty when equal)."""
    cols = spark_df.columns
    rel = con.sql(sql)
    if list(rel.columns) != cols:
        return [f"columns differ: spark={cols} duckdb={list(rel.columns)}"]
    left = normalise([tuple(r) for r in spark_df.collect()])
    right = normalise(rel.fetchall())
    if len(left) != len(right):
        diffs = [f"row counts differ: spark={len(left)} duckdb={len(right)}"]
    else:
        diffs = []
    ls, rs = set(left), set(right)
    for r in [r for r in left if r not in rs][:limit_diffs]:
        diffs.append(f"only spark: {r}")
    for r in [r for r in right if r not in ls][:limit_diffs]:
        diffs.append(f"only duckdb: {r}")
    return diffs
