"""Run a DuckDB reference query over the raw tables of a folder and compare it with a Spark result."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb

RAW_TABLES = [
    "order_tickets", "auto_deliveries", "urgent_deliveries", "retail_operations", "stock_snapshots",
    "branch_plan", "branch_registry", "divisions", "hours_schedule", "hours_raw",
]


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in RAW_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if glob.glob(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def diff(spark_df, folder: str, sql: str, limit: int = 5) -> list[str]:
    """Differences between the Spark result and the reference query, as readable lines (empty when equal)."""
    cols, ref = duckdb_rows(folder, sql)
    got_cols = spark_df.columns
    problems = []
    if [c.lower() for c in cols] != [c.lower() for c in got_cols]:
        problems.append(f"columns differ: {got_cols} vs {cols}")
        return problems
    got = normalise([tuple(r) for r in spark_df.collect()])
    want = normalise(ref)
    if len(got) != len(want):
        problems.append(f"row counts differ: spark {len(got)} vs reference {len(want)}")
    from collections import Counter

    cg, cw = Counter(got), Counter(want)
    extra = list((cg - cw).elements())[:limit]
    missing = list((cw - cg).elements())[:limit]
    for r in extra:
        problems.append(f"only in spark: {r}")
    for r in missing:
        problems.append(f"only in reference: {r}")
    return problems
