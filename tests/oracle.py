"""Comparing a Spark result with a DuckDB reference query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter
from pathlib import Path

import duckdb

TABLES = ("event_log", "history", "log_files", "polls", "poll_deliveries", "purge_rules")
SQL_DIR = Path(__file__).resolve().parents[1] / "logwarden" / "plans" / "sql"


def duck(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        return round(v, 9) if not math.isnan(v) else "nan"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df, cols: list[str]) -> Counter:
    return Counter(tuple(_norm(r[c]) for c in cols) for r in df.collect())


def duck_rows(cols_d: list[str], rows: list[tuple], cols: list[str]) -> Counter:
    idx = [cols_d.index(c) for c in cols]
    return Counter(tuple(_norm(r[i]) for i in idx) for r in rows)


def assert_same(df, root: str, sql: str) -> int:
    """Asserts the Spark frame equals the SQL result as a multiset; returns the row count."""
    cols = df.columns
    cols_d, rows = duck(root, sql)
    assert sorted(cols) == sorted(cols_d), (cols, cols_d)
    got, want = spark_rows(df, cols), duck_rows(cols_d, rows, cols)
    missing, extra = want - got, got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}")
    return sum(want.values())
