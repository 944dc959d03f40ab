"""Multiset comparison of a Spark result with the same computation written as SQL for DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

VIEWS = ("mails", "reports", "users", "rides")


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.12g}")
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def rows_of(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def duckdb_rows(tables_dir: str, sql: str, columns=None):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in VIEWS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    rel = con.sql(sql)
    cols = rel.columns
    rows = rel.fetchall()
    if columns is not None:
        idx = [cols.index(c) for c in columns]
        rows = [tuple(r[i] for i in idx) for r in rows]
    return cols, rows


def assert_same_rows(df, tables_dir: str, sql: str) -> None:
    cols, expected = duckdb_rows(tables_dir, sql)
    assert list(df.columns) == list(cols), (df.columns, cols)
    got = rows_of(df.collect())
    want = rows_of(expected)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}"
    )
