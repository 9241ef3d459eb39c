"""Comparison helpers: Spark results against DuckDB SQL or brute-force rows."""

from __future__ import annotations

import math
import os

import duckdb

SOURCE_TABLES = ["cardholders", "card_txns", "ad_stats", "visitors", "employees", "ab_visits", "purchases",
                 "logins", "ip_ranges", "grocery_catalog", "baskets", "emails_sent", "email_events"]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(base_dir, t)}.parquet')")
    return con


def _norm(v, digits=6):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "as_tuple") and hasattr(v, "quantize"):
        return float(v)
    if isinstance(v, list):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows_of(spark_df, cols=None):
    cols = cols or spark_df.columns
    return sorted((tuple(_norm(r[c]) for c in cols) for r in spark_df.select(*cols).collect()), key=_key)


def sql_rows(con, sql, cols):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in cols]
    out = [tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()]
    return sorted(out, key=_key)


def _key(t):
    return tuple((x is None, round(x, 6) if isinstance(x, float) else str(x)) if not isinstance(x, float)
                 else (False, round(x, 6)) for x in t)


def assert_same(spark_df, con, sql, cols=None):
    cols = cols or spark_df.columns
    a, b = rows_of(spark_df, cols), sql_rows(con, sql, cols)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    for x, y in zip(a, b):
        assert len(x) == len(y) and all(_close(p, q) for p, q in zip(x, y)), f"{x} != {y}"


def _close(p, q):
    if isinstance(p, float) and isinstance(q, (float, int)) and not isinstance(q, bool):
        return math.isclose(p, q, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(q, float) and isinstance(p, int) and not isinstance(p, bool):
        return math.isclose(p, q, rel_tol=1e-9, abs_tol=1e-9)
    return p == q
