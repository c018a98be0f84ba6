"""Row-set comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = (
    "listings", "statement_pages", "account_replies", "position_rows", "quote_replies",
    "listing_sectors", "execution_replies",
)


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9) if abs(v) < 1e6 else float(f"{v:.12g}")
    if hasattr(v, "__float__") and not isinstance(v, (int, bool)):
        return _norm(float(v))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", x if x is not None else 0) for x in row)


def normalize(rows, cols_from, cols_to=None) -> list[tuple]:
    idx = [cols_from.index(c) for c in (cols_to or cols_from)]
    out = [tuple(_norm(r[i]) for i in idx) for r in rows]
    return sorted(out, key=lambda r: repr(r))


def diff_rows(spark_df, folder: str, sql: str, limit: int = 5) -> str | None:
    """None when the Spark rows equal the DuckDB rows as multisets, else a short report."""
    s_cols = spark_df.columns
    s_rows = [tuple(r) for r in spark_df.collect()]
    d_cols, d_rows = duckdb_rows(folder, sql)
    missing = [c for c in s_cols if c not in d_cols]
    if missing:
        return f"columns missing from the SQL result: {missing}"
    a = normalize(s_rows, s_cols)
    b = normalize(d_rows, d_cols, s_cols)
    if a == b:
        return None
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:limit]
    only_b = [r for r in b if r not in sa][:limit]
    return (
        f"spark rows={len(a)} sql rows={len(b)} columns={s_cols}\n"
        f"only in spark: {only_a}\nonly in sql: {only_b}"
    )
