"""Multiset comparison of a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb
import pandas as pd

RAW_TABLES = (
    "row_changes", "cart_msgs", "review_msgs", "access_lines", "db_goods", "db_shops",
    "db_goods_cats", "db_org", "db_shop_cats", "ip_ranges",
)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        if v and isinstance(v[0], tuple) and len(v[0]) == 2 and not isinstance(v, tuple):
            return tuple(sorted((k, _norm(x)) for k, x in v))
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().isoformat(sep=" ")
    if hasattr(v, "isoformat"):
        return v.isoformat(sep=" ") if hasattr(v, "hour") else v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _rows(records):
    return Counter(tuple(_norm(x) for x in r) for r in records)


def duckdb_rows(sql: str, source_dir: str, columns: list[str]):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    names = rel.columns
    assert [n.lower() for n in names] == [c.lower() for c in columns], (names, columns)
    return _rows(rel.fetchall())


def spark_rows(df):
    return _rows([tuple(r) for r in df.collect()])


# Free-text columns: both sides must have them, their wording may differ.
FREE_TEXT = ("reason",)


def assert_same(df, sql: str, source_dir: str):
    columns = df.columns
    con_cols = [c for c in columns if c not in FREE_TEXT]
    if len(con_cols) != len(columns):
        df = df.select(*con_cols)
        sql = f"SELECT {', '.join(con_cols)} FROM ({sql}) AS q"
    got = spark_rows(df)
    want = duckdb_rows(sql, source_dir, df.columns)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"missing sample {list(missing)[:3]}, extra sample {list(extra)[:3]}")
