"""Comparison helpers: order-insensitive row comparison and DuckDB views."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["coffee_sales", "coffee_fixes", "coffee_resends", "coffee_slips", "bios", "results"]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def canon(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def duck_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


def assert_same_rows(got, want):
    g, w = canon(got), canon(want)
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    assert g == w, f"first differences: {[x for x in g if x not in set(w)][:3]} vs " \
                   f"{[x for x in w if x not in set(g)][:3]}"
