"""Compare a Spark result with its DuckDB reference SQL as multisets of rows."""

from __future__ import annotations

import math
import os
from datetime import date, datetime
from decimal import Decimal

import duckdb

from souk.oracle import reference_sql

RAW_TABLES = ["order_headers", "customers", "order_items", "payments", "reviews", "products",
              "product_categories", "sellers", "geolocation"]


def duckdb_rows(tables_dir: str, name: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in RAW_TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(reference_sql(name))
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _key(row):
    return tuple((v is None, str(type(v).__name__) if v is not None else "", v if v is not None else 0)
                 if not isinstance(v, (list, dict)) else (False, "x", str(v)) for v in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, date) and isinstance(b, date):
        return a == b
    return a == b


def assert_matches_reference(df, tables_dir: str, name: str, ordered: bool = False) -> None:
    expected_cols, expected = duckdb_rows(tables_dir, name)
    assert df.columns == expected_cols, (df.columns, expected_cols)
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    want = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(want), (name, len(got), len(want))
    if not ordered:
        got = sorted(got, key=_key)
        want = sorted(want, key=_key)
    for g, w in zip(got, want):
        assert all(_close(a, b) for a, b in zip(g, w)), (name, g, w)
