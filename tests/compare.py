"""Helpers to compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = (
    "person", "person_contact", "shop_customer", "employee", "optometrist", "shop_supplier",
    "product", "warranty", "prescription", "buys_details", "sells_details", "supplies_details",
)


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _close(a, b) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, (int, float)) and isinstance(b, (int, float)):
            return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
        return False
    return a == b


def _key(row):
    return tuple((x is None, str(_norm(x)) if not isinstance(_norm(x), float) else f"{_norm(x):.6g}") for x in row)


def assert_same_rows(spark_rows, duck, ordered: bool = False):
    """Compare row lists; floats within 1e-9 relative, decimals by value."""
    got = [tuple(r) for r in spark_rows]
    want = [tuple(r) for r in duck]
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}\n{got[:5]}\n{want[:5]}"
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    for g, w in zip(got, want):
        assert len(g) == len(w) and all(_close(a, b) for a, b in zip(g, w)), f"{g} != {w}"
