"""Multiset comparison of Spark results with DuckDB expected-result SQL."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("amenity_points", "geocode_responses", "city_boundaries", "photos")


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def normalize(rows, digits: int = 8) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


def _close(a, b, tol: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def _sort_key(row):
    return tuple((x is None, str(_norm(x, 9))) for x in row)


def assert_same_rows(spark_rows, expected_rows, tol: float = 1e-9):
    """Equal multisets of rows; doubles may differ by a relative ``tol``."""
    got = sorted((tuple(_norm(v, 15) for v in r) for r in spark_rows), key=_sort_key)
    want = sorted((tuple(_norm(v, 15) for v in r) for r in expected_rows), key=_sort_key)
    if len(got) == len(want) and all(_close(a, b, tol) for a, b in zip(got, want)):
        return
    cg, cw = normalize(got, 6), normalize(want, 6)
    missing, extra = cw - cg, cg - cw
    raise AssertionError(
        f"{len(got)} rows vs {len(want)} expected; "
        f"missing e.g. {list(missing)[:3]}, extra e.g. {list(extra)[:3]}")
