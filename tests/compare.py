"""Multiset comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb


def normalize(value):
    """Plain, hashable Python values: structs and lists become tuples, times become naive UTC."""
    if value is None:
        return None
    if isinstance(value, dict):
        return tuple(normalize(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        if hasattr(value, "asDict"):
            return tuple(normalize(v) for v in value)
        return tuple(normalize(v) for v in value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float):
        return value
    if isinstance(value, decimal.Decimal):
        return float(value)
    if hasattr(value, "item"):
        return value.item()
    return value


def _sort_key(value):
    if value is None:
        return (0, "")
    if isinstance(value, float):
        if math.isnan(value):
            return (1, "nan")
        # Shifted, so that short decimals, as means often are, do not lie where rounding changes.
        return (1, f"{value + 0.000123:.3f}")
    if isinstance(value, tuple):
        return (2, tuple(_sort_key(v) for v in value))
    return (3, str(value))


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def same_rows(left: list[tuple], right: list[tuple], rel: float = 1e-9, abs_tol: float = 1e-6) -> tuple[bool, str]:
    """True when both row lists hold the same multiset of rows (floats within tolerance).

    Rows are bucketed by a coarse key (floats rounded) and matched greedily
    inside each bucket, so near-equal rows that sort alike still pair up.
    """
    if len(left) != len(right):
        return False, f"row counts differ: {len(left)} vs {len(right)}"
    buckets: dict = {}
    for row in right:
        buckets.setdefault(_sort_key(row), []).append(row)
    for row in left:
        candidates = buckets.get(_sort_key(row), [])
        for i, other in enumerate(candidates):
            if _close(row, other, rel, abs_tol):
                candidates.pop(i)
                break
        else:
            near = candidates[:1] or [None]
            return False, f"no match for spark row:\n  spark  {row}\n  duckdb {near[0]}"
    return True, ""


def duckdb_rows(sql: str, root: str, tables: list[str]) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = list(rel.columns)
    return cols, [tuple(normalize(v) for v in row) for row in rel.fetchall()]


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return list(df.columns), [tuple(normalize(v) for v in row) for row in df.collect()]
