"""Comparing a Spark job's rows with a DuckDB reference statement's rows.

Rows are compared as multisets. Values are normalised first: decimals and
floats become floats compared with a tight tolerance, timestamps become
naive UTC datetimes, maps become sorted item tuples and structs tuples.
"""

from __future__ import annotations

import datetime as dt
import json
import math
from collections.abc import Iterable
from decimal import Decimal
from pathlib import Path

import duckdb

from costlens.sources.tables import SOURCE_TABLES

REL_TOL = 1e-9
ABS_TOL = 1e-6


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SOURCE_TABLES:
        path = Path(tables_dir) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()


def normalise(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, (Decimal, float, int)) and not isinstance(value, bool):
        return float(value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, dict):
        if set(value) == {"key", "value"}:
            return tuple(sorted((normalise(value["key"]),), key=repr))
        return tuple(normalise(v) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(normalise(v) for v in value)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if isinstance(value, str) and value[:1] in "[{":
        # JSON text compares as parsed JSON, whatever the key order or spacing.
        try:
            return "json:" + json.dumps(json.loads(value), sort_keys=True)
        except ValueError:
            return value
    return value


def normalise_map(value):
    if value is None:
        return None
    items = value.items() if isinstance(value, dict) else value
    return tuple(sorted((str(k), v) for k, v in items))


def _sort_key(row: tuple) -> str:
    def key(v):
        if isinstance(v, float):
            return f"{round(v, 4):.4f}"
        return repr(v)
    return "|".join(key(v) for v in row)


def values_equal(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=REL_TOL, abs_tol=ABS_TOL)
        except (TypeError, ValueError):
            return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(values_equal(x, y) for x, y in zip(a, b))
    return a == b


def compare_rows(actual: Iterable[tuple], expected: Iterable[tuple],
                 map_columns: Iterable[int] = ()) -> list[str]:
    """Differences between two multisets of rows (empty when they match)."""
    maps = set(map_columns)

    def prep(row):
        return tuple(normalise_map(v) if i in maps else normalise(v) for i, v in enumerate(row))

    a = sorted((prep(r) for r in actual), key=_sort_key)
    e = sorted((prep(r) for r in expected), key=_sort_key)
    problems = []
    if len(a) != len(e):
        problems.append(f"row count {len(a)} != expected {len(e)}")
    for i, (x, y) in enumerate(zip(a, e)):
        if not values_equal(x, y):
            problems.append(f"row {i}: {x!r} != {y!r}")
            if len(problems) > 5:
                break
    return problems
