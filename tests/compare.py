"""Multiset comparison of Spark results with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
from pyspark.sql import DataFrame


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float)):
        f = float(v)
        if math.isnan(f):
            return None
        r = float(f"{f:.9g}")
        return int(r) if r.is_integer() else r
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day).isoformat(sep=" ")
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "tolist"):
        return norm(v.tolist())
    return v


def rows_of_spark(df: DataFrame) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in df.collect()]


def rows_of_sql(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(norm(x) for x in r) for r in cur.fetchall()]


def _sort_key(row):
    exact = tuple((0, "") if v is None else (1, repr(v)) for v in row if not isinstance(v, float))
    approx = tuple(round(v, 4) for v in row if isinstance(v, float))
    return exact, approx


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=2e-8, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str) -> None:
    """Same columns and the same multiset of rows; floats equal to about 1e-8 relative (values are kept to 9 digits)."""
    names, expected = rows_of_sql(con, sql)
    assert df.columns == names, (df.columns, names)
    got = rows_of_spark(df)
    e, g = Counter(expected), Counter(got)
    if e == g:
        return
    # Sums taken in another order may differ in the last digits.
    a, b = sorted(got, key=_sort_key), sorted(expected, key=_sort_key)
    if len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b)):
        return
    missing = list((e - g).elements())[:5]
    extra = list((g - e).elements())[:5]
    raise AssertionError(f"{len(got)} vs {len(expected)} rows; missing {missing}; extra {extra}")
