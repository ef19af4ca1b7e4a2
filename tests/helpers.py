"""Comparison helpers for test results."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, type(x).__name__, str(x)) for x in row)


def normalized(rows) -> list[tuple]:
    """Rows as tuples with doubles rounded to 9 significant digits, in a
    canonical order (for multiset comparison)."""
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same_rows(spark_df, duck_con, sql: str) -> None:
    """The Spark result equals the DuckDB result as a multiset, with the same
    column names."""
    rel = duck_con.execute(sql)
    cols = [d[0] for d in rel.description]
    expected = normalized(rel.fetchall())
    actual = normalized(spark_df.collect())
    assert spark_df.columns == cols
    assert len(actual) == len(expected)
    assert actual == expected


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)
