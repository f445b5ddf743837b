"""Order-insensitive comparison of a Spark result with a DuckDB result.

Doubles compare to a number of significant digits, since parallel sums may
differ in the last bits; so does decimal text (a mean written out as text).
"""

from __future__ import annotations

import math

import duckdb

TABLES = ["churn_base", "churn_candidate", "score_requests", "model_versions", "model_codes", "churn_outcomes"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.{digits}g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, str) and any(ch.isdigit() for ch in v) and "." in v:
        try:
            return _norm(float(v), digits)
        except ValueError:
            return v
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def normalized(rows, digits: int = 9) -> list[tuple]:
    out = [tuple(_norm(x, digits) for x in r) for r in rows]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def assert_same(spark_df, con: duckdb.DuckDBPyConnection, sql: str, digits: int = 9) -> None:
    expected = con.sql(sql)
    assert list(spark_df.columns) == list(expected.columns), (spark_df.columns, expected.columns)
    got = normalized(spark_df.collect(), digits)
    want = normalized(expected.fetchall(), digits)
    assert len(got) == len(want), (len(got), len(want))
    diffs = [(a, b) for a, b in zip(got, want) if a != b]
    assert not diffs, diffs[:3]
