"""Helpers for writing column expressions as Spark SQL text.

A SQL expression string is handed to the JVM in one call and parsed there, so
wide expressions (scoring, binning, draws) are built with a few calls instead
of one per expression node.
"""

from __future__ import annotations

import math


def q(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def dbl(v: float | None) -> str:
    """A double literal."""
    if v is None:
        return "CAST(NULL AS DOUBLE)"
    v = float(v)
    if math.isnan(v):
        return "CAST('NaN' AS DOUBLE)"
    if math.isinf(v):
        return "CAST('Infinity' AS DOUBLE)" if v > 0 else "CAST('-Infinity' AS DOUBLE)"
    return f"({repr(v)}D)"


def text(v: str | None) -> str:
    """A string literal."""
    if v is None:
        return "CAST(NULL AS STRING)"
    return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"


def add(terms: list[str]) -> str:
    return "(" + " + ".join(terms) + ")" if terms else "0"
