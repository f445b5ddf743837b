"""Text-to-number parsing that turns bad text into null instead of failing.

Spark's own cast accepts forms such as 'NaN', 'Infinity' and '1d'. Exported
charges must be plain decimal numbers, so the text is checked against a pattern
before the cast; everything else becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnguard.functions.sql import q

# A decimal number with optional sign, fraction and exponent, white space around it.
DECIMAL_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"

INT_MIN = -2147483648
INT_MAX = 2147483647

_PATTERN_SQL = "'" + DECIMAL_TEXT.replace("\\", "\\\\") + "'"


def parse_decimal_sql(x: str) -> str:
    """SQL for the double value of text expression x, or null."""
    d = f"(CASE WHEN {x} RLIKE {_PATTERN_SQL} THEN try_cast({x} AS DOUBLE) END)"
    return f"(CASE WHEN abs({d}) < CAST('Infinity' AS DOUBLE) THEN {d} END)"


def parse_int_sql(x: str) -> str:
    """SQL for the value of text expression x truncated toward zero to int, or null."""
    d = parse_decimal_sql(x)
    return f"(CASE WHEN {d} > {INT_MIN - 1}D AND {d} < {INT_MAX + 1}D THEN CAST({d} AS INT) END)"


def nan_to_null_sql(x: str) -> str:
    return f"(CASE WHEN NOT isnan({x}) THEN {x} END)"


def decimal_text_sql(x: str) -> str:
    """SQL for the shortest text that gives the double x again, without an exponent below 1e27."""
    plain = f"CAST(try_cast(CAST({x} AS STRING) AS DECIMAL(38, 10)) AS STRING)"
    return f"(CASE WHEN abs({x}) >= 1e7D THEN coalesce(regexp_replace({plain}, '(\\\\.\\\\d+?)0+$', '$1'), CAST({x} AS STRING)) ELSE CAST({x} AS STRING) END)"


def valid_number_sql(x: str) -> str:
    return f"({x} IS NOT NULL AND NOT isnan({x}))"


def _name(c: str | Column) -> str:
    if not isinstance(c, str):
        raise TypeError("pass a column name")
    return q(c)


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes null; everything else is unchanged."""
    if isinstance(c, str):
        return F.expr(nan_to_null_sql(q(c)))
    return F.when(~F.isnan(c), c)


def valid_number(c: str | Column) -> Column:
    """True when a double is neither null nor NaN."""
    if isinstance(c, str):
        return F.expr(valid_number_sql(q(c)))
    return c.isNotNull() & ~F.isnan(c)


def parse_decimal(c: str) -> Column:
    """Parse a text column as a double; unparsable, blank, NaN and infinite values give null."""
    return F.expr(parse_decimal_sql(_name(c)))


def parse_int(c: str) -> Column:
    """Parse a text column as a number and truncate toward zero; outside the int range gives null."""
    return F.expr(parse_int_sql(_name(c)))
