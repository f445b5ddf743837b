"""Repeatable uniform draws keyed by a row key, independent of partitioning.

A draw is the first 32 bits of MD5('<seed>:<salt>:<key>') divided by 2^32, so the
same key, salt and seed give the same value in any engine and on any layout of
the rows. Different salts give independent draws for different purposes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnguard.functions.sql import q, text


def draw_bits_sql(key: str, salt: str, seed: int = 42) -> str:
    """SQL for the draw as an unsigned 32-bit integer (bigint in 0 .. 2^32 - 1)."""
    body = f"concat_ws(':', {text(str(seed))}, {text(salt)}, CAST({q(key)} AS STRING))"
    return f"CAST(conv(substr(md5({body}), 1, 8), 16, 10) AS BIGINT)"


def uniform_sql(key: str, salt: str, seed: int = 42) -> str:
    """SQL for the draw as a double in [0, 1)."""
    return f"({draw_bits_sql(key, salt, seed)} / 4294967296D)"


def draw_bits(key: str, salt: str, seed: int = 42) -> Column:
    return F.expr(draw_bits_sql(key, salt, seed))


def uniform(key: str, salt: str, seed: int = 42) -> Column:
    return F.expr(uniform_sql(key, salt, seed))
