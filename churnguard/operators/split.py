"""Seeded train/test splits that do not depend on row order or partitioning.

Each row's place is decided by a repeatable draw of its key (see
churnguard.functions.draws), never by its position in the table.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnguard.functions.draws import draw_bits_sql, uniform_sql

# The exact split counts rows in 2^16 draw buckets; only the one bucket that
# straddles the cut is ranked row by row.
BUCKET_BITS = 16


def split_approx(df: DataFrame, key: str, test_size: float = 0.2, seed: int = 42, salt: str = "split") -> DataFrame:
    """Add `side`: 'test' when the row's draw is below test_size, else 'train'.

    A row's side never depends on other rows; the test share is near test_size.
    """
    return df.withColumn("side", F.expr(f"CASE WHEN {uniform_sql(key, salt, seed)} < {test_size!r}D THEN 'test' ELSE 'train' END"))


def exact_split(df: DataFrame, key: str, test_size: float = 0.2, seed: int = 42, salt: str = "split") -> DataFrame:
    """Add `side` so that exactly ceil(test_size * n) rows are 'test'.

    The test side is the rows with the smallest (draw, key). Rows are counted
    per draw bucket (a small aggregate), and the bucket where the running count
    crosses the cut is found on that aggregate. Only that bucket's rows are
    ordered, to find the last (draw, key) that belongs to the test side; every
    row is then compared with it in one projection. No global sort of the table
    and no single-partition exchange of its rows take place, and the cut is
    computed once, eagerly.
    The key must be unique for the result to be repeatable.
    """
    shift = 32 - BUCKET_BITS
    drawn = df.select(F.expr(draw_bits_sql(key, salt, seed)).alias("_h"), F.col(key).alias("_k"))
    bucket = F.expr(f"shiftright(_h, {shift})")

    counts = drawn.groupBy(bucket.alias("_b")).agg(F.count(F.lit(1)).alias("_n"))
    running = counts.select(
        "_b",
        "_n",
        F.sum("_n").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)).alias("_cum"),
        F.sum("_n").over(Window.partitionBy()).alias("_total"),
    ).withColumn("_wanted", F.ceil(F.lit(test_size) * F.col("_total")))
    cut = running.where(F.col("_cum") >= F.col("_wanted")).agg(
        F.min_by(F.struct(F.col("_b").alias("b"), (F.col("_wanted") - F.col("_cum") + F.col("_n")).alias("need")), F.col("_b")).alias("cut")
    ).first()["cut"]
    if cut is None:
        return df.withColumn("side", F.lit("train"))
    first = drawn.where(bucket == F.lit(cut["b"])).orderBy("_h", "_k").limit(cut["need"])
    last = first.agg(F.max(F.struct("_h", "_k")).alias("last")).first()["last"]
    draw = F.expr(draw_bits_sql(key, salt, seed))
    in_test = (draw < F.lit(last["_h"])) | ((draw == F.lit(last["_h"])) & (F.col(key) <= F.lit(last["_k"])))
    return df.withColumn("side", F.when(in_test, "test").otherwise("train"))


def test_count(n: int, test_size: float = 0.2) -> int:
    """Rows the exact split puts on the test side of an n-row table."""
    return math.ceil(test_size * n)


def side_filter(side: str) -> Column:
    return F.col("side") == F.lit(side)
