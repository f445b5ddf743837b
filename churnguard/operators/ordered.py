"""Ranks and running sums over a whole DataFrame in a given order.

A plain `Window.orderBy(...)` without partitioning moves every row into one
task. Here the rows are range partitioned on the order instead; each range is
ranked and summed on its own, and the totals of the earlier ranges (one row per
range, so a table of bounded size) are broadcast back as offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnguard.workspace import materialize


def _as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def global_order(
    df: DataFrame,
    order: Sequence[str | Column],
    sums: Sequence[str] = (),
    rank_name: str = "rank",
    partitions: int | None = None,
) -> DataFrame:
    """Add a 1-based `rank` in the given order and, per column c in sums, `cum_<c>`:
    the running total of c up to and including the row.

    Rows that tie on the whole order get distinct ranks in an arbitrary order,
    so the order should end with a unique key.
    """
    spark = df.sparkSession
    order_cols = [_as_col(c) for c in order]
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(df.repartitionByRange(parts, *order_cols).withColumn("_pid", F.spark_partition_id()))

    totals = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"), *[F.sum(c).alias(f"_t_{c}") for c in sums])
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_pid",
        F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off_rank"),
        *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_off_{c}") for c in sums],
    )
    within = Window.partitionBy("_pid").orderBy(*order_cols)
    running = within.rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.select(
        "*",
        F.row_number().over(within).alias("_rn"),
        *[F.sum(c).over(running).alias(f"_run_{c}") for c in sums],
    )
    out = local.join(F.broadcast(offsets), "_pid")
    return out.select(
        *[F.col(c) for c in df.columns],
        (F.col("_off_rank") + F.col("_rn")).cast("bigint").alias(rank_name),
        *[(F.col(f"_off_{c}") + F.col(f"_run_{c}")).alias(f"cum_{c}") for c in sums],
    )
