"""Jobs for the repeatable draws and the seeded train/test splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnguard import presets
from churnguard.functions.draws import uniform
from churnguard.operators.split import exact_split, split_approx
from churnguard.plans.common import scratch, table


def uniform_draws(spark: SparkSession, folder: str) -> DataFrame:
    """The 'split' and 'pick' draws of every churn_base row."""
    df = table(spark, folder, "churn_base")
    return df.select(
        presets.KEY,
        uniform(presets.KEY, "split").alias("u_split"),
        uniform(presets.KEY, "pick").alias("u_pick"),
    )


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Exact 80/20 split of churn_base; writes both sides and returns each row's side."""
    work = scratch(spark, "train_test_split")
    sided = exact_split(table(spark, folder, "churn_base"), presets.KEY)
    sided.write.partitionBy("side").parquet(f"{work}/sides")
    out = spark.read.parquet(f"{work}/sides")
    return out.select(presets.KEY, F.col("side").cast("string"))


def split_approx_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each row's side in the cheap split: test when its draw is below 0.2."""
    df = table(spark, folder, "churn_base").select(presets.KEY)
    return split_approx(df, presets.KEY)
