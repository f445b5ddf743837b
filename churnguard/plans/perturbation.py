"""Jobs that make seeded drifted copies of the training extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnguard import presets
from churnguard.operators import perturb
from churnguard.plans.common import scratch, table


def simulate_drift(spark: SparkSession, folder: str) -> DataFrame:
    """A drifted copy of churn_base (seed 42, chance 0.3), written as a new table."""
    drifted = perturb.simulate_drift(table(spark, folder, "churn_base"))
    path = f"{scratch(spark, 'simulate_drift')}/drifted_extract"
    drifted.write.parquet(path)
    return spark.read.parquet(path)


def perturb_float(spark: SparkSession, folder: str) -> DataFrame:
    """Seeded noise on MonthlyCharges: up to 10% of its mean, rounded to cents, never below 0."""
    df = table(spark, folder, "churn_base").select(presets.KEY, presets.MONTHLY_CHARGES)
    return perturb.perturb_float(df, [presets.MONTHLY_CHARGES], presets.KEY)


def perturb_int(spark: SparkSession, folder: str) -> DataFrame:
    """Seeded noise on tenure: a truncated step of -9 to 9 months, never below 0."""
    df = table(spark, folder, "churn_base").select(presets.KEY, presets.TENURE)
    return perturb.perturb_int(df, [presets.TENURE], presets.KEY)


def perturb_categorical(spark: SparkSession, folder: str) -> DataFrame:
    """Seeded uniform redraw of Contract from its distinct values."""
    df = table(spark, folder, "churn_base").select(presets.KEY, "Contract")
    return perturb.perturb_categorical(df, ["Contract"], presets.KEY)
