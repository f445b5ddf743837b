"""Shared steps of the jobs: reading the tables and the standard preparations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnguard import presets
from churnguard.operators import prepare, scoring
from churnguard.operators.split import exact_split
from churnguard.sources.tables import read_table
from churnguard.sources.versioned import VersionedTable
from churnguard.workspace import run_folder, shared_root


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def prepared(df: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The live preparation of an extract: (encoded table, dictionary, fill row)."""
    return prepare.prepare_extract(
        df,
        total_charges=presets.TOTAL_CHARGES,
        identifier=presets.CUSTOMER,
        text_columns=presets.ENCODED_STRINGS,
        float_columns=[presets.MONTHLY_CHARGES],
    )


def latest_state(spark: SparkSession, folder: str, model_name: str = presets.MODEL_NAME, version: int | None = None) -> scoring.Models:
    """A registered version ready for scoring; the latest when version is None."""
    versions = scoring.select_version(table(spark, folder, "model_versions"), model_name, version)
    codes = table(spark, folder, "model_codes")
    return scoring.load_models(versions, codes)


def test_side(df: DataFrame) -> DataFrame:
    """Rows of the exact 80/20 split's test side, keyed by record_id."""
    return exact_split(df, presets.KEY).where(F.col("side") == "test").drop("side")


def versioned(spark: SparkSession, name: str) -> VersionedTable:
    """A versioned table kept under the shared folder, for results that replace earlier ones."""
    return VersionedTable(spark, f"{shared_root(spark)}/churnguard/tables/{name}")


def write_and_read(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write df as the next version of a named result table and read it back."""
    t = versioned(spark, name)
    v = t.write(df)
    return t.read(v)


def scratch(spark: SparkSession, job: str) -> str:
    return run_folder(spark, job)
