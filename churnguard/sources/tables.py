"""Reading the project's tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from churnguard import presets

DECLARED: dict[str, T.StructType] = {
    "churn_base": presets.EXTRACT_SCHEMA,
    "churn_candidate": presets.EXTRACT_SCHEMA,
    "score_requests": presets.REQUEST_SCHEMA,
    "churn_outcomes": presets.OUTCOMES_SCHEMA,
    "model_versions": presets.MODEL_VERSIONS_SCHEMA,
    "model_codes": presets.MODEL_CODES_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def stream_source(folder: str, name: str) -> str:
    """A stream source path for table `name`: a pattern matching exactly its file
    (or folder), since a file stream watches folders or patterns, not single files."""
    return f"{folder.rstrip('/')}/{name}[.]parquet"


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a Parquet table, with a declared schema when one is given (no inference)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table `name` from a folder of Parquet tables, with its declared schema if it has one."""
    return read_parquet(spark, table_path(folder, name), DECLARED.get(name))


def read_extract(spark: SparkSession, path: str) -> DataFrame:
    """Read a customer extract with the declared extract schema."""
    return read_parquet(spark, path, presets.EXTRACT_SCHEMA)
