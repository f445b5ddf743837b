"""CSV extracts: reading with a header and type inference, and writing with a header.

White space inside fields is kept both ways; an empty field is null. Quotes
inside quoted text are doubled, as CSV files from spreadsheets and CRM exports
do. Writing replaces the file set of a versioned table: readers see the earlier
one until the new one is complete, and files are written by the executors in
parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnguard.sources.versioned import VersionedTable

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_csv(
    spark: SparkSession, path: str, schema: T.StructType | None = None, infer: bool = True,
    key_columns: Sequence[str] = (),
) -> DataFrame:
    """Read CSV with a header. With a schema nothing is inferred; otherwise types
    are inferred when `infer`, and key columns are widened to bigint so that row
    keys keep one type whatever their size."""
    reader = spark.read.options(**CSV_OPTIONS)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "true" if infer else "false")
    df = reader.csv(path)
    return df.withColumns({k: F.col(k).cast("bigint") for k in key_columns})


def write_csv(df: DataFrame, table: VersionedTable) -> int:
    """Replace a table's CSV files (header, no index); returns the new version."""
    return table.replace(df, fmt="csv", **CSV_OPTIONS, emptyValue="")


def read_csv_version(table: VersionedTable, version: int | None = None) -> DataFrame:
    """Read a CSV version back as text, without type inference."""
    return table.read(version, fmt="csv", **CSV_OPTIONS, inferSchema="false")
