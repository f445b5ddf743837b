"""Versioned tables: every write is a new, complete version; readers see the newest.

A versioned table is a folder with one sub-folder per version and a small log
table, `_log`, with one row per committed version. A version is written first
and logged only after its write succeeded, so a reader that resolves the newest
logged version never sees a partial write or a mix of two versions, and older
versions stay readable by number. Nothing is ever overwritten. `replace` also
removes the versions that this process wrote before, and no others.
One writer at a time is assumed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnguard.workspace import remove_folder

LOG_SCHEMA = T.StructType([
    T.StructField("version", T.IntegerType()),
    T.StructField("path", T.StringType()),
    T.StructField("fmt", T.StringType()),
    T.StructField("committed_at", T.TimestampNTZType()),
])


#: Folders of versions written by this process.
_written: set[str] = set()


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_path = f"{self.root}/_log"

    def log(self) -> DataFrame:
        try:
            return self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path)
        except Exception as err:  # no version committed yet
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return self.spark.createDataFrame([], LOG_SCHEMA)
            raise

    def latest_version(self) -> int | None:
        row = self.log().agg(F.max("version").alias("v")).first()
        return row["v"] if row else None

    def write(self, df: DataFrame, fmt: str = "parquet", **options) -> int:
        """Write df as the next version and commit it; returns the version number."""
        version = (self.latest_version() or 0) + 1
        path = f"{self.root}/v{version:06d}"
        writer = df.write.mode("errorifexists").format(fmt)
        for k, v in options.items():
            writer = writer.option(k, v)
        writer.save(path)
        _written.add(path)
        entry = self.spark.createDataFrame(
            [(version, path, fmt, dt.datetime.now())], LOG_SCHEMA
        )
        entry.coalesce(1).write.mode("append").parquet(self.log_path)
        return version

    def replace(self, df: DataFrame, fmt: str = "parquet", **options) -> int:
        """Write df as the next version; once it is committed, remove this process's earlier ones.

        A removed version can no longer be read by number.
        """
        version = self.write(df, fmt, **options)
        earlier = {r["path"] for r in self.log().where(F.col("version") < version).select("path").collect()}
        for path in sorted(earlier & _written):
            remove_folder(self.spark, path)
            _written.discard(path)
        return version

    def path_of(self, version: int | None = None) -> str:
        log = self.log()
        if version is None:
            version = self.latest_version()
            if version is None:
                raise FileNotFoundError(f"no committed version in {self.root}")
        row = log.where(F.col("version") == version).select("path").first()
        if row is None:
            raise FileNotFoundError(f"version {version} of {self.root} is not committed")
        return row["path"]

    def read(self, version: int | None = None, schema: T.StructType | None = None, fmt: str = "parquet", **options) -> DataFrame:
        reader = self.spark.read.format(fmt)
        if schema is not None:
            reader = reader.schema(schema)
        for k, v in options.items():
            reader = reader.option(k, v)
        return reader.load(self.path_of(version))
