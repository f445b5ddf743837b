"""Which messages a stream has already taken, however long ago.

The log is delivered at least once, and a copy can come at any time. Spark's own deduplication would keep
every id in the stream's state for ever, or forget old ones. Here the ids are a table with a folder for each
day of receipt and files ordered by a hash of the id, so that a busy day is many files with a range of hashes
each. Copies of a message are identical, so a batch reads only the days and ranges that its own messages
belong to; everything else stays unread on disk.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnguard.operators import requests

#: Parts of a day by which its files are ordered.
PARTS = 4096

_PLACE = ["to_date(received_at) AS day", f"CAST(pmod(xxhash64(request_id), {PARTS}) AS INT) AS part"]


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Write df, replacing only the partitions that it has rows for."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path)


def read_days(spark: SparkSession, path: str, days: Collection[dt.date], schema: str) -> DataFrame:
    """The rows of some days of a table partitioned by `day` first; other days are not even listed."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    folders = [jvm.org.apache.hadoop.fs.Path(f"{path}/day={day}") for day in sorted(days)]
    found = [folder.toString() for folder in folders if folder.getFileSystem(conf).exists(folder)]
    if not found:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*found)


def unseen(batch: DataFrame, batch_id: int, index: str, derived: DataFrame | None = None) -> DataFrame:
    """The batch's distinct messages that no earlier batch has taken.

    `derived` may hold what was made of each message (with its request_id), to be returned instead.
    """
    distinct = requests.dedupe(batch if derived is None else derived)
    if not batch_id:
        return distinct
    touched = batch.selectExpr(*_PLACE).groupBy("day").agg(F.collect_set("part").alias("parts")).collect()
    parts = sorted({p for r in touched for p in r["parts"]})
    taken = read_days(batch.sparkSession, index, [r["day"] for r in touched], "request_id bigint, part int, day date, batch_id bigint")
    taken = taken.where((F.col("batch_id") < batch_id) & F.col("part").isin(parts))
    return distinct.join(taken.select("request_id"), "request_id", "left_anti")


def mark_seen(messages: DataFrame, batch_id: int, index: str) -> None:
    """Remember a batch's messages. A batch that is replayed replaces its own entries only."""
    ids = messages.selectExpr("request_id", *_PLACE).repartitionByRange("day", "part").sortWithinPartitions("day", "part")
    overwrite_partitions(ids.withColumn("batch_id", F.lit(batch_id)), index, ["day", "batch_id"])
