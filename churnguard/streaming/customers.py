"""The current score of every customer, kept up to date by the scoring stream.

Every scoring batch stores its newest score and number of requests per customer
under its own batch id, so a batch that is replayed replaces what it stored
before and no request counts twice. Readers merge the batches; every
MERGE_EVERY batches the stream stores the merged table, so that a reader never
has more than that many batches to merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnguard.streaming.scoring import write_batch_partition

MERGE_EVERY = 50
COLUMNS = ["request_id", "sent_at", "model_version", "score", "prediction"]


def _newest(scores: DataFrame) -> DataFrame:
    """Per customer: the scored request sent last (ties: larger id) and the number of scored requests."""
    rows = scores.where("customerID IS NOT NULL AND score IS NOT NULL")
    return rows.groupBy("customerID").agg(
        F.max_by(F.struct(*COLUMNS), F.struct("sent_at", "request_id")).alias("latest"), F.count(F.lit(1)).alias("n_requests")
    )


def _merged(parts: DataFrame) -> DataFrame:
    return parts.groupBy("customerID").agg(
        F.max_by("latest", F.struct("latest.sent_at", "latest.request_id")).alias("latest"), F.sum("n_requests").alias("n_requests")
    )


def _stored(spark: SparkSession, path: str, last: int) -> DataFrame:
    """What batches up to `last` have stored: the last merged table and the batches after it."""
    merged = (last + 1) // MERGE_EVERY * MERGE_EVERY - 1
    batches = spark.read.parquet(f"{path}/batches").where(F.col("batch_id").between(merged + 1, last)).drop("batch_id")
    if merged < 0:
        return batches
    return batches.unionByName(spark.read.parquet(f"{path}/merged/batch_id={merged}"))


def store_customer_scores(scores: DataFrame, path: str, batch_id: int) -> None:
    """Bring the customer table at `path` up to date with one scoring batch.

    The merged table is written before the batch's own rows: a reader that sees
    the batch can rely on it.
    """
    own = _newest(scores)
    if (batch_id + 1) % MERGE_EVERY == 0:
        earlier = _stored(scores.sparkSession, path, batch_id - 1).unionByName(own) if batch_id else own
        write_batch_partition(_merged(earlier), f"{path}/merged", batch_id)
    write_batch_partition(own, f"{path}/batches", batch_id)


def read_customer_scores(spark: SparkSession, path: str) -> DataFrame:
    """One row per customer: the values of the newest scored request, and n_requests."""
    last = spark.read.parquet(f"{path}/batches").agg(F.max("batch_id").alias("b")).first()["b"]
    current = _merged(_stored(spark, path, -1 if last is None else last))
    return current.select("customerID", *[F.col(f"latest.{c}").alias(c) for c in COLUMNS], "n_requests")
