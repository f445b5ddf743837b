"""Streaming monitors over the request log and its scores.

Daily PSI monitors keep how often each value occurred, by day and batch. These counts
add up, so after each batch the days it touched (late messages included) are
recomputed from their own counts, and only those days' result rows are replaced.
The stream itself keeps no state.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from churnguard.operators import drift, requests
from churnguard.streaming.scoring import request_stream
from churnguard.streaming.seen import mark_seen, overwrite_partitions, read_days, unseen


def daily_psi(baseline: DataFrame, counts: DataFrame, value: str = "_x") -> DataFrame:
    """Per day: n_new, psi of the day's values (each occurring `n` times) against the whole baseline, drifted."""
    report = drift.psi_report(baseline, counts, value, by=["day"], new_count="n")
    return report.select("day", "n_new", "psi", "drifted")


def start_daily_psi_stream(
    spark: SparkSession,
    source: str,
    baseline: DataFrame,
    day_values: Callable[[DataFrame, int], DataFrame],
    samples_path: str,
    results_path: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start a daily PSI monitor over the request stream.

    `day_values(valid_messages, batch_id)` turns a batch's valid messages into
    (day, _x) rows. Their counts are stored under day/batch partitions, and every
    day the batch touched is recomputed from all of its stored counts.
    """
    seen = f"{samples_path}_seen"

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        fresh = unseen(batch, batch_id, seen).persist()
        values = day_values(requests.validated(fresh).where(F.col("valid")), batch_id).where(F.col("_x").isNotNull())
        counts = values.groupBy("day", "_x").agg(F.count(F.lit(1)).alias("n")).withColumn("batch_id", F.lit(batch_id)).persist()
        try:
            touched = [r["day"] for r in counts.select("day").distinct().collect()]
            if touched:
                overwrite_partitions(counts.repartition("day"), samples_path, ["day", "batch_id"])
                stored = read_days(spark, samples_path, touched, "_x double, n bigint, day date, batch_id bigint")
                overwrite_partitions(daily_psi(baseline, stored), results_path, ["day"])
            mark_seen(fresh, batch_id, seen)
        finally:
            counts.unpersist()
            fresh.unpersist()

    writer = request_stream(spark, source).writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


DAILY_SCHEMA = "day date, n_new bigint, psi double, drifted boolean"


def read_daily(spark: SparkSession, results_path: str) -> DataFrame:
    """The daily results; no rows when no day has had a value yet."""
    try:
        stored = spark.read.parquet(results_path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err):
            return spark.createDataFrame([], DAILY_SCHEMA)
        raise
    return stored.select(F.col("day").cast("date").alias("day"), "n_new", "psi", "drifted")
