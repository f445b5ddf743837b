"""Streaming scoring of the request log.

The request log is read as a stream in arrival order. Redelivered copies of a
message (same request_id, identical row) are dropped with an index of the messages
that earlier batches have taken, so a message is never too old to be scored; invalid
messages go to a quarantine table with their reason, and valid ones are scored
with the model version in effect when the message was received. Each micro-batch
re-reads the model registry, so a newly registered version is used from the next
batch on, without a restart.

Sinks are written per micro-batch into a partition named after the batch id,
replacing only that batch's own partition, so a batch replayed after a restart
is written again instead of appended twice; with the checkpoint this gives
each request_id exactly once in the result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from churnguard import presets
from churnguard.operators import requests, scoring
from churnguard.streaming.seen import mark_seen, unseen

#: Files of the log that one micro-batch reads at most.
MAX_FILES_PER_BATCH = 256

SCORE_COLUMNS = ["request_id", "received_at", "sent_at", "client", "customerID", "model_version", "score", "p_positive", "prediction"]


def registry_state(versions: DataFrame, codes: DataFrame, model_name: str = presets.MODEL_NAME) -> scoring.Models:
    """Every version of a model ready for scoring, each with its interval in effect."""
    return scoring.load_models(scoring.effective_intervals(versions, model_name), codes)


def score_valid_requests(
    valid: DataFrame, state: scoring.Models, at: str = "received_at", attach_in_effect: bool = True, keep: Sequence[str] = ()
) -> DataFrame:
    """Score parsed valid messages. With attach_in_effect, each row uses the version
    in effect at `at`; otherwise `state` is one version applied to every row.
    `keep` names further columns to keep."""
    rows = requests.parsed_fields(valid)
    if attach_in_effect:
        rows = scoring.attach_model_in_effect(rows, state, at)
    scored = scoring.score_raw(
        rows, None if attach_in_effect else state, keep=("request_id", "received_at", "sent_at", "client", "body_customerID", *keep)
    )
    return scored.withColumnRenamed("body_customerID", "customerID").select(*SCORE_COLUMNS, *keep)


def judge_requests(raw: DataFrame, state: scoring.Models) -> DataFrame:
    """Every stored message with its scores, or with the reason and body if it is invalid.

    Bodies are most of the log. Valid ones are left behind here, before copies are
    dropped, so that they are neither shuffled nor cached.
    """
    checked = requests.validated(raw).withColumn("rejected", F.when(~F.col("valid"), F.col("body")))
    return score_valid_requests(checked.withColumn("body", F.when(F.col("valid"), F.col("body"))), state, keep=("valid", "reason", "rejected"))


def split_judged(judged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Judged messages as (scores of valid ones, quarantined ones)."""
    quarantined = judged.where(~F.col("valid")).select("request_id", "received_at", "reason", F.col("rejected").alias("body"))
    return judged.where(F.col("valid")).select(*SCORE_COLUMNS), quarantined


def score_requests_batch(raw: DataFrame, state: scoring.Models) -> tuple[DataFrame, DataFrame]:
    """Batch form of the stream: (scores of valid distinct messages, quarantined messages)."""
    return split_judged(requests.dedupe(judge_requests(raw, state)))


def request_stream(spark: SparkSession, source: str, max_files_per_trigger: int = MAX_FILES_PER_BATCH) -> DataFrame:
    """The request log as a stream with the declared schema."""
    return spark.readStream.schema(presets.REQUEST_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source)


def write_batch_partition(df: DataFrame, table_path: str, batch_id: int) -> None:
    """Write one micro-batch's rows as that batch's partition, replacing a
    partial or earlier attempt of the same batch only."""
    df.write.mode("overwrite").parquet(f"{table_path}/batch_id={batch_id}")


def read_batches(spark: SparkSession, table_path: str) -> DataFrame:
    """All committed batches of a per-batch table, without the batch column."""
    return spark.read.parquet(table_path).drop("batch_id")


def start_scoring_stream(
    spark: SparkSession,
    source: str,
    load_registry: Callable[[], tuple[DataFrame, DataFrame]],
    scores_path: str,
    quarantine_path: str,
    checkpoint: str,
    available_now: bool = True,
    model_name: str = presets.MODEL_NAME,
    max_files_per_trigger: int = MAX_FILES_PER_BATCH,
    after_batch: Callable[[DataFrame, int], None] | None = None,
) -> StreamingQuery:
    """Start the scoring stream. `load_registry` returns the current (versions,
    codes) tables and is called for every micro-batch. `after_batch` gets each
    batch's stored scores and its id; a replayed batch passes it again. The index
    of messages taken lies beside the scores."""
    seen = f"{scores_path}_seen"

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        versions, codes = load_registry()
        judged = judge_requests(batch, registry_state(versions, codes, model_name))
        fresh = unseen(batch, batch_id, seen, judged).persist()
        try:
            good, bad = split_judged(fresh)
            write_batch_partition(bad, quarantine_path, batch_id)
            write_batch_partition(good, scores_path, batch_id)
            if after_batch:
                after_batch(good.sparkSession.read.parquet(f"{scores_path}/batch_id={batch_id}"), batch_id)
            mark_seen(fresh, batch_id, seen)
        finally:
            fresh.unpersist()

    writer = request_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(each_batch).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
