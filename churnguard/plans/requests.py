"""Jobs over the scoring request log: validation, deduplication, lateness,
streaming scoring and the stream monitors."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnguard import presets
from churnguard.operators import requests, scoring
from churnguard.plans.common import latest_state, scratch, table, test_side
from churnguard.sources.tables import stream_source
from churnguard.streaming import monitors
from churnguard.streaming.customers import read_customer_scores, store_customer_scores
from churnguard.streaming.scoring import read_batches, score_valid_requests, start_scoring_stream
from churnguard.workspace import materialize, shared_root

LATE_AFTER_MICROS = 3_600_000_000


def _log(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "score_requests")


def _judged(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Stored messages with reason and validity; only invalid ones keep their body, so
    later shuffles move few bodies."""
    checked = requests.validated(_log(spark, folder))
    return checked.select(*columns, "reason", "valid", F.when(~F.col("valid"), F.col("body")).alias("body"))


def dedupe_requests(spark: SparkSession, folder: str) -> DataFrame:
    """One row per request_id with the number of stored copies."""
    return requests.dedupe(_log(spark, folder), count_name="n_copies")


def request_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct message's validity and reason; invalid ones written to quarantine."""
    checked = materialize(requests.dedupe(_judged(spark, folder, "request_id", "received_at")))
    quarantine = f"{scratch(spark, 'request_validation')}/quarantine"
    checked.where(~F.col("valid")).select("request_id", "received_at", "reason", "body").write.parquet(quarantine)
    return checked.select("request_id", "received_at", "valid", "reason")


def late_requests_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per day of sending: requests, requests over an hour late, longest delay in seconds."""
    d = requests.dedupe(_log(spark, folder).select("request_id", "received_at", "sent_at"))
    delay = F.timestamp_diff("MICROSECOND", F.col("sent_at"), F.col("received_at"))
    return d.groupBy(F.to_date("sent_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(delay > F.lit(LATE_AFTER_MICROS)).alias("n_late"),
        F.floor(F.max(delay) / F.lit(1_000_000)).cast("bigint").alias("max_delay_seconds"),
    )


# HLL sketch size: 2^14 buckets, about 0.8% relative standard error on large
# counts; small counts are kept as exact lists inside the sketch.
HLL_LG_K = 14


def distinct_customers_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Per day of receipt: exact distinct requests and a sketch estimate of distinct customers.

    The estimate comes from a mergeable HLL sketch per day, within 5% of the true
    count (small days are counted exactly by the sketch's list mode).
    """
    log = requests.dedupe(_log(spark, folder).select("request_id", "received_at", presets.CUSTOMER))
    return log.groupBy(F.to_date("received_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.hll_sketch_estimate(F.hll_sketch_agg(presets.CUSTOMER, HLL_LG_K)).alias("n_customers"),
    )


def _registry_loader(spark: SparkSession, folder: str):
    def load():
        return table(spark, folder, "model_versions"), table(spark, folder, "model_codes")

    return load


def scoring_stream_folder(spark: SparkSession, folder: str) -> str:
    """The sink and checkpoint folder of the scoring stream over one request log.

    One per application and log: the stream resumes from its checkpoint on every
    call, so the monitors that read its scores share one scored log instead of
    each scoring it again, and only messages that arrived since are processed.
    """
    key = hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:16]
    return f"{shared_root(spark)}/churnguard/streams/{spark.sparkContext.applicationId}/{key}"


def run_request_scoring(spark: SparkSession, folder: str, work: str | None = None) -> tuple[str, str]:
    """Run the scoring stream until it has caught up with the log; returns (scores, quarantine) paths."""
    work = work or scoring_stream_folder(spark, folder)
    scores, quarantine = f"{work}/scores", f"{work}/quarantine"
    q = start_scoring_stream(
        spark,
        stream_source(folder, "score_requests"),
        _registry_loader(spark, folder),
        scores,
        quarantine,
        f"{work}/checkpoint/scoring",
        after_batch=lambda batch, batch_id: store_customer_scores(batch, f"{work}/customers", batch_id),
    )
    q.awaitTermination()
    return scores, quarantine


def stream_score_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Score the request stream with the model version in effect, once per message."""
    scores, _ = run_request_scoring(spark, folder)
    return read_batches(spark, scores).select("request_id", "received_at", "customerID", "model_version", "score", "prediction")


def requests_by_version_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per day of receipt and model version: scored and unscored requests, mean churn probability."""
    scores, _ = run_request_scoring(spark, folder)
    s = read_batches(spark, scores)
    return s.groupBy(F.to_date("received_at").alias("day"), "model_version").agg(
        F.count("score").alias("n_scored"),
        F.count_if(F.col("score").isNull()).alias("n_null"),
        F.avg(F.lit(1.0) - F.col("score")).alias("mean_p_positive"),
    )


def score_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Per day of receipt: deciles of the served scores from a quantile sketch, and the exact count."""
    scores, _ = run_request_scoring(spark, folder)
    s = read_batches(spark, scores).where(F.col("score").isNotNull())
    qs = [round(0.1 * i, 1) for i in range(1, 10)]
    per_day = s.groupBy(F.to_date("received_at").alias("day")).agg(
        F.percentile_approx("score", qs, 10000).alias("_v"), F.count(F.lit(1)).alias("n_scores")
    )
    return per_day.select(
        "day",
        F.inline(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_v").alias("value"))),
        "n_scores",
    ).select("day", "q", "value", "n_scores")


def latest_customer_score(spark: SparkSession, folder: str) -> DataFrame:
    """One current score per customer, brought up to date by every batch of the scoring stream."""
    run_request_scoring(spark, folder)
    return read_customer_scores(spark, f"{scoring_stream_folder(spark, folder)}/customers")


def _baseline_scores(spark: SparkSession, folder: str, state: scoring.Models) -> DataFrame:
    test = test_side(table(spark, folder, "churn_base"))
    return materialize(scoring.score_raw(test, state).where(F.col("score").isNotNull()).select("score"))


def periodic_score_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per day of sending: PSI of the served scores (latest model) against the baseline test scores."""
    work = scratch(spark, "periodic_score_drift")
    state = latest_state(spark, folder)
    baseline = _baseline_scores(spark, folder, state)

    def day_scores(valid: DataFrame, batch_id: int) -> DataFrame:
        scored = score_valid_requests(valid, state, attach_in_effect=False)
        return scored.select(F.to_date("sent_at").alias("day"), F.col("score").alias("_x"))

    q = monitors.start_daily_psi_stream(
        spark, stream_source(folder, "score_requests"), baseline.select(F.col("score").alias("_x")), day_scores,
        f"{work}/samples", f"{work}/daily", f"{work}/checkpoint/daily",
    )
    q.awaitTermination()
    return monitors.read_daily(spark, f"{work}/daily")


def daily_feature_psi(spark: SparkSession, folder: str) -> DataFrame:
    """Per day of sending: PSI of the served MonthlyCharges against the training extract."""
    work = scratch(spark, "daily_feature_psi")
    baseline = table(spark, folder, "churn_base").select(F.col(presets.MONTHLY_CHARGES).alias("_x"))

    def day_charges(valid: DataFrame, batch_id: int) -> DataFrame:
        fields = requests.parsed_fields(valid)
        return fields.select(F.to_date("sent_at").alias("day"), F.col(presets.MONTHLY_CHARGES).alias("_x"))

    q = monitors.start_daily_psi_stream(
        spark, stream_source(folder, "score_requests"), baseline, day_charges,
        f"{work}/samples", f"{work}/daily", f"{work}/checkpoint/daily",
    )
    q.awaitTermination()
    return monitors.read_daily(spark, f"{work}/daily")



def client_traffic_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per day of receipt and calling client: distinct requests, how many are invalid
    or arrived over an hour late, and the invalid share; shows which caller sends bad
    or delayed messages."""
    checked = requests.dedupe(_judged(spark, folder, "request_id", "received_at", "sent_at", "client").drop("body"))
    delay = "timestampdiff(MICROSECOND, sent_at, received_at)"
    return checked.groupBy(F.to_date("received_at").alias("day"), "client").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.expr("count_if(NOT valid)").alias("n_invalid"),
        F.expr(f"count_if({delay} > {LATE_AFTER_MICROS})").alias("n_late"),
        F.expr("avg(CASE WHEN valid THEN 0D ELSE 1D END)").alias("share_invalid"),
    )
