"""Jobs that use what became of the customers: calibration of the served model, a fresh
training extract, refitted probabilities and the retention team's call list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnguard import presets
from churnguard.functions.sql import dbl
from churnguard.operators import requests, scoring, svm
from churnguard.operators.ordered import global_order
from churnguard.plans.common import scratch, table, write_and_read
from churnguard.plans.requests import run_request_scoring
from churnguard.sources.registry import ModelRegistry
from churnguard.streaming.scoring import read_batches
from churnguard.workspace import materialize

#: Calls by this client are synthetic health checks, not customers.
MONITOR_CLIENT = "monitor"
#: A customer who leaves within this time after a request counts as churned.
OUTCOME_WINDOW = "INTERVAL '30' DAY"


def leaving_times(outcomes: DataFrame) -> DataFrame:
    """Per customer with a report: `_left`, the earliest date given (null when no report has one), and `_reported`."""
    known = outcomes.where("customerID IS NOT NULL").groupBy("customerID")
    return known.agg(F.min("churned_at").alias("_left"), F.lit(True).alias("_reported"))


def with_outcomes(rows: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Add `churned` to requests (customerID, sent_at) whose outcome is known, and leave out the others.

    A request counts when its customer was still there and the outcomes reach 30
    days past it. Customers known to have left at an unknown time are left out.
    """
    known = outcomes.agg(F.max("churned_at").alias("_known"))
    joined = rows.where("customerID IS NOT NULL").join(leaving_times(outcomes), "customerID", "left")
    there = joined.where("(_reported IS NULL OR _left IS NOT NULL) AND (_left IS NULL OR _left > sent_at)")
    counted = there.join(F.broadcast(known), F.expr(f"sent_at + {OUTCOME_WINDOW} <= _known"))
    churned = F.coalesce(F.expr(f"_left <= sent_at + {OUTCOME_WINDOW}"), F.lit(False))
    return counted.withColumn("churned", churned).drop("_left", "_reported", "_known")


def served_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """What the scoring stream told real callers."""
    scores, _ = run_request_scoring(spark, folder)
    return read_batches(spark, scores).where((F.col("client") != MONITOR_CLIENT) & F.col("prediction").isNotNull())


def calibration_by_day(predictions: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per day of sending, model version and tenth of the probability scale: predicted and real share of churners."""
    rows = with_outcomes(predictions.where("score IS NOT NULL"), outcomes).withColumn("_p", F.expr("1D - score"))
    decile = "1 + " + " + ".join(f"CAST(_p > {k / 10}D AS INT)" for k in range(1, 10))
    groups = rows.groupBy(F.to_date("sent_at").alias("day"), "model_version", F.expr(decile).alias("decile"))
    return groups.agg(
        F.count(F.lit(1)).alias("n"), F.count_if("churned").alias("n_churned"), F.avg("_p").alias("mean_p"),
        F.avg(F.col("churned").cast("double")).alias("churn_share"),
    )


def calibration_drift_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Served churn probabilities against the share that really left."""
    return calibration_by_day(served_predictions(spark, folder), table(spark, folder, "churn_outcomes"))


# ---------------------------------------------------------------- training data from live requests


def _real_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct valid messages by real callers, with their fields."""
    log = requests.dedupe(table(spark, folder, "score_requests").where(F.col("client") != MONITOR_CLIENT))
    return requests.parsed_fields(requests.validated(log).where("valid"))


def labelled_extract(served: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Customers as they were 30 days before the last known outcome, labelled by whether they have left since.

    `served` holds valid requests with their fields. A customer's record is the
    request sent last; customers who had left by then, or at an unknown time, are
    left out. The columns are those of a training extract, keyed by the request.
    """
    as_of = outcomes.agg(F.expr(f"max(churned_at) - {OUTCOME_WINDOW}").alias("_as_of"))
    rows = served.where("body_customerID IS NOT NULL").join(F.broadcast(as_of), F.expr("sent_at <= _as_of"))
    record = F.struct("request_id", *presets.FEATURES, "_as_of")
    latest = rows.groupBy(F.col("body_customerID").alias("customerID")).agg(F.max_by(record, F.struct("sent_at", "request_id")).alias("_r"))
    known = latest.join(leaving_times(outcomes), "customerID", "left")
    known = known.where("_reported IS NULL OR _left > _r._as_of")
    label = F.when(F.col("_left").isNull(), "No").otherwise("Yes").alias(presets.LABEL)
    return known.select(F.col("_r.request_id").alias(presets.KEY), "customerID", *[f"_r.{f}" for f in presets.FEATURES], label)


def live_training_extract(spark: SparkSession, folder: str) -> DataFrame:
    """A training extract from live requests and reported cancellations, stored as a table of its own."""
    extract = labelled_extract(_real_requests(spark, folder), table(spark, folder, "churn_outcomes"))
    return write_and_read(spark, extract.select(*presets.EXTRACT_SCHEMA.fieldNames()), "live_training_extract")


# ---------------------------------------------------------------- calibration


def platt_loss(margins: DataFrame, a: float | None, b: float | None, positives: int, negatives: int) -> float | None:
    """Mean log loss of 1 / (1 + exp(a * margin + b)) against Platt's smoothed targets; null without coefficients."""
    if a is None or b is None:
        return None
    z = f"({dbl(a)} * margin + {dbl(b)})"
    target = f"CASE WHEN churned THEN {dbl((positives + 1) / (positives + 2))} ELSE {dbl(1 / (negatives + 2))} END"
    # -ln(P) = ln(1 + e^z) and -ln(1 - P) = ln(1 + e^-z), written so that neither overflows.
    soft = f"(greatest({z}, 0D) + ln(1D + exp(-abs({z}))))"
    return margins.selectExpr(f"avg({soft} - (1D - {target}) * {z}) AS loss").first()["loss"]


RECALIBRATED = (
    "loaded_version int, new_version int, n bigint, n_churned bigint, platt_a double, platt_b double, loss_before double, loss_after double"
)


def recalibrate(registry: ModelRegistry, served: DataFrame, outcomes: DataFrame, model_name: str = presets.MODEL_NAME) -> DataFrame:
    """Refit the latest version's probabilities on live requests with known outcomes and register them as the next version.

    Weights, codes and fill value stay as they are, so margins and labels do too.
    Nothing is registered unless both outcomes and two different margins occur.
    """
    spark = served.sparkSession
    latest = scoring.latest_version(registry.versions(), model_name)
    current = latest.first()
    if current is None:
        return spark.createDataFrame([], RECALIBRATED)
    known = with_outcomes(served.drop("customerID").withColumnRenamed("body_customerID", "customerID"), outcomes)
    margins = materialize(scoring.score_raw(known, scoring.load_models(latest, registry.codes()), keep=("churned",)).where("margin IS NOT NULL"))
    found = margins.selectExpr("count(*) AS n", "count_if(churned) AS y", "min(margin) AS low", "max(margin) AS high").first()
    n, y = found["n"], found["y"]
    if not 0 < y < n or found["low"] == found["high"]:
        return spark.createDataFrame([], RECALIBRATED)
    a, b = svm.platt_fit(margins.selectExpr("margin", "CAST(churned AS INT) AS label"), "margin", "label")
    before, after = (platt_loss(margins, *pair, y, n - y) for pair in ((current["platt_a"], current["platt_b"]), (a, b)))
    row, dictionary = registry.load_run(current["run_id"])
    version, _ = registry.register(
        model_name, row["feature_names"], row["weights"], row["intercept"], (a, b), row["label_values"], row["fill_total_charges"], dictionary,
        params={"max_iter": row["max_iter"], "c_param": row["c_param"], "train_rows": row["train_rows"]},
        metrics={"calibration_loss": after}, max_iter=row["max_iter"], c_param=row["c_param"], train_rows=row["train_rows"],
    )
    return spark.createDataFrame([(row["version"], version, n, y, a, b, before, after)], RECALIBRATED)


def recalibrate_model(spark: SparkSession, folder: str) -> DataFrame:
    """The latest churn model with probabilities refitted on live outcomes, registered as the next version."""
    registry = ModelRegistry(
        spark, f"{scratch(spark, 'recalibrate_model')}/registry", table(spark, folder, "model_versions"), table(spark, folder, "model_codes")
    )
    return recalibrate(registry, _real_requests(spark, folder), table(spark, folder, "churn_outcomes"))


# ---------------------------------------------------------------- retention


def call_list(extract: DataFrame, models: scoring.Models, outcomes: DataFrame) -> DataFrame:
    """Customers who are still there, by the monthly fee that each is expected to take away.

    A customer is ranked by the newest record that has a probability and a fee.
    Whoever any record or report says has left is off the list.
    """
    kept = (presets.KEY, presets.CUSTOMER, presets.TENURE, presets.MONTHLY_CHARGES)
    scored = scoring.score_raw(extract, models, keep=kept).withColumn("at_risk", F.expr(f"p_positive * {presets.MONTHLY_CHARGES}"))
    usable = scored.where("at_risk IS NOT NULL AND NOT isnan(at_risk) AND abs(at_risk) < CAST('Infinity' AS DOUBLE)")
    columns = [presets.KEY, "p_positive", presets.MONTHLY_CHARGES, "at_risk"]
    newest = usable.groupBy(presets.CUSTOMER).agg(F.max_by(F.struct(*columns), F.struct(presets.TENURE, presets.KEY)).alias("_r"))
    gone = extract.where(F.col(presets.LABEL) == presets.POSITIVE).select(presets.CUSTOMER).unionByName(outcomes.select(presets.CUSTOMER))
    staying = newest.join(gone.distinct(), presets.CUSTOMER, "left_anti").select(presets.CUSTOMER, "_r.*")
    ranked = global_order(staying, [F.col("at_risk").desc(), presets.CUSTOMER], rank_name="call_rank")
    return ranked.select("call_rank", presets.CUSTOMER, *columns)


def retention_call_list(spark: SparkSession, folder: str) -> DataFrame:
    """Whom of churn_candidate to call first, by the latest calibrated model; replaces the previous list."""
    calibrated = table(spark, folder, "model_versions").where("platt_a IS NOT NULL AND platt_b IS NOT NULL")
    models = scoring.load_models(scoring.latest_version(calibrated), table(spark, folder, "model_codes"))
    calls = call_list(table(spark, folder, "churn_candidate"), models, table(spark, folder, "churn_outcomes"))
    return write_and_read(spark, calls, "retention_call_list")
