"""Jobs that watch the served model from its request log: the daily alert log, the
comparison with a challenger, accuracy against later outcomes, and features that
callers send differently from the training data."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnguard import presets
from churnguard.functions.parsing import nan_to_null_sql, parse_decimal_sql
from churnguard.functions.sql import q, text
from churnguard.operators import drift, requests, scoring
from churnguard.plans.common import table, test_side
from churnguard.plans.outcomes import served_predictions, with_outcomes
from churnguard.streaming.scoring import registry_state, score_valid_requests
from churnguard.workspace import materialize, shared_root

CHALLENGER = "churn_model_challenger"
#: Hour of the day at which the drift check runs.
CHECK_HOUR = 7


def _valid_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct valid messages of the request log."""
    return requests.validated(requests.dedupe(table(spark, folder, "score_requests"))).where("valid")


# ---------------------------------------------------------------- alert log


def check_time(at: str) -> Column:
    """The first daily check after a time: a message that comes at the very hour waits for the next day."""
    return F.expr(f"CAST(CAST({at} - INTERVAL '{CHECK_HOUR}' HOUR AS DATE) + 1 AS TIMESTAMP_NTZ) + INTERVAL '{CHECK_HOUR}' HOUR")


def drift_checks(log: DataFrame, baseline: DataFrame, versions: DataFrame, codes: DataFrame) -> DataFrame:
    """One row per daily drift check over the request log.

    Each check compares the scores of the last 24 hours' requests with the
    baseline's, both by the model version in effect at the check; a day without
    requests or model has null psi. A drifted check names the run of the next
    version registered within 24 hours after it.
    """
    span = log.agg(F.min(check_time("received_at")).alias("low"), F.max(check_time("received_at")).alias("high"))
    checks = span.where("low IS NOT NULL").selectExpr("explode(sequence(low, high, INTERVAL '1' DAY)) AS checked_at")
    state = registry_state(versions, codes)
    models = state.states.select("version", "_valid_from", "_valid_to", "run_id", "registered_at")
    in_effect = F.expr("checked_at >= _valid_from AND (_valid_to IS NULL OR checked_at < _valid_to)")
    checks = materialize(checks.join(F.broadcast(models), in_effect, "left").select("checked_at", F.col("version").alias("model_version")))

    valid = requests.validated(requests.dedupe(log)).where("valid").withColumn("checked_at", check_time("received_at"))
    new = score_valid_requests(valid, state, at="checked_at").select("model_version", check_time("received_at").alias("checked_at"), "score")
    # Only versions that a check used score the baseline.
    used = state.only(checks.select(F.col("model_version").alias("version")).distinct())
    base = scoring.score_raw(baseline, used).select("model_version", "score")
    report = drift.psi_report(
        base, new, "score", by=["model_version", "checked_at"], base_by=["model_version"], materialize_samples=True
    )
    found = checks.join(report.select("checked_at", "n_new", "psi"), "checked_at", "left").select(
        "checked_at", "model_version", F.coalesce("n_new", F.lit(0).cast("bigint")).alias("n_new"), "psi", drift.drift_gate("psi").alias("drifted")
    )
    later = models.selectExpr("run_id AS _run", "registered_at AS _at", "version AS _version")
    acted = F.expr("drifted AND _at > checked_at AND _at <= checked_at + INTERVAL '24' HOUR")
    return found.join(F.broadcast(later), acted, "left").groupBy(*found.columns).agg(
        F.min_by("_run", F.struct("_at", "_version")).alias("acted_run_id")
    )


def log_checks(checks: DataFrame, path: str) -> None:
    """Add checks to the alert log; nothing stored before is touched."""
    checks.withColumn("logged_at", F.current_timestamp()).write.mode("append").parquet(path)


def read_checks(spark: SparkSession, path: str) -> DataFrame:
    """The alert log with one entry per check: the one logged last."""
    stored = spark.read.parquet(path)
    entry = [c for c in stored.columns if c != "logged_at"]
    return stored.groupBy("checked_at").agg(F.max_by(F.struct(*entry), "logged_at").alias("_e")).select("_e.*")


def drift_alert_log(spark: SparkSession, folder: str) -> DataFrame:
    """The audit log of the daily drift check over a request log; each log has one, kept between runs."""
    checks = drift_checks(
        table(spark, folder, "score_requests"), test_side(table(spark, folder, "churn_base")),
        table(spark, folder, "model_versions"), table(spark, folder, "model_codes"),
    )
    path = f"{shared_root(spark)}/churnguard/alerts/{hashlib.sha1(folder.rstrip('/').encode()).hexdigest()[:16]}"
    log_checks(checks, path)
    return read_checks(spark, path)


# ---------------------------------------------------------------- challenger


def compare_models(valid: DataFrame, champion: scoring.Models, challenger: scoring.Models) -> DataFrame:
    """Per day of receipt, two models' scores on the same valid requests.

    `champion` and `challenger` are one version each. Requests that either
    model can't score are left out.
    """
    rows = requests.parsed_fields(valid).select(F.to_date("received_at").alias("day"), *presets.FEATURES)
    names = {"model_version": "version", "score": "score", "prediction": "prediction"}
    kept = ["day"]
    for who, state in (("champion", champion), ("challenger", challenger)):
        scored = scoring.score_raw(rows, state, keep=[*kept, *presets.FEATURES])
        own = [F.col(k).alias(f"{who}_{v}") for k, v in names.items()]
        rows = scored.select(*kept, *presets.FEATURES, *own)
        kept += [f"{who}_{v}" for v in names.values()]
    both = materialize(rows.select(*kept).where("champion_score IS NOT NULL AND challenger_score IS NOT NULL"))
    daily = both.groupBy("day", "champion_version", "challenger_version").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("champion_score").alias("mean_champion"),
        F.avg("challenger_score").alias("mean_challenger"),
        F.count_if(F.col("champion_prediction") != F.col("challenger_prediction")).alias("n_disagree"),
    )
    psi = drift.psi_report(both, both, "champion_score", by=["day"], new_value="challenger_score", base_by=["day"])
    return daily.join(psi.select("day", "psi"), "day")


def champion_challenger_daily(spark: SparkSession, folder: str) -> DataFrame:
    """The latest calibrated served model against the latest calibrated challenger, by day."""
    calibrated = table(spark, folder, "model_versions").where("platt_a IS NOT NULL AND platt_b IS NOT NULL")
    codes = table(spark, folder, "model_codes")
    champion, challenger = (
        scoring.load_models(scoring.latest_version(calibrated, name), codes)
        for name in (presets.MODEL_NAME, CHALLENGER)
    )
    return compare_models(_valid_requests(spark, folder), champion, challenger)


# ---------------------------------------------------------------- outcomes


def accuracy_by_day(predictions: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per day of sending and model version, how often predictions came true.

    Predictions with a known outcome count. Precision and recall are null when nothing was predicted or happened.
    """
    rows = with_outcomes(predictions.where("prediction IS NOT NULL"), outcomes).select(
        F.to_date("sent_at").alias("day"), "model_version", (F.col("prediction") == presets.POSITIVE).alias("_said"), F.col("churned").alias("_came")
    )
    return rows.groupBy("day", "model_version").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if("_came").alias("n_churned"),
        F.avg(F.expr("CAST(_said = _came AS DOUBLE)")).alias("accuracy"),
        F.avg(F.expr("CASE WHEN _said THEN CAST(_came AS DOUBLE) END")).alias("precision"),
        F.avg(F.expr("CASE WHEN _came THEN CAST(_said AS DOUBLE) END")).alias("recall"),
    )


def live_accuracy_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy of the served predictions against the customers who left afterwards."""
    return accuracy_by_day(served_predictions(spark, folder), table(spark, folder, "churn_outcomes"))


# ---------------------------------------------------------------- skew between training and serving


#: Customers with more training records than this have their values looked up instead of every record compared.
MOST_RECORDS = 16


def _comparable(df: DataFrame) -> dict[str, str]:
    """SQL of each feature such that values count as equal when they are: numbers as doubles, NaN as null."""
    types = dict(df.dtypes)
    out = {}
    for f in presets.FEATURES:
        if f in presets.STRING_FEATURES:
            out[f] = q(f)
        else:
            out[f] = parse_decimal_sql(q(f)) if types[f] == "string" else nan_to_null_sql(f"CAST({q(f)} AS DOUBLE)")
    return out


def _skew_by_record(asked: DataFrame, known: DataFrame) -> DataFrame:
    """Compare each message with each of its customer's records: feature, _all, _other.

    What is left of a comparison is one bit per feature, set if the values differ. A
    message differs where all its comparisons do, however often it or a record is stored.
    """
    differs = " | ".join(f"shiftleft(CAST(NOT (s.{q(f)} <=> k.{q(f)}) AS INT), {i})" for i, f in enumerate(presets.FEATURES))
    pairs = asked.alias("s").join(known.alias("k"), "_customer").selectExpr("_message", f"{differs} AS _bits")
    messages = pairs.groupBy("_message").agg(F.bit_and("_bits").alias("_bits"))
    totals = messages.selectExpr("count(*) AS _all", *[f"count_if(getbit(_bits, {i}) = 1) AS _{i}" for i in range(len(presets.FEATURES))])
    entries = ", ".join(f"named_struct('feature', {text(f)}, '_all', _all, '_other', _{i})" for i, f in enumerate(presets.FEATURES))
    return totals.selectExpr(f"inline(array({entries}))")


def _skew_by_value(asked: DataFrame, known: DataFrame) -> DataFrame:
    """The same for customers with very many records: feature, _all, _other.

    Both sides are reduced to distinct (customer, feature, value) before they meet,
    so that messages aren't multiplied by records.
    """
    def values(df: DataFrame) -> DataFrame:
        # Adding 0 turns -0 into 0.
        same_text = {f: q(f) if f in presets.STRING_FEATURES else f"CAST({q(f)} + 0D AS STRING)" for f in presets.FEATURES}
        entries = ", ".join(f"named_struct('feature', {text(f)}, 'value', {v})" for f, v in same_text.items())
        return df.selectExpr("_customer", f"inline(array({entries}))").groupBy("_customer", "feature", "value").agg(F.count(F.lit(1)).alias("_n"))

    same = F.expr("s._customer = k._customer AND s.feature = k.feature AND s.value <=> k.value")
    listed = values(known).drop("_n").withColumn("_same", F.lit(True))
    met = values(requests.dedupe(asked, "_message")).alias("s").join(listed.alias("k"), same, "left")
    return met.groupBy("s.feature").agg(F.sum("_n").alias("_all"), F.sum(F.expr("CASE WHEN _same IS NULL THEN _n ELSE 0 END")).alias("_other"))


def feature_skew(served: DataFrame, training: DataFrame, customer: str = "body_customerID", message: str = "request_id") -> DataFrame:
    """Per feature, how many messages carry a value that none of the customer's training records has.

    `served` may hold copies of a message; they count once.
    """
    def values(df: DataFrame, key: str, *more: str) -> DataFrame:
        return df.where(F.col(key).isNotNull()).selectExpr(f"{q(key)} AS _customer", *more, *[f"{v} AS {q(f)}" for f, v in _comparable(df).items()])

    asked, known = values(served, customer, f"{q(message)} AS _message"), values(training, presets.CUSTOMER)
    many = materialize(known.groupBy("_customer").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > MOST_RECORDS).select("_customer"))
    if many.isEmpty():
        counts = _skew_by_record(asked, known)
    else:
        counts = _skew_by_record(asked, known.join(many, "_customer", "left_anti")).unionByName(
            _skew_by_value(asked.join(many, "_customer", "left_semi"), known.join(many, "_customer", "left_semi"))
        )
    sums = counts.groupBy("feature").agg(F.sum("_all").alias("n"), F.sum("_other").alias("n_differ"))
    return sums.selectExpr("feature", "n", "n_differ", "CAST(n_differ AS DOUBLE) / nullif(n, 0L) AS share")


def training_serving_skew(spark: SparkSession, folder: str) -> DataFrame:
    """Features that callers send differently from the same customers' training records."""
    valid = requests.validated(table(spark, folder, "score_requests")).where("valid")
    return feature_skew(requests.parsed_fields(valid), table(spark, folder, "churn_base"))
