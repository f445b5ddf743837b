"""The scoring stream equals batch scoring, survives a restart without losing or
repeating a message, and picks up a newly registered model version."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from churnguard.operators.requests import body_reason
from churnguard.plans.common import table
from churnguard.streaming.scoring import judge_requests, read_batches, registry_state, score_requests_batch, start_scoring_stream


def _run(spark, source, load, work):
    q = start_scoring_stream(spark, source, load, f"{work}/scores", f"{work}/quarantine", f"{work}/ckpt", max_files_per_trigger=1)
    q.awaitTermination()
    return read_batches(spark, f"{work}/scores")


def test_stream_equals_batch(spark, small):
    work = tempfile.mkdtemp(prefix="stream-")
    versions, codes = table(spark, small, "model_versions"), table(spark, small, "model_codes")
    streamed = _run(spark, f"{small}/score_requests[.]parquet", lambda: (versions, codes), work)
    batch, quarantined = score_requests_batch(table(spark, small, "score_requests"), registry_state(versions, codes))
    cols = ["request_id", "model_version", "score", "prediction"]
    assert sorted(map(tuple, streamed.select(*cols).collect())) == sorted(map(tuple, batch.select(*cols).collect()))
    assert read_batches(spark, f"{work}/quarantine").count() == quarantined.count()


def test_restart_and_new_version(spark, small):
    log = table(spark, small, "score_requests")
    cut = log.selectExpr("percentile_approx(received_at, 0.5) AS t").first()["t"]
    source = tempfile.mkdtemp(prefix="log-")
    work = tempfile.mkdtemp(prefix="stream-")
    log.where(F.col("received_at") < F.lit(cut)).coalesce(1).write.mode("append").parquet(source)
    versions, codes = table(spark, small, "model_versions"), table(spark, small, "model_codes")
    registry = {"versions": versions, "codes": codes}

    def load():
        return registry["versions"], registry["codes"]

    first = _run(spark, source, load, work)
    n_first = first.count()
    again = _run(spark, source, load, work)
    assert again.count() == n_first

    # A new version, made up for the test: version 7 is version 6 with a shifted
    # intercept, registered when the second half of the log starts arriving.
    v6 = versions.where("model_name = 'churn_model' AND version = 6")
    v7 = v6.withColumn("version", F.lit(7)).withColumn("registered_at", F.lit(cut)).withColumn("intercept", F.col("intercept") + 1.0)
    c7 = codes.where("model_name = 'churn_model' AND version = 6").withColumn("version", F.lit(7))
    registry["versions"], registry["codes"] = versions.unionByName(v7), codes.unionByName(c7)
    late = log.where(F.col("received_at") >= F.lit(cut))
    redelivered = log.where(F.col("received_at") < F.lit(cut)).limit(5)
    late.unionByName(redelivered).coalesce(1).write.mode("append").parquet(source)

    final = _run(spark, source, load, work)
    ids = [r["request_id"] for r in final.select("request_id").collect()]
    assert len(ids) == len(set(ids))
    late_rows = final.where(F.col("received_at") >= F.lit(cut))
    assert late_rows.count() > 0
    assert {r["model_version"] for r in late_rows.select("model_version").distinct().collect()} == {7}
    early_versions = {r["model_version"] for r in final.where(F.col("received_at") < F.lit(cut)).select("model_version").distinct().collect()}
    assert 7 not in early_versions
    assert isinstance(cut, dt.datetime)


def test_old_messages_that_arrive_late_are_scored_once(spark, small):
    log = table(spark, small, "score_requests")
    cut = log.selectExpr("percentile_approx(received_at, 0.5) AS t").first()["t"]
    source, work = tempfile.mkdtemp(prefix="log-"), tempfile.mkdtemp(prefix="stream-")
    versions, codes = table(spark, small, "model_versions"), table(spark, small, "model_codes")
    newer, older = log.where(F.col("received_at") >= F.lit(cut)), log.where(F.col("received_at") < F.lit(cut))
    for part in (newer, older, log.limit(200)):
        part.coalesce(1).write.mode("append").parquet(source)
        final = _run(spark, source, lambda: (versions, codes), work)
    batch, quarantined = score_requests_batch(log, registry_state(versions, codes))
    assert sorted(r[0] for r in final.select("request_id").collect()) == sorted(r[0] for r in batch.select("request_id").collect())
    assert read_batches(spark, f"{work}/quarantine").count() == quarantined.count()


def test_only_one_whole_json_object_is_a_message(spark):
    # Made-up bodies: damaged ones, and a good one with braces and quotes inside a text.
    good = '{"a": "it\'s } {", "b": {"c": [1, 2]}}'
    bodies = [good, good + ' {"a": 1}', good + "}", good + " x }", "{'a': 1}", good + ", " + good, "[1]", "  ", None]
    rows = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, body string")
    found = rows.select("i", body_reason(F.col("body"), required=["a"]).alias("r")).orderBy("i").collect()
    assert [r.r for r in found] == ["ok", *["not_json"] * 6, "empty", "empty"]


def test_only_invalid_messages_keep_their_bodies(spark, small):
    # Made-up bodies: a good one with a number of the wrong type, one without its required fields, and a damaged one.
    bodies = ['{"tenure": 3, "MonthlyCharges": 20.5, "SeniorCitizen": "x", "customerID": "c1"}', '{"tenure": 3}', '{"tenure": 3']
    log = table(spark, small, "score_requests").limit(1).drop("request_id", "body")
    raw = log.crossJoin(spark.createDataFrame(list(enumerate(bodies)), "request_id bigint, body string"))
    judged = judge_requests(raw, registry_state(table(spark, small, "model_versions"), table(spark, small, "model_codes")))
    found = judged.select("request_id", "reason", "rejected", "customerID").orderBy("request_id").collect()
    assert "body" not in judged.columns
    assert [tuple(r) for r in found] == [(0, "ok", None, "c1"), (1, "missing_field", bodies[1], None), (2, "not_json", bodies[2], None)]
