"""The approximate monitors stay within their stated error of the exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from churnguard.plans import requests
from churnguard.streaming.scoring import read_batches


def test_distinct_customers_within_five_percent(spark, small):
    got = {r["day"]: r for r in requests.distinct_customers_approx(spark, small).collect()}
    log = spark.read.parquet(f"{small}/score_requests.parquet")
    exact = {
        r["day"]: r
        for r in log.selectExpr(
            "to_date(received_at) AS day", "request_id", "customerID"
        ).groupBy("day").agg(
            F.count_distinct("request_id").alias("n_requests"), F.count_distinct("customerID").alias("n_customers")
        ).collect()
    }
    assert set(got) == set(exact)
    for day, r in got.items():
        assert r["n_requests"] == exact[day]["n_requests"]
        assert abs(r["n_customers"] - exact[day]["n_customers"]) <= 0.05 * exact[day]["n_customers"]


def test_score_deciles_within_one_percent_rank(spark, small):
    got = requests.score_quantiles_approx(spark, small).collect()
    scores_path, _ = requests.run_request_scoring(spark, small)
    scored = read_batches(spark, scores_path).where("score IS NOT NULL").selectExpr("to_date(received_at) AS day", "score")
    by_day: dict = {}
    for r in scored.collect():
        by_day.setdefault(r["day"], []).append(r["score"])
    assert {r["day"] for r in got} == set(by_day)
    for r in got:
        values = sorted(by_day[r["day"]])
        n = len(values)
        assert r["n_scores"] == n
        target = math.ceil(r["q"] * n)
        positions = [i + 1 for i, v in enumerate(values) if v == r["value"]]
        assert positions and min(abs(p - target) for p in positions) <= max(0.01 * n, 1)
