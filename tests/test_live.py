"""The customer score table, the alert log, and noise in columns with very many values."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from churnguard import presets
from churnguard.operators import perturb
from churnguard.plans import live
from churnguard.plans.live import log_checks, read_checks
from churnguard.streaming import customers

SCORES = "customerID string, request_id long, sent_at timestamp_ntz, model_version int, score double, prediction string"


def test_a_replayed_batch_counts_once(spark, monkeypatch):
    monkeypatch.setattr(customers, "MERGE_EVERY", 2)
    path = tempfile.mkdtemp(prefix="customers-")
    day = [dt.datetime(2025, 1, d) for d in range(1, 6)]
    batches = [
        [("a", 1, day[2], 1, 0.1, "No"), ("b", 2, day[0], 1, 0.2, "No"), (None, 3, day[0], 1, 0.3, "No")],
        [("a", 4, day[1], 1, 0.4, "No"), ("b", 5, day[0], 1, 0.5, "Yes")],  # an older message, and a tie in time
        [("b", 6, day[4], 2, None, None), ("c", 7, day[3], 2, 0.7, "Yes")],
    ]
    for i, rows in enumerate(batches):
        for _ in range(2):  # every batch is written, then replayed
            customers.store_customer_scores(spark.createDataFrame(rows, SCORES), path, i)
    found = customers.read_customer_scores(spark, path).select("customerID", "request_id", "n_requests").collect()
    assert sorted(map(tuple, found)) == [("a", 1, 2), ("b", 5, 2), ("c", 7, 1)]


def test_a_check_that_runs_again_has_one_entry(spark):
    path = f"{tempfile.mkdtemp(prefix='checks-')}/log"
    for psi in (0.1, 0.2):
        log_checks(spark.createDataFrame([(dt.datetime(2025, 1, 1, 7), psi)], "checked_at timestamp_ntz, psi double"), path)
    assert [r["psi"] for r in read_checks(spark, path).collect()] == [0.2]


def test_large_domains_are_redrawn_like_small_ones(spark, monkeypatch):
    rows = spark.range(500).selectExpr("id", "CASE WHEN id % 7 > 0 THEN concat('v', id % 90) END AS text")
    small = perturb.perturb_categorical(rows, ["text"], "id").collect()
    monkeypatch.setattr(perturb, "ARRAY_DOMAIN_LIMIT", 10)
    large = perturb.perturb_categorical(rows, ["text"], "id").collect()
    assert sorted(map(tuple, small)) == sorted(map(tuple, large)) != sorted(map(tuple, rows.collect()))


@pytest.mark.parametrize("most", [16, 1, 0])
def test_skew_counts_each_message_once_against_all_records(spark, monkeypatch, most):
    monkeypatch.setattr(live, "MOST_RECORDS", most)

    def table(rows, key):
        given = spark.createDataFrame(rows, f"{key}, Contract string, MonthlyCharges double, TotalCharges string, tenure int")
        types = {f.name: f.dataType for f in presets.EXTRACT_SCHEMA.fields}
        return given.withColumns({f: F.lit(None).cast(types[f]) for f in presets.FEATURES if f not in given.columns})

    nan = float("nan")
    training = table([("a", "One year", 0.0, "5", 1), ("a", "Two year", nan, "x", 2), ("a", "Two year", nan, "x", 2), ("b", None, 7.5, "1e1", 3)], "customerID string")
    served = [
        (1, "a", "One year", -0.0, "5.0", 2),  # every value stands in one of the records
        (2, "a", "one year", None, " ", 3),
        (3, "b", "", 7.5, "10", 3),
        (4, "nobody", None, 1.0, "1", 1),
        (5, None, None, 1.0, "1", 1),
    ]
    skew = live.feature_skew(table([*served, *served[1:3]], "request_id bigint, body_customerID string"), training)
    found = {r["feature"]: tuple(r)[1:] for r in skew.collect()}
    differ = {"Contract": 2, "tenure": 1}
    assert found == {f: (3, differ.get(f, 0), differ.get(f, 0) / 3) for f in presets.FEATURES}
    empty = live.feature_skew(table([], "request_id bigint, body_customerID string"), training).collect()
    assert sorted(map(tuple, empty)) == sorted((f, 0, 0, None) for f in presets.FEATURES)
