"""Refitted probabilities, and file sets that replace each other."""

from __future__ import annotations

import tempfile
from pathlib import Path

from pyspark.sql import functions as F

from churnguard import presets
from churnguard.operators import requests, scoring
from churnguard.plans import outcomes
from churnguard.plans.common import table
from churnguard.sources.csv import read_csv_version, write_csv
from churnguard.sources.registry import ModelRegistry
from churnguard.sources.versioned import VersionedTable


def test_recalibration_changes_probabilities_only(spark, small):
    registry = ModelRegistry(
        spark, tempfile.mkdtemp(prefix="registry-"), table(spark, small, "model_versions"), table(spark, small, "model_codes")
    )
    served = requests.parsed_fields(requests.validated(requests.dedupe(table(spark, small, "score_requests"))).where("valid"))
    left = table(spark, small, "churn_outcomes")
    nobody_left = left.limit(1).withColumn("customerID", F.lit("made up")).withColumn("churned_at", F.expr("TIMESTAMP_NTZ '2025-04-20'"))
    assert outcomes.recalibrate(registry, served, nobody_left).count() == 0
    assert registry.runs().count() == 0

    found = outcomes.recalibrate(registry, served, left).first()
    assert found["new_version"] == found["loaded_version"] + 1 and 0 < found["n_churned"] < found["n"]
    assert found["loss_before"] is None or found["loss_after"] <= found["loss_before"]

    def scores(version: int) -> list[tuple]:
        models = scoring.load_models(scoring.select_version(registry.versions(), version=version), registry.codes())
        scored = scoring.score_raw(table(spark, small, "churn_candidate"), models)
        return sorted(map(tuple, scored.select(presets.KEY, "margin", "prediction").collect()))

    assert scores(found["new_version"]) == scores(found["loaded_version"])


def test_refitted_coefficients_are_the_best(spark):
    rows = spark.range(400).selectExpr("(id % 40) / 10D - 2D AS margin", "id * 7919 % 40 < id % 40 AS churned")
    y = rows.where("churned").count()
    a, b = outcomes.svm.platt_fit(rows.selectExpr("margin", "CAST(churned AS INT) AS label"), "margin", "label")
    best = outcomes.platt_loss(rows, a, b, y, 400 - y)
    for da, db in ((0.01, 0), (-0.01, 0), (0, 0.01), (0, -0.01)):
        assert outcomes.platt_loss(rows, a + da, b + db, y, 400 - y) > best


def test_a_second_write_leaves_one_file_set(spark):
    root = tempfile.mkdtemp(prefix="csv-")
    target = VersionedTable(spark, root)
    write_csv(spark.range(5), target)
    write_csv(spark.range(3), VersionedTable(spark, root))
    assert read_csv_version(target).count() == 3
    assert [p.name for p in Path(root).iterdir() if p.name.startswith("v")] == ["v000002"]
