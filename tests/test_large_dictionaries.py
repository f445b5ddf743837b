"""Models whose dictionaries are too large to broadcast."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from churnguard.operators import lookup, prepare, scoring
from churnguard.plans.common import table


def test_a_model_with_300_000_codes_scores(spark, small):
    """A made-up street column takes the place of `gender`: value k has code k + 2, and a third of the rows share one value."""
    versions = scoring.latest_version(table(spark, small, "model_versions"))
    known = table(spark, small, "model_codes")
    streets = spark.range(300_000).selectExpr("concat('street ', id) AS value", "CAST(id + 2 AS INT) AS code").withColumn("feature", F.lit("gender"))
    home = versions.select("model_name", "version")
    no_street = spark.createDataFrame([(None, 1, "gender")], "value string, code int, feature string")
    codes = known.where("feature != 'gender'").unionByName(streets.unionByName(no_street).crossJoin(home).select(known.columns))
    rows = table(spark, small, "churn_candidate").withColumn(
        "gender", F.expr("CASE WHEN record_id % 3 = 0 THEN 'street 7' WHEN record_id % 50 = 1 THEN NULL WHEN record_id % 50 = 2 THEN 'nowhere' ELSE concat('street ', record_id * 31 % 300000) END")
    )
    models = scoring.load_models(versions, codes)
    assert list(models.large) == ["gender"]
    want = F.expr("CASE WHEN gender IS NULL THEN 1 WHEN gender = 'nowhere' THEN 300002 ELSE CAST(substr(gender, 8) AS INT) + 2 END")
    found = scoring.encode_raw(rows, models).select("record_id", "gender")
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, rows.select("record_id", want).collect()))

    weight = models.states.first()["_w_gender"]
    plain = scoring.score_raw(rows.withColumn("gender", F.lit("street 0")), models).select("record_id", F.col("margin").alias("base"))
    moved = scoring.score_raw(rows, models).join(plain, "record_id").join(found, "record_id").where("margin IS NOT NULL")
    assert moved.count() > 0
    assert moved.selectExpr(f"max(abs(margin - base - (gender - 2) * {weight!r}D))").first()[0] < 1e-6


@pytest.mark.parametrize("frequent", [2, 1000])
def test_frequent_and_rare_values_find_their_entries(spark, frequent):
    long_text = "x" * 5000
    rows = [("a", 1)] * 30 + [("b", 2)] * 20 + [(None, 3), ("c", 4), ("C", 5), (long_text, 6), (long_text + "y", 7), ("", 8)]
    dictionary = spark.createDataFrame([("a", 10), ("c", 12), (long_text, 13), ("", 14), (None, 15), ("z", 16)], "value string, entry int")
    found = lookup.look_up(spark.createDataFrame(rows, "v string, n int"), "v", dictionary, "code", frequent)
    codes = {1: 10, 4: 12, 6: 13, 8: 14}
    assert sorted(((r.n, r.code) for r in found.collect()), key=str) == sorted(((n, codes.get(n)) for _, n in rows), key=str)


def test_only_rare_values_are_shuffled(spark):
    rows = spark.range(1000).selectExpr("CASE WHEN id < 900 THEN 'often' ELSE concat('v', id) END AS v")
    dictionary = spark.range(50_000).selectExpr("concat('v', id) AS value", "id AS entry")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = lookup.look_up(rows, "v", dictionary, "code", frequent=1)
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert found.where("code IS NOT NULL").count() == 100
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "Union" in plan and "BroadcastHashJoin" in plan and "isnull(_top" in plan


@pytest.mark.parametrize("style", ["dense", "codes"])
def test_encoding_is_the_same_with_maps_and_joins(spark, style):
    rows = spark.range(2000).selectExpr("id", "concat('n', id % 700) AS many", "CASE WHEN id % 5 > 0 THEN concat('f', id % 3) END AS few")
    dictionary = prepare.fit_dictionary(rows.where("id % 700 != 9"), ["many", "few"], style)
    by_maps = prepare.encode(rows, dictionary, ["many", "few"])
    by_joins = prepare.encode(rows, dictionary, ["many", "few"], max_map_entries=100)
    assert by_joins.dtypes == by_maps.dtypes
    assert sorted(map(tuple, by_joins.collect())) == sorted(map(tuple, by_maps.collect()))
