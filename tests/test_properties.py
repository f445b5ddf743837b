"""Properties of the split, the draws, the perturbations and the ordering helpers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from churnguard.operators import ordered, perturb, prepare, split
from churnguard.plans.common import table


def test_exact_split_is_exact_disjoint_and_stable(spark, small):
    df = table(spark, small, "churn_base")
    n = df.count()
    a = split.exact_split(df, "record_id")
    b = split.exact_split(df.repartition(7, "customerID"), "record_id")
    sa = {r["record_id"]: r["side"] for r in a.select("record_id", "side").collect()}
    sb = {r["record_id"]: r["side"] for r in b.select("record_id", "side").collect()}
    assert len(sa) == n and sa == sb
    assert sum(1 for s in sa.values() if s == "test") == math.ceil(0.2 * n)


@pytest.mark.parametrize("n", [0, 1, 4, 5, 6, 101])
def test_exact_split_sizes(spark, n):
    df = spark.range(n).withColumnRenamed("id", "k")
    sides = [r["side"] for r in split.exact_split(df, "k").collect()]
    assert len(sides) == n
    assert sides.count("test") == math.ceil(0.2 * n)


def test_split_approx_depends_only_on_key(spark):
    df = spark.range(2000).withColumnRenamed("id", "k")
    a = {r["k"]: r["side"] for r in split.split_approx(df, "k").collect()}
    b = {r["k"]: r["side"] for r in split.split_approx(df.where("k % 2 = 0"), "k").collect()}
    assert all(a[k] == s for k, s in b.items())
    share = sum(1 for s in a.values() if s == "test") / len(a)
    assert 0.15 < share < 0.25


def test_zero_chance_changes_nothing(spark, small):
    df = table(spark, small, "churn_base")
    out = perturb.simulate_drift(df, chance=0.0)
    cols = ["record_id", "tenure", "Contract", "customerID", "Churn"]
    assert sorted(map(tuple, out.select(*cols).collect())) == sorted(map(tuple, df.select(*cols).collect()))


def test_redrawn_categories_stay_in_domain(spark, odd):
    df = table(spark, odd, "churn_base")
    domain = {r["Contract"] for r in df.select("Contract").where("Contract IS NOT NULL").distinct().collect()}
    out = perturb.perturb_categorical(df, ["Contract"], "record_id", chance=1.0)
    values = {r["Contract"] for r in out.select("Contract").distinct().collect()}
    assert values <= domain


def test_dense_positions_range_path_equals_window_path(spark, small, monkeypatch):
    df = table(spark, small, "churn_base")
    values = prepare.long_values(df, ["customerID", "Contract"]).where("value IS NOT NULL")
    by_window = sorted(map(tuple, prepare.dense_positions(values).collect()))
    monkeypatch.setattr(prepare, "WINDOW_RANK_LIMIT", 0)
    by_range = sorted(map(tuple, prepare.dense_positions(values).collect()))
    assert by_window == by_range
    sizes = {}
    for col, _, pos, size in by_range:
        sizes.setdefault(col, []).append(pos)
        assert size == len([1 for c, *_ in by_range if c == col])
    for col, positions in sizes.items():
        assert sorted(positions) == list(range(len(positions)))


def test_encode_join_path_equals_map_path(spark, odd):
    df = table(spark, odd, "churn_base").select("record_id", "gender", "Contract")
    d, size = prepare.fit_dictionary_sized(df, ["gender", "Contract"])
    maps = sorted(map(tuple, prepare.encode(df, d, ["gender", "Contract"], size=size).collect()))
    joins = sorted(map(tuple, prepare.encode(df, d, ["gender", "Contract"], max_map_entries=0).collect()))
    assert maps == joins


def test_global_order_ranks_and_running_sums(spark):
    df = spark.createDataFrame([(i, (i * 37) % 101, 1) for i in range(500)], "k int, s int, one int")
    out = ordered.global_order(df, ["s", "k"], sums=["one"]).orderBy("rank").collect()
    assert [r["rank"] for r in out] == list(range(1, 501))
    assert [r["cum_one"] for r in out] == list(range(1, 501))
    keys = [(r["s"], r["k"]) for r in out]
    assert keys == sorted(keys)


def test_draws_repeatable(spark):
    from churnguard.functions.draws import uniform

    df = spark.createDataFrame([(0,), (1,)], "record_id long")
    got = {r["record_id"]: r["u"] for r in df.select("record_id", uniform("record_id", "split").alias("u")).collect()}
    assert got[0] == pytest.approx(0.23712540906853974)
    assert got[1] == pytest.approx(0.0878330182749778)
