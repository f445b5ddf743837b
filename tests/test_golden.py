"""Golden cases on small rows built here, odd rows included."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from churnguard.functions.parsing import parse_decimal, parse_int
from churnguard.operators import drift, prepare

PSI_CASES = [
    ("identical", [0.0, 0.3, 1.0], [0.0, 0.3, 1.0], 0.0, False),
    ("small shift", [0.0] * 5 + [1.0] * 5, [0.0] * 4 + [1.0] * 6, 0.040547, False),
    ("large shift", [0.0, 0.0, 1.0, 1.0], [0.0, 1.0, 1.0, 1.0], 0.274653, True),
    ("bin empty on one side", [0.0, 0.0, 1.0, 1.0], [1.0] * 4, 4.604318, True),
    ("disjoint", [0.0, 0.0], [1.0, 1.0], 18.418839, True),
    ("value on an edge", [0.0, 0.5, 1.0], [0.0, 0.45, 1.0], 0.0, False),
    ("constant", [0.5, 0.5], [0.5], 0.0, False),
    ("nulls and NaN are dropped", [0.0, 0.3, 1.0, None, float("nan")], [0.0, 0.3, 1.0, None], 0.0, False),
]


@pytest.mark.parametrize("label,base,new,psi,drifted", PSI_CASES, ids=[c[0] for c in PSI_CASES])
def test_psi_golden(spark, label, base, new, psi, drifted):
    b = spark.createDataFrame([(x,) for x in base], "x double")
    n = spark.createDataFrame([(x,) for x in new], "x double")
    row = drift.psi_report(b, n, "x").first()
    assert row["psi"] == pytest.approx(psi, abs=1e-6)
    assert row["drifted"] is drifted
    assert row["psi"] >= 0


def test_psi_symmetric_and_grouped_matches_single(spark):
    b = spark.createDataFrame([(float(x % 7),) for x in range(40)], "x double")
    n = spark.createDataFrame([("d1", float(x % 5)) for x in range(30)] + [("d2", float(x % 7)) for x in range(40)], "g string, x double")
    one = drift.psi_report(b, n.where("g = 'd1'"), "x").first()["psi"]
    back = drift.psi_report(n.where("g = 'd1'"), b, "x").first()["psi"]
    assert one == pytest.approx(back)
    grouped = {r["g"]: r["psi"] for r in drift.psi_report(b, n, "x", by=["g"]).collect()}
    assert grouped["d1"] == pytest.approx(one)
    assert grouped["d2"] == pytest.approx(0.0)


def test_psi_empty_side_is_null(spark):
    b = spark.createDataFrame([(1.0,), (2.0,)], "x double")
    n = spark.createDataFrame([(None,)], "x double")
    row = drift.psi_report(b, n, "x").first()
    assert row["psi"] is None and row["drifted"] is False and row["n_new"] == 0


def test_psi_table_keeps_empty_bins(spark):
    b = spark.createDataFrame([(0.0,), (1.0,)], "x double")
    t = drift.psi_bins(b, b, "x").orderBy("bin").collect()
    assert [r["bin"] for r in t] == list(range(1, 11))
    assert sum(r["n_base"] for r in t) == 2
    assert t[4]["share_base"] == pytest.approx(1e-4)


def test_parsing(spark):
    # Made-up cell values of an exported charges column, with typical junk.
    texts = ["29.85", "-2.7", " 12 ", ".5", "1.2e3", "1e3", " ", "", "abc", "NaN", "Infinity", "1,284.50", "-",
             "3000000000", "1e400", "0x10", "1d", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r["t"]: (r["d"], r["i"]) for r in df.select("t", parse_decimal("t").alias("d"), parse_int("t").alias("i")).collect()}
    assert got["29.85"] == (29.85, 29)
    assert got["-2.7"] == (-2.7, -2)
    assert got[" 12 "] == (12.0, 12)
    assert got[".5"] == (0.5, 0)
    assert got["1.2e3"] == (1200.0, 1200)
    assert got["3000000000"] == (3e9, None)
    for bad in [" ", "", "abc", "NaN", "Infinity", "1,284.50", "-", "1e400", "0x10", "1d", None]:
        assert got[bad] == (None, None), bad


def test_dense_rank_codes_null_first_byte_order(spark):
    df = spark.createDataFrame([("b",), ("B",), (None,), ("a",), ("b",)], "c string")
    d = prepare.fit_dictionary(df, ["c"])
    codes = {r["value"]: r["code"] for r in d.collect()}
    assert codes == {None: 1, "B": 2, "a": 3, "b": 4}
    enc = [r["c"] for r in prepare.encode(df, d, ["c"]).collect()]
    assert sorted(enc) == sorted([4, 2, 1, 3, 4])


def test_int_mean_fill_truncates(spark):
    df = spark.createDataFrame([(1, 1), (2, 2), (3, None)], "k int, v int")
    out = {r["k"]: r["v"] for r in prepare.impute_mean(df, ["v"]).collect()}
    assert out == {1: 1, 2: 2, 3: 1}


def test_all_null_column_stays_null(spark):
    df = spark.createDataFrame([(1, None), (2, None)], "k int, v int")
    assert [r["v"] for r in prepare.impute_mean(df, ["v"]).collect()] == [None, None]


def test_column_means_counts_nan_as_null(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (None,), (3.0,)], "x double")
    row = prepare.column_means(df, ["x"]).first()
    assert row["n"] == 2 and row["mean"] == pytest.approx(2.0)


def test_unseen_value_gets_overflow_code(spark):
    base = spark.createDataFrame([("x",), ("y",)], "c string")
    new = spark.createDataFrame([("x",), ("z",), (None,)], "c string")
    d = prepare.fit_dictionary(base, ["c"])
    got = sorted((r["c"] for r in prepare.encode(new, d, ["c"]).collect()))
    assert got == [1, 3, 3]
    assert not math.isnan(got[0])
