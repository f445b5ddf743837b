"""The index of messages a stream has taken, and daily drift from value counts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from churnguard.operators import drift
from churnguard.streaming import seen

LOG = "request_id bigint, received_at timestamp_ntz, body string"


def _messages(spark, ids, day):
    return spark.createDataFrame([(i, dt.datetime(2025, 1, day, 12), "x") for i in ids], LOG)


def test_copies_are_found_in_the_parts_of_their_own_day(spark):
    index = f"{tempfile.mkdtemp(prefix='seen-')}/index"
    batches = [_messages(spark, range(40), 1), _messages(spark, range(100, 140), 2), _messages(spark, [5, 6, 5, 900], 1)]
    taken = []
    for i, batch in enumerate(batches):
        for _ in range(2):  # every batch is taken, then replayed
            fresh = seen.unseen(batch, i, index).persist()
            seen.mark_seen(fresh, i, index)
            taken.append(sorted(r.request_id for r in fresh.collect()))
    assert taken == [[*range(40)]] * 2 + [[*range(100, 140)]] * 2 + [[900]] * 2
    read = {os.path.relpath(f, f"file://{index}").split("/")[0] for f in seen.unseen(batches[2], 3, index).inputFiles() if "day=" in f}
    assert read == {"day=2025-01-01"}


def test_counts_give_the_same_psi_as_values(spark):
    base = spark.range(500).selectExpr("id % 37 / 7D AS x")
    new = spark.range(900).selectExpr("id % 3 AS day", "id * id % 41 / 7D AS x")
    counted = new.groupBy("day", "x").agg(F.count(F.lit(1)).alias("n"))
    for by in ([], ["day"]):
        whole = drift.psi_report(base, new, "x", by=by)
        merged = drift.psi_report(base, counted, "x", by=by, new_count="n")
        assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, whole.collect()))
