"""Physical plans: no Python UDF in the hot paths, no single-partition exchange of raw rows,
filters and column pruning reaching the Parquet scan."""

from __future__ import annotations

from churnguard.operators import drift, requests, scoring, split
from churnguard.plans import drift as drift_jobs
from churnguard.plans.common import latest_state, table
from churnguard.streaming.scoring import score_valid_requests


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


_NARROW = ("Project", "Filter", "WholeStageCodegen", "InputAdapter", "AQEShuffleRead")


def _single_partition_children(plan: str) -> list[str]:
    """The operator whose rows each single-partition exchange gathers, below filters and projections."""
    lines = plan.splitlines()
    out = []
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            below = (x.lstrip(" :+-*") for x in lines[i + 1 :])
            out.append(next((x for x in below if x and not x.startswith(_NARROW)), ""))
    return out


def _only_totals_gathered(plan: str) -> bool:
    """True when single tasks receive partial aggregates, or one total per range of an ordered table (_pid)."""
    return all("partial_" in c or c.startswith("HashAggregate(keys=[_pid#") for c in _single_partition_children(plan))


def test_scoring_is_one_projection_without_shuffle_or_udf(spark, small):
    scored = scoring.score_raw(table(spark, small, "churn_candidate"), latest_state(spark, small))
    plan = _plan(scored)
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "Exchange hashpartitioning" not in plan and "SortMergeJoin" not in plan


def test_a_message_is_parsed_once_for_all_its_fields(spark, small):
    log, state = table(spark, small, "score_requests"), latest_state(spark, small)
    valid = score_valid_requests(requests.validated(log).where("valid"), state, attach_in_effect=False)
    assert _plan(valid).count("from_json(") == 1


def test_split_orders_only_the_cut_bucket(spark, small):
    sided = split.exact_split(table(spark, small, "churn_base"), "record_id")
    plan = _plan(sided)
    assert "SinglePartition" not in plan


def test_psi_scans_prune_columns(spark, small):
    plan = _plan(drift_jobs.psi_score(spark, small))
    assert "ReadSchema: struct<MonthlyCharges:double>" in plan


def test_grouped_psi_shuffles_only_aggregates(spark):
    b = spark.range(100).selectExpr("CAST(id AS DOUBLE) AS x")
    n = spark.range(100).selectExpr("CAST(id % 3 AS STRING) AS g", "CAST(id AS DOUBLE) AS x")
    plan = _plan(drift.psi_report(b, n, "x", by=["g"]))
    assert _only_totals_gathered(plan)


def test_raw_rows_in_one_task_are_noticed(spark):
    rows = spark.range(100).selectExpr("id", "id % 3 AS _pid")
    assert not _only_totals_gathered(_plan(rows.selectExpr("sum(id) OVER (ORDER BY id)")))
    assert not _only_totals_gathered(_plan(rows.groupBy("id").count().where("count > 0").selectExpr("sum(id) OVER (ORDER BY id)")))
