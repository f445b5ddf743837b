"""DuckDB reference SQL for the draw and split jobs (see duckdb_fragments)."""

from __future__ import annotations

from churnguard.plans.duckdb_fragments import split_sides, uniform

UNIFORM_DRAWS_SQL = (
    f"SELECT record_id, {uniform('record_id', 'split')} AS u_split, {uniform('record_id', 'pick')} AS u_pick FROM churn_base"
)

TRAIN_TEST_SPLIT_SQL = f"SELECT record_id, side FROM ({split_sides('SELECT record_id FROM churn_base')})"

SPLIT_APPROX_SQL = (
    f"SELECT record_id, CASE WHEN {uniform('record_id', 'split')} < 0.2 THEN 'test' ELSE 'train' END AS side FROM churn_base"
)
