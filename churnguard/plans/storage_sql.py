"""DuckDB reference SQL for the staging, promotion, export and run-record jobs."""

from __future__ import annotations

from churnguard.plans.models_sql import TEST_ACCURACY_SQL
from churnguard.plans.preparation_sql import PREPROCESS_EXTRACT_SQL

STAGE_SNAPSHOT_SQL = "SELECT * FROM churn_base"

PROMOTE_DATASET_SQL = 'SELECT record_id, "customerID", tenure, "MonthlyCharges", "TotalCharges", "Churn" FROM churn_candidate'

CSV_SINK_SQL = "SELECT COLUMNS(*)::VARCHAR FROM (" + PREPROCESS_EXTRACT_SQL + ")"

RUN_RECORD_SQL = f"""
SELECT run_id, model_name, version, 'param' AS kind, 'max_iter' AS key, CAST(max_iter AS DOUBLE) AS value FROM model_versions
UNION ALL SELECT run_id, model_name, version, 'param', 'c_param', c_param FROM model_versions
UNION ALL SELECT run_id, model_name, version, 'param', 'train_rows', CAST(train_rows AS DOUBLE) FROM model_versions
UNION ALL SELECT v.run_id, v.model_name, v.version, 'metric', 'test_accuracy', a.accuracy
  FROM model_versions v LEFT JOIN ({TEST_ACCURACY_SQL}) a ON a.model_name = v.model_name AND a.version = v.version"""
