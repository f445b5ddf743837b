"""DuckDB reference SQL for the jobs that use customer outcomes (see duckdb_fragments)."""

from __future__ import annotations

from churnguard import presets
from churnguard.plans.duckdb_fragments import score_raw, valid_request_fields
from churnguard.plans.live_sql import calibrated
from churnguard.plans.requests_sql import STREAM_SCORED

_LEFT = 'SELECT "customerID", min(churned_at) AS t FROM churn_outcomes WHERE "customerID" IS NOT NULL GROUP BY ALL'
_MONITORED = "SELECT request_id FROM score_requests WHERE client = 'monitor'"

CALIBRATION_DRIFT_DAILY_SQL = f"""
WITH o AS ({_LEFT}),
     p AS (SELECT s.sent_at, model_version, 1.0 - score AS p, coalesce(t <= s.sent_at + INTERVAL 30 DAY, false) AS churned
           FROM ({STREAM_SCORED}) s LEFT JOIN o USING ("customerID")
           WHERE prediction IS NOT NULL AND score IS NOT NULL AND s."customerID" IS NOT NULL AND request_id NOT IN ({_MONITORED})
             AND s."customerID" NOT IN (SELECT "customerID" FROM o WHERE t IS NULL)
             AND (t IS NULL OR t > s.sent_at) AND s.sent_at + INTERVAL 30 DAY <= (SELECT max(churned_at) FROM churn_outcomes))
SELECT CAST(sent_at AS DATE) AS day, model_version,
       CAST(1 + len(list_filter([0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9], lambda e: p > CAST(e AS DOUBLE))) AS INTEGER) AS decile,
       count(*) AS n, CAST(count_if(churned) AS BIGINT) AS n_churned, avg(p) AS mean_p, count_if(churned) / count(*) AS churn_share
FROM p GROUP BY ALL"""

LIVE_TRAINING_EXTRACT_SQL = f"""
WITH o AS ({_LEFT}), a AS (SELECT max(churned_at) - INTERVAL 30 DAY AS as_of FROM churn_outcomes),
     r AS (SELECT *, row_number() OVER (PARTITION BY "customerID" ORDER BY sent_at DESC, request_id DESC) AS i
           FROM ({valid_request_fields()}), a WHERE sent_at <= as_of AND "customerID" IS NOT NULL AND request_id NOT IN ({_MONITORED}))
SELECT request_id AS record_id, r."customerID", {", ".join(f'"{f}"' for f in presets.FEATURES)},
       CASE WHEN t IS NULL THEN 'No' ELSE 'Yes' END AS "Churn"
FROM r LEFT JOIN o USING ("customerID")
WHERE i = 1 AND (o."customerID" IS NULL OR t > as_of)"""

RETENTION_CALL_LIST_SQL = f"""
WITH s AS (SELECT *, p_positive * "MonthlyCharges" AS at_risk
           FROM ({score_raw("SELECT * FROM churn_candidate", calibrated("churn_model"), ["record_id", "customerID", "tenure", "MonthlyCharges"])})),
     n AS (SELECT *, row_number() OVER (PARTITION BY "customerID" ORDER BY tenure DESC NULLS LAST, record_id DESC) AS i
           FROM s WHERE at_risk IS NOT NULL AND isfinite(at_risk)),
     gone AS (SELECT "customerID" FROM churn_candidate WHERE "Churn" = 'Yes' UNION SELECT "customerID" FROM churn_outcomes)
SELECT row_number() OVER (ORDER BY at_risk DESC, "customerID") AS call_rank, "customerID", record_id, p_positive, "MonthlyCharges", at_risk
FROM n WHERE i = 1 AND "customerID" NOT IN (SELECT "customerID" FROM gone WHERE "customerID" IS NOT NULL)"""
