"""DuckDB reference SQL for the request-log jobs (see duckdb_fragments)."""

from __future__ import annotations

from churnguard import presets
from churnguard.plans.duckdb_fragments import (
    distinct_requests,
    latest_model,
    psi_grouped,
    request_reason,
    score_raw,
    test_rows,
    valid_request_fields,
)

DEDUPE_REQUESTS_SQL = (
    "SELECT request_id, any_value(received_at) AS received_at, any_value(sent_at) AS sent_at, any_value(client) AS client, "
    'any_value("customerID") AS "customerID", any_value(content_type) AS content_type, any_value(body) AS body, '
    "count(*) AS n_copies FROM score_requests GROUP BY request_id"
)

REQUEST_VALIDATION_SQL = (
    f"SELECT request_id, received_at, {request_reason()} = 'ok' AS valid, {request_reason()} AS reason FROM ({distinct_requests()})"
)

LATE_REQUESTS_BY_DAY_SQL = f"""
SELECT CAST(sent_at AS DATE) AS day, count(*) AS n,
       CAST(count_if(epoch_us(received_at) - epoch_us(sent_at) > 3600000000) AS BIGINT) AS n_late,
       CAST(floor(max(epoch_us(received_at) - epoch_us(sent_at)) / 1000000) AS BIGINT) AS max_delay_seconds
FROM ({distinct_requests()}) GROUP BY 1"""

_IN_EFFECT = (
    f"SELECT v.*, (SELECT max(version) FROM model_versions mv WHERE mv.model_name = '{presets.MODEL_NAME}' "
    f"AND mv.registered_at <= v.received_at) AS _v FROM ({valid_request_fields()}) v"
)

STREAM_SCORED = (
    "SELECT request_id, received_at, sent_at, \"customerID\", model_version, score, p_positive, prediction FROM ("
    + score_raw(_IN_EFFECT, f"SELECT * FROM model_versions WHERE model_name = '{presets.MODEL_NAME}'",
                ["request_id", "received_at", "sent_at", "customerID", "_v"])
    + ") WHERE model_version = _v"
)

STREAM_SCORE_REQUESTS_SQL = (
    f'SELECT request_id, received_at, "customerID", model_version, score, prediction FROM ({STREAM_SCORED})'
)

REQUESTS_BY_VERSION_DAILY_SQL = f"""
SELECT CAST(received_at AS DATE) AS day, model_version, count(score) AS n_scored, CAST(count_if(score IS NULL) AS BIGINT) AS n_null,
       avg(1 - score) AS mean_p_positive FROM ({STREAM_SCORED}) GROUP BY ALL"""

LATEST_CUSTOMER_SCORE_SQL = f"""
SELECT "customerID", request_id, sent_at, model_version, score, prediction, n_requests FROM (
  SELECT *, row_number() OVER (PARTITION BY "customerID" ORDER BY sent_at DESC, request_id DESC) AS r,
         count(*) OVER (PARTITION BY "customerID") AS n_requests
  FROM ({STREAM_SCORED}) WHERE "customerID" IS NOT NULL AND score IS NOT NULL) WHERE r = 1"""

_BASELINE_SCORES = (
    f"SELECT score AS x FROM ({score_raw(test_rows('SELECT * FROM churn_base'), latest_model(), [presets.KEY])})"
)

_LATEST_SCORED_REQUESTS = score_raw(valid_request_fields(), latest_model(), ["sent_at"])

PERIODIC_SCORE_DRIFT_SQL = (
    "SELECT g AS day, n_new, psi, drifted FROM ("
    + psi_grouped(_BASELINE_SCORES, f"SELECT CAST(sent_at AS DATE) AS g, score AS x FROM ({_LATEST_SCORED_REQUESTS})")
    + ")"
)

DAILY_FEATURE_PSI_SQL = (
    "SELECT g AS day, n_new, psi, drifted FROM ("
    + psi_grouped(
        'SELECT "MonthlyCharges" AS x FROM churn_base',
        f'SELECT CAST(sent_at AS DATE) AS g, "MonthlyCharges" AS x FROM ({valid_request_fields()})',
    )
    + ")"
)

CLIENT_TRAFFIC_DAILY_SQL = f"""
SELECT CAST(received_at AS DATE) AS day, client, count(*) AS n_requests,
       CAST(count_if({request_reason()} <> 'ok') AS BIGINT) AS n_invalid,
       CAST(count_if(epoch_us(received_at) - epoch_us(sent_at) > 3600000000) AS BIGINT) AS n_late,
       avg(CASE WHEN {request_reason()} = 'ok' THEN 0.0 ELSE 1.0 END) AS share_invalid
FROM ({distinct_requests()}) GROUP BY ALL"""
