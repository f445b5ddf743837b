"""DuckDB reference SQL for the jobs that watch the served model (see duckdb_fragments)."""

from __future__ import annotations

from churnguard import presets
from churnguard.plans.duckdb_fragments import (
    nan_null,
    parse_decimal,
    psi_by_group,
    score_raw,
    test_rows,
    valid_request_fields,
)
from churnguard.plans.requests_sql import STREAM_SCORED

_SERVED = f"SELECT * FROM model_versions WHERE model_name = '{presets.MODEL_NAME}'"


def _check_time(at: str) -> str:
    return f"(CAST(CAST({at} - INTERVAL 7 HOUR AS DATE) AS TIMESTAMP) + INTERVAL 31 HOUR)"


_CHECKS = f"""
SELECT checked_at, (SELECT max(version) FROM ({_SERVED}) WHERE registered_at <= checked_at) AS model_version FROM (
  SELECT unnest(generate_series(min({_check_time("received_at")}), max({_check_time("received_at")}), INTERVAL 1 DAY)) AS checked_at
  FROM score_requests)"""

_CHECK_SCORES = score_raw(
    "SELECT f.*, c.checked_at, c.model_version AS _v FROM fields f JOIN checks c "
    f"ON c.checked_at = {_check_time('f.received_at')}",
    _SERVED, ["checked_at", "_v"],
)

_BASE_SCORES = score_raw(test_rows("SELECT * FROM churn_base"), _SERVED, [presets.KEY])

_CHECK_PSI = psi_by_group(
    "SELECT checked_at AS g, score AS x FROM checks JOIN base_scores USING (model_version)",
    "SELECT checked_at AS g, score AS x FROM check_scores WHERE model_version = _v",
)

DRIFT_ALERT_LOG_SQL = f"""
WITH fields AS MATERIALIZED ({valid_request_fields()}), checks AS MATERIALIZED ({_CHECKS}),
     base_scores AS MATERIALIZED ({_BASE_SCORES}), check_scores AS MATERIALIZED ({_CHECK_SCORES}),
     c AS (SELECT checked_at, model_version, coalesce(n_new, 0) AS n_new, psi, coalesce(psi > 0.1, false) AS drifted
           FROM checks LEFT JOIN ({_CHECK_PSI}) ON g = checked_at)
SELECT *, CASE WHEN drifted THEN (
  SELECT run_id FROM ({_SERVED}) WHERE registered_at > checked_at AND registered_at <= checked_at + INTERVAL 24 HOUR
  ORDER BY registered_at, version LIMIT 1) END AS acted_run_id
FROM c"""


def calibrated(name: str) -> str:
    return (
        f"SELECT * FROM model_versions WHERE model_name = '{name}' AND platt_a IS NOT NULL AND platt_b IS NOT NULL "
        "ORDER BY version DESC LIMIT 1"
    )


_BOTH = f"""
fields AS MATERIALIZED ({valid_request_fields()}),
first AS MATERIALIZED ({score_raw("SELECT * FROM fields", calibrated("churn_model"), ["request_id", "received_at"])}),
second AS MATERIALIZED ({score_raw("SELECT * FROM fields", calibrated("churn_model_challenger"), ["request_id"])}),
scored AS MATERIALIZED (SELECT CAST(a.received_at AS DATE) AS day, a.model_version AS champion_version, b.model_version AS challenger_version,
       a.score AS champion, b.score AS challenger, a.prediction <> b.prediction AS differ
FROM first a JOIN second b USING (request_id)
WHERE a.score IS NOT NULL AND b.score IS NOT NULL)"""

CHAMPION_CHALLENGER_DAILY_SQL = f"""
WITH {_BOTH}
SELECT d.*, p.psi FROM (
  SELECT day, champion_version, challenger_version, count(*) AS n, avg(champion) AS mean_champion, avg(challenger) AS mean_challenger,
         CAST(count_if(differ) AS BIGINT) AS n_disagree FROM scored GROUP BY ALL) d
JOIN ({psi_by_group("SELECT day AS g, champion AS x FROM scored", "SELECT day AS g, challenger AS x FROM scored")}) p ON p.g = d.day"""

LIVE_ACCURACY_DAILY_SQL = f"""
WITH o AS (SELECT "customerID", min(churned_at) AS t FROM churn_outcomes WHERE "customerID" IS NOT NULL GROUP BY ALL),
     p AS (SELECT s.sent_at, model_version, prediction,
                  CASE WHEN t <= s.sent_at + INTERVAL 30 DAY THEN 'Yes' ELSE 'No' END AS outcome
           FROM ({STREAM_SCORED}) s LEFT JOIN o USING ("customerID")
           WHERE prediction IS NOT NULL AND s."customerID" IS NOT NULL
             AND request_id NOT IN (SELECT request_id FROM score_requests WHERE client = 'monitor')
             AND s."customerID" NOT IN (SELECT "customerID" FROM o WHERE t IS NULL)
             AND (t IS NULL OR t > s.sent_at) AND s.sent_at + INTERVAL 30 DAY <= (SELECT max(churned_at) FROM churn_outcomes))
SELECT CAST(sent_at AS DATE) AS day, model_version, count(*) AS n, CAST(count_if(outcome = 'Yes') AS BIGINT) AS n_churned,
       avg(CAST(prediction = outcome AS DOUBLE)) AS accuracy,
       count_if(prediction = 'Yes' AND outcome = 'Yes') / nullif(count_if(prediction = 'Yes'), 0) AS precision,
       count_if(prediction = 'Yes' AND outcome = 'Yes') / nullif(count_if(outcome = 'Yes'), 0) AS recall
FROM p GROUP BY ALL"""


def _value(alias: str, feature: str) -> str:
    column = f'{alias}."{feature}"'
    if feature == presets.TOTAL_CHARGES:
        return parse_decimal(column)
    return column if feature in presets.STRING_FEATURES else nan_null(f"CAST({column} AS DOUBLE)")


TRAINING_SERVING_SKEW_SQL = (
    f'WITH r AS MATERIALIZED (SELECT * FROM ({valid_request_fields()}) WHERE "customerID" IN (SELECT "customerID" FROM churn_base)) '
    + " UNION ALL ".join(
        f"SELECT '{f}' AS feature, count(*) AS n, CAST(coalesce(sum(d), 0) AS BIGINT) AS n_differ, sum(d) / nullif(count(*), 0) AS share FROM ("
        f"SELECT CAST(count(b.record_id) FILTER ({_value('r', f)} IS NOT DISTINCT FROM {_value('b', f)}) = 0 AS INTEGER) AS d "
        f'FROM r JOIN churn_base b ON b."customerID" = r."customerID" GROUP BY r.request_id)'
        for f in presets.FEATURES
    )
)
