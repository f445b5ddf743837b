"""DuckDB reference SQL for the scoring and evaluation jobs (see duckdb_fragments)."""

from __future__ import annotations

from churnguard import presets
from churnguard.plans.duckdb_fragments import encode_with_codes, latest_model, score_raw, test_rows

_CAND = "SELECT * FROM churn_candidate"

ENCODE_WITH_MODEL_DICTIONARY_SQL = (
    "SELECT * EXCLUDE (_model_name, model_version) FROM (" + encode_with_codes(_CAND, latest_model(), [presets.KEY]) + ")"
)

PREDICT_PROBABILITY_SQL = (
    "SELECT record_id, model_version, margin, p_positive, score FROM ("
    + score_raw(_CAND, latest_model(), [presets.KEY]) + ")"
)

PREDICT_LABEL_SQL = (
    'SELECT record_id, "customerID", prediction FROM ('
    + score_raw(_CAND, latest_model(), [presets.KEY, presets.CUSTOMER]) + ")"
)

BATCH_SCORE_EXTRACT_SQL = (
    'SELECT record_id, "customerID", model_version, p_positive, score, prediction FROM ('
    + score_raw(_CAND, latest_model(), [presets.KEY, presets.CUSTOMER]) + ")"
)

UNSEEN_CATEGORIES_SQL = " UNION ALL ".join(
    f"SELECT '{f}' AS feature, \"{f}\" AS value, count(*) AS n_rows FROM churn_candidate "
    f"WHERE \"{f}\" IS NOT NULL AND \"{f}\" NOT IN (SELECT value FROM model_codes, ({latest_model()}) m "
    f"WHERE model_codes.model_name = m.model_name AND model_codes.version = m.version AND feature = '{f}' AND value IS NOT NULL) "
    f"GROUP BY \"{f}\""
    for f in presets.STRING_FEATURES
)

_TEST_SCORED = score_raw(test_rows("SELECT * FROM churn_base"), latest_model(), [presets.KEY, presets.LABEL])

SORT_SCORES_SQL = (
    "SELECT row_number() OVER (ORDER BY score, record_id) AS rank, record_id, score FROM "
    f"({_TEST_SCORED}) WHERE score IS NOT NULL"
)

_EVALUABLE = f'SELECT * FROM ({_TEST_SCORED}) WHERE "Churn" IS NOT NULL AND p_positive IS NOT NULL'

CONFUSION_MATRIX_SQL = f"""
WITH e AS ({_EVALUABLE}), c AS (SELECT a.v AS actual, p.v AS predicted FROM (VALUES ('No'), ('Yes')) a(v), (VALUES ('No'), ('Yes')) p(v))
SELECT actual, predicted, n, n / sum(n) OVER (PARTITION BY actual) AS share FROM (
  SELECT c.actual, c.predicted, (SELECT count(*) FROM e WHERE e."Churn" = c.actual AND e.prediction = c.predicted) AS n FROM c)"""

MAJORITY_BASELINE_SQL = f"""
WITH t AS ({test_rows("SELECT * FROM churn_base")}),
     c AS (SELECT "Churn" AS label, count(*) AS n FROM t WHERE "Churn" IS NOT NULL GROUP BY "Churn")
SELECT label, n, n / sum(n) OVER () AS share, row_number() OVER (ORDER BY n DESC, label) = 1 AS is_majority FROM c"""

RESOLVE_MODEL_VERSION_SQL = """
SELECT model_name, version, run_id, registered_at FROM (
  SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY version DESC) AS r FROM model_versions) WHERE r = 1"""


TEST_ACCURACY_SQL = (
    "SELECT model_name, version, coalesce(n, 0) AS n, accuracy FROM model_versions LEFT JOIN ("
    "SELECT _model_name AS model_name, model_version AS version, count(*) AS n, "
    'avg(CAST(prediction = "Churn" AS DOUBLE)) AS accuracy FROM ('
    + score_raw(f'SELECT * FROM ({test_rows("SELECT * FROM churn_base")}) WHERE "Churn" IS NOT NULL', "SELECT * FROM model_versions", [presets.KEY, presets.LABEL])
    + ") WHERE prediction IS NOT NULL GROUP BY ALL) USING (model_name, version)"
)

ROLLBACK_MODEL_SQL = f"""
SELECT v.run_id, v.version AS loaded_version, (SELECT max(version) + 1 FROM model_versions WHERE model_name = 'churn_model') AS new_version,
       a.n AS n_test, a.accuracy AS test_accuracy
FROM model_versions v JOIN ({TEST_ACCURACY_SQL}) a USING (model_name, version)
WHERE model_name = 'churn_model' ORDER BY version DESC LIMIT 1 OFFSET 1"""


ROC_PR_CURVE_SQL = f"""
WITH e AS (SELECT round(p_positive, 4) AS s, "Churn" = 'Yes' AS y FROM ({_EVALUABLE})),
     t AS (SELECT DISTINCT s AS threshold FROM e),
     tot AS (SELECT count_if(y) AS P, count_if(NOT y) AS N FROM e)
SELECT threshold,
       CAST((SELECT count_if(y) FROM e WHERE s >= threshold) AS BIGINT) AS tp,
       CAST((SELECT count_if(NOT y) FROM e WHERE s >= threshold) AS BIGINT) AS fp,
       (SELECT count_if(y) FROM e WHERE s >= threshold) / P AS tpr,
       (SELECT count_if(NOT y) FROM e WHERE s >= threshold) / N AS fpr,
       (SELECT count_if(y) FROM e WHERE s >= threshold) / (SELECT count(*) FROM e WHERE s >= threshold) AS precision
FROM t, tot"""

TRAINING_METRICS_SQL = f"""
WITH e AS (SELECT "Churn" = 'Yes' AS y, prediction = 'Yes' AS yhat, p_positive AS p FROM ({_EVALUABLE})),
     c AS (SELECT count(*) AS n, count_if(y AND yhat) AS tp, count_if(NOT y AND yhat) AS fp,
                  count_if(y AND NOT yhat) AS fn, count_if(NOT y AND NOT yhat) AS tn,
                  avg(-ln(CASE WHEN y THEN least(greatest(p, 1e-15), 1 - 1e-15) ELSE 1 - least(greatest(p, 1e-15), 1 - 1e-15) END)) AS log_loss
           FROM e),
     r AS (SELECT coalesce(tp / nullif(tp + fp, 0), 0) AS pp, coalesce(tn / nullif(tn + fn, 0), 0) AS pn,
                  coalesce(tp / nullif(tp + fn, 0), 0) AS rp, coalesce(tn / nullif(tn + fp, 0), 0) AS rn,
                  (tp + fn) / n AS wp, (tn + fp) / n AS wn, (tp + tn) / n AS acc, log_loss FROM c),
     auc AS (SELECT (SELECT sum(CASE WHEN a.p > b.p THEN 1.0 WHEN a.p = b.p THEN 0.5 ELSE 0 END)
                     FROM e a, e b WHERE a.y AND NOT b.y) / (count_if(y) * count_if(NOT y)) AS roc_auc FROM e)
SELECT 'accuracy' AS metric, acc AS value FROM r
UNION ALL SELECT 'weighted_precision', wp * pp + wn * pn FROM r
UNION ALL SELECT 'weighted_recall', wp * rp + wn * rn FROM r
UNION ALL SELECT 'weighted_f1', wp * coalesce(2 * pp * rp / nullif(pp + rp, 0), 0) + wn * coalesce(2 * pn * rn / nullif(pn + rn, 0), 0) FROM r
UNION ALL SELECT 'log_loss', log_loss FROM r
UNION ALL SELECT 'roc_auc', roc_auc FROM auc"""


_SEGMENT_FEATURES = sorted([*presets.STRING_FEATURES, "SeniorCitizen"], key=str.encode)


def _segment(f: str, g: str | None) -> str:
    second = f"'{g}', CAST(\"{g}\" AS VARCHAR)" if g else "CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR)"
    return f"SELECT '{f}' AS feature_1, CAST(\"{f}\" AS VARCHAR) AS value_1, {second}, prediction, \"Churn\" FROM s"


ACCURACY_BY_SEGMENT_SQL = f"""
WITH s AS MATERIALIZED (
       SELECT b.*, prediction FROM churn_base b JOIN ({score_raw(test_rows("SELECT * FROM churn_base"), latest_model(), [presets.KEY])}) USING (record_id)),
     g(feature_1, value_1, feature_2, value_2, p, c) AS (
       {" UNION ALL ".join(_segment(f, g) for i, f in enumerate(_SEGMENT_FEATURES) for g in [None, *_SEGMENT_FEATURES[i + 1 :]])})
SELECT feature_1, value_1, feature_2, value_2, count(*) AS n, CAST(count_if(c = 'Yes') AS BIGINT) AS n_churned, avg(CAST(p = c AS DOUBLE)) AS accuracy,
       count_if(p = 'Yes' AND c = 'Yes') / nullif(count_if(p = 'Yes'), 0) AS precision,
       count_if(p = 'Yes' AND c = 'Yes') / nullif(count_if(c = 'Yes'), 0) AS recall
FROM g WHERE p IS NOT NULL AND c IS NOT NULL GROUP BY ALL"""
