"""DuckDB reference SQL for the PSI jobs (see duckdb_fragments)."""

from __future__ import annotations

from churnguard import presets
from churnguard.plans.duckdb_fragments import encode_with_codes, latest_model, margin_of, parse_decimal, psi, psi_summary, score_raw, test_rows
from churnguard.plans.preparation_sql import prepared_extract

MC = '"MonthlyCharges"'
_BASE_MC = f"SELECT {MC} AS x FROM churn_base"
_NEW_MC = f"SELECT {MC} AS x FROM churn_candidate"

PSI_TABLE_SQL = psi(_BASE_MC, _NEW_MC)

PSI_SCORE_SQL = psi_summary(PSI_TABLE_SQL)

PSI_TOTALS_SQL = (
    "SELECT CAST(sum(n_base) AS BIGINT) AS n_base, sum(share_base) AS share_base, "
    f"CAST(sum(n_new) AS BIGINT) AS n_new, sum(share_new) AS share_new, sum(psi) AS psi FROM ({PSI_TABLE_SQL})"
)

POOLED_RANGE_SQL = (
    f"SELECT min(x) AS lo, max(x) AS hi FROM ({_BASE_MC} UNION ALL {_NEW_MC}) WHERE x IS NOT NULL AND NOT isnan(x)"
)

EQUAL_WIDTH_EDGES_SQL = (
    "SELECT CAST(i AS INTEGER) AS i, CASE WHEN i = 0 THEN lo - 0.0001 WHEN i = 10 THEN hi + 0.0001 "
    f"ELSE lo + (hi - lo) * i / 10 END AS edge FROM ({POOLED_RANGE_SQL}), range(0, 11) t(i)"
)

ASSIGN_BINS_SQL = f"""
WITH e AS ({EQUAL_WIDTH_EDGES_SQL}),
     s AS (SELECT 'base' AS side, record_id, {MC} FROM churn_base UNION ALL SELECT 'new', record_id, {MC} FROM churn_candidate)
SELECT side, record_id, {MC},
       CASE WHEN {MC} IS NULL OR isnan({MC}) THEN NULL
            ELSE CAST(1 + (SELECT count(*) FROM e WHERE i BETWEEN 1 AND 9 AND edge < s.{MC}) AS INTEGER) END AS bin
FROM s"""

BIN_HISTOGRAM_SQL = (
    f"SELECT 'base' AS side, bin, n_base AS n FROM ({PSI_TABLE_SQL}) UNION ALL SELECT 'new', bin, n_new FROM ({PSI_TABLE_SQL})"
)

BIN_SHARES_SQL = f"SELECT side, bin, n, n / sum(n) OVER (PARTITION BY side) AS share FROM ({BIN_HISTOGRAM_SQL})"


def _feature_psi(base: str, new: str, features: list[str]) -> str:
    def value(table: str, f: str) -> str:
        expr = parse_decimal(f'"{f}"') if f == presets.TOTAL_CHARGES else f'CAST("{f}" AS DOUBLE)'
        return f"SELECT {expr} AS x FROM {table}"

    return " UNION ALL ".join(
        f"SELECT '{f}' AS feature, n_base, n_new, psi, drifted FROM ({psi_summary(psi(value(base, f), value(new, f)))})"
        for f in features
    )


FEATURE_PSI_REPORT_SQL = _feature_psi("churn_base", "churn_candidate", ["SeniorCitizen", "tenure", "MonthlyCharges", "TotalCharges"])

_STABLE_BASE = score_raw(test_rows("SELECT * FROM churn_base"), latest_model(), [presets.KEY])
_STABLE_NEW = score_raw(test_rows("SELECT * FROM churn_candidate"), latest_model(), [presets.KEY])

CHECK_MODEL_DRIFT_STABLE_SQL = (
    f"SELECT (SELECT version FROM ({latest_model()})) AS model_version, n_base, n_new, psi, drifted FROM "
    f"({psi_summary(psi(f'SELECT score AS x FROM ({_STABLE_BASE})', f'SELECT score AS x FROM ({_STABLE_NEW})'))})"
)


def _own_prepared_test_scores(table: str) -> str:
    model = latest_model()
    prepared = (
        f"SELECT *, m.model_name AS _model_name, m.version AS model_version FROM ({test_rows(prepared_extract(table))}) "
        f"CROSS JOIN ({model}) m"
    )
    return f"SELECT score AS x FROM ({margin_of(prepared, model, [presets.KEY])})"


CHECK_MODEL_DRIFT_SQL = (
    f"SELECT (SELECT version FROM ({latest_model()})) AS model_version, n_base, n_new, psi, drifted FROM "
    f"({psi_summary(psi(_own_prepared_test_scores('churn_base'), _own_prepared_test_scores('churn_candidate')))})"
)


def _mean_features(table: str, name: str) -> tuple[str, str]:
    """(mean of each encoded feature, the CTE it reads: rows without a null in the model's features)."""
    encoded = f"SELECT * FROM ({encode_with_codes(f'SELECT * FROM {table}', latest_model(), [presets.KEY])})"
    listed = " AND ".join(
        f"(\"{f}\" IS NOT NULL OR NOT list_contains((SELECT feature_names FROM ({latest_model()})), '{f}'))" for f in presets.FEATURES
    )
    return " UNION ALL ".join(
        f"SELECT '{f}' AS feature, avg(CAST(\"{f}\" AS DOUBLE)) AS {name} FROM _{name}" for f in presets.FEATURES
    ), f"_{name} AS MATERIALIZED (SELECT * FROM ({encoded}) WHERE {listed})"


_MEANS_BASE, _ROWS_BASE = _mean_features("churn_base", "mean_base")
_MEANS_NEW, _ROWS_NEW = _mean_features("churn_candidate", "mean_new")

DRIFT_ATTRIBUTION_SQL = f"""
WITH {_ROWS_BASE}, {_ROWS_NEW},
     w AS (SELECT unnest(feature_names) AS feature, unnest(weights) AS weight FROM ({latest_model()}))
SELECT feature, weight, mean_base, mean_new, weight * (mean_new - mean_base) AS contribution
FROM w JOIN ({_MEANS_BASE}) USING (feature) JOIN ({_MEANS_NEW}) USING (feature)"""
