"""DuckDB reference SQL for the perturbation jobs (see duckdb_fragments).

Exact half-cent ties in the rounded charges may differ by a cent from Spark.
"""

from __future__ import annotations

from churnguard import presets
from churnguard.plans.duckdb_fragments import nan_null, parse_decimal, psi, psi_summary, uniform


def _float(col: str, x: str, mean: str) -> str:
    r = f"(-1 + 2 * {uniform('record_id', col + ':noise')})"
    return f"CASE WHEN {uniform('record_id', col + ':pick')} < 0.3 THEN coalesce(greatest(0, round({x} + {r} * 0.1 * {mean}, 2)), 0) ELSE {x} END"


def _int(col: str, x: str) -> str:
    r = f"(-1 + 2 * {uniform('record_id', col + ':noise')})"
    return f"CASE WHEN {uniform('record_id', col + ':pick')} < 0.3 THEN coalesce(greatest(0, {x} + CAST(trunc({r} * 10) AS INTEGER)), 0) ELSE {x} END"


def _categorical(col: str, table: str) -> str:
    domain = f"(SELECT list(DISTINCT \"{col}\" ORDER BY \"{col}\") FROM {table} WHERE \"{col}\" IS NOT NULL)"
    pos = f"CAST(floor({uniform('record_id', col + ':choice')} * len({domain})) AS INTEGER) + 1"
    return f"CASE WHEN {uniform('record_id', col + ':pick')} < 0.3 THEN {domain}[{pos}] ELSE \"{col}\" END"


PERTURB_FLOAT_SQL = (
    f"WITH s AS (SELECT record_id, {nan_null('\"MonthlyCharges\"')} AS x FROM churn_base), m AS (SELECT avg(x) AS m FROM s) "
    f"SELECT record_id, {_float('MonthlyCharges', 'x', 'm')} AS \"MonthlyCharges\" FROM s, m"
)

PERTURB_INT_SQL = f"SELECT record_id, {_int('tenure', 'tenure')} AS tenure FROM churn_base"

PERTURB_CATEGORICAL_SQL = f"SELECT record_id, {_categorical('Contract', 'churn_base')} AS \"Contract\" FROM churn_base"


def drifted_extract(table: str) -> str:
    """simulate_drift of an extract table."""
    cols = []
    for field in presets.EXTRACT_SCHEMA.fields:
        c = field.name
        if c == presets.KEY:
            cols.append("record_id")
        elif c == presets.MONTHLY_CHARGES:
            cols.append(f"{_float(c, 'mc', 'mmc')} AS \"{c}\"")
        elif c == presets.TOTAL_CHARGES:
            cols.append(f"{_float(c, 'tc', 'mtc')} AS \"{c}\"")
        elif c == presets.TENURE:
            cols.append(f"{_int(c, 'tenure')} AS tenure")
        elif field.dataType.simpleString() == "string":
            cols.append(f"{_categorical(c, table)} AS \"{c}\"")
        else:
            cols.append(f"\"{c}\"")
    return (
        f"WITH s AS (SELECT *, {nan_null('\"MonthlyCharges\"')} AS mc, {parse_decimal('\"TotalCharges\"')} AS tc FROM {table}), "
        f"m AS (SELECT avg(mc) AS mmc, avg(tc) AS mtc FROM s) SELECT {', '.join(cols)} FROM s, m"
    )


SIMULATE_DRIFT_SQL = drifted_extract("churn_base")


def _drift_psi() -> str:
    parts = []
    for f in ["tenure", "MonthlyCharges", "TotalCharges"]:
        base = parse_decimal(f'"{f}"') if f == "TotalCharges" else f'CAST("{f}" AS DOUBLE)'
        parts.append(
            f"SELECT '{f}' AS feature, n_base, n_new, psi, drifted FROM ({psi_summary(psi(f'SELECT {base} AS x FROM churn_base', f'SELECT \"{f}\" AS x FROM ({SIMULATE_DRIFT_SQL})'))})"
        )
    return " UNION ALL ".join(parts)


DRIFT_EXTRACT_PSI_SQL = _drift_psi()
