"""Building blocks of the DuckDB reference SQL that states what each job returns.

The reference SQL runs in DuckDB over the same Parquet tables, registered as
views under their table names. It is written for clarity, not speed: windows
over whole tables, one join per feature. The fragments here are DuckDB
expressions and CTEs shared by several of those statements.
"""

from __future__ import annotations

from churnguard import presets

DECIMAL_PATTERN = r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*"
WS = "' \t\n\r\f\v'"


def parse_decimal(x: str) -> str:
    d = f"TRY_CAST(trim({x}, {WS}) AS DOUBLE)"
    return f"(CASE WHEN regexp_full_match({x}, '{DECIMAL_PATTERN}') AND isfinite({d}) THEN {d} END)"


def parse_int(x: str) -> str:
    d = parse_decimal(x)
    return f"(CASE WHEN {d} > -2147483649 AND {d} < 2147483648 THEN CAST(trunc({d}) AS INTEGER) END)"


def nan_null(x: str) -> str:
    return f"(CASE WHEN NOT isnan({x}) THEN {x} END)"


def uniform(key: str, salt: str, seed: int = 42) -> str:
    return f"(CAST('0x' || substr(md5('{seed}:{salt}:' || CAST({key} AS VARCHAR)), 1, 8) AS BIGINT) / 4294967296.0)"


def split_sides(source: str, key: str = presets.KEY, test_size: float = 0.2) -> str:
    """SELECT over `source` adding side = 'test' for the ceil(test_size * n) smallest (u, key)."""
    return (
        f"SELECT * EXCLUDE (_rn, _n), CASE WHEN _rn <= ceil({test_size} * _n) THEN 'test' ELSE 'train' END AS side FROM ("
        f"SELECT *, row_number() OVER (ORDER BY {uniform(key, 'split')}, {key}) AS _rn, count(*) OVER () AS _n FROM ({source}))"
    )


def test_rows(source: str) -> str:
    return f"SELECT * EXCLUDE (side) FROM ({split_sides(source)}) WHERE side = 'test'"


def latest_model(name: str = presets.MODEL_NAME) -> str:
    return f"SELECT * FROM model_versions WHERE model_name = '{name}' ORDER BY version DESC LIMIT 1"


def encode_with_codes(source: str, model: str, keep: list[str]) -> str:
    """Rows of `source` with the 19 features encoded by each model version row in `model`."""
    joins = []
    cols = []
    for i, f in enumerate(presets.FEATURES):
        if f in presets.STRING_FEATURES:
            joins.append(
                f"LEFT JOIN (SELECT model_name, version, value, min(code) AS code FROM model_codes WHERE feature = '{f}' "
                f"GROUP BY ALL) c{i} ON c{i}.model_name = m.model_name AND c{i}.version = m.version "
                f"AND s.\"{f}\" IS NOT DISTINCT FROM c{i}.value"
            )
            over = (
                f"(SELECT coalesce(max(code), 0) + 1 FROM model_codes x WHERE x.model_name = m.model_name "
                f"AND x.version = m.version AND x.feature = '{f}')"
            )
            cols.append(f"coalesce(c{i}.code, {over}) AS \"{f}\"")
        elif f == presets.TOTAL_CHARGES:
            cols.append(f"coalesce({parse_int('s.\"TotalCharges\"')}, m.fill_total_charges) AS \"{f}\"")
        elif f == presets.MONTHLY_CHARGES:
            cols.append(f"{nan_null('s.\"MonthlyCharges\"')} AS \"{f}\"")
        else:
            cols.append(f"s.\"{f}\" AS \"{f}\"")
    kept = ", ".join(f"s.\"{k}\"" for k in keep)
    return (
        f"WITH m AS ({model}), s AS ({source}) SELECT {kept}, m.model_name AS _model_name, m.version AS model_version, "
        + ", ".join(cols)
        + " FROM s CROSS JOIN m "
        + " ".join(joins)
    )


def margin_of(encoded: str, model: str, keep: list[str]) -> str:
    """keep, model_version, margin, p_positive, score, prediction of encoded rows under their model rows."""
    terms = " + ".join(
        f"coalesce(m.weights[list_position(m.feature_names, '{f}')] * CAST(e.\"{f}\" AS DOUBLE), "
        f"CASE WHEN list_position(m.feature_names, '{f}') IS NULL THEN 0 END)"
        for f in presets.FEATURES
    )
    kept = ", ".join(f"e.\"{k}\"" for k in keep)
    inner = (
        f"SELECT {kept}, e._model_name, m.version AS model_version, m.intercept + {terms} AS margin, m.platt_a, m.platt_b, "
        f"m.label_values FROM ({encoded}) e JOIN ({model}) m ON m.model_name = e._model_name AND m.version = e.model_version"
    )
    return (
        f"SELECT {', '.join(chr(34) + k + chr(34) for k in keep)}, _model_name, model_version, margin, "
        f"1.0 / (1.0 + exp(platt_a * margin + platt_b)) AS p_positive, 1.0 - 1.0 / (1.0 + exp(platt_a * margin + platt_b)) AS score, "
        f"CASE WHEN margin > 0 THEN label_values[2] WHEN margin <= 0 THEN label_values[1] END AS prediction FROM ({inner})"
    )


def score_raw(source: str, model: str, keep: list[str]) -> str:
    return margin_of(encode_with_codes(source, model, keep), model, keep)


def psi(base_values: str, new_values: str, num_bins: int = 10, eps: float = 1e-4) -> str:
    """One row n_base, n_new, psi, drifted from two single-column (x) value queries."""
    return f"""
WITH b AS (SELECT CAST(x AS DOUBLE) AS x FROM ({base_values}) WHERE x IS NOT NULL AND NOT isnan(x)),
     n AS (SELECT CAST(x AS DOUBLE) AS x FROM ({new_values}) WHERE x IS NOT NULL AND NOT isnan(x)),
     r AS (SELECT min(x) AS lo, max(x) AS hi FROM (SELECT x FROM b UNION ALL SELECT x FROM n)),
     e AS (SELECT i, CASE WHEN i = 0 THEN lo - {eps} WHEN i = {num_bins} THEN hi + {eps} ELSE lo + (hi - lo) * i / {num_bins} END AS edge
           FROM r, range(0, {num_bins + 1}) t(i)),
     bins AS (SELECT CAST(k AS INTEGER) AS bin FROM range(1, {num_bins + 1}) t(k)),
     bb AS (SELECT 1 + (SELECT count(*) FROM e WHERE e.i BETWEEN 1 AND {num_bins - 1} AND e.edge < b.x) AS bin FROM b),
     nb AS (SELECT 1 + (SELECT count(*) FROM e WHERE e.i BETWEEN 1 AND {num_bins - 1} AND e.edge < n.x) AS bin FROM n),
     t AS (SELECT bins.bin,
                  (SELECT count(*) FROM bb WHERE bb.bin = bins.bin) AS n_base,
                  (SELECT count(*) FROM nb WHERE nb.bin = bins.bin) AS n_new,
                  (SELECT count(*) FROM b) AS tb, (SELECT count(*) FROM n) AS tn
           FROM bins),
     s AS (SELECT bin, n_base, n_new,
                  CASE WHEN tb = 0 THEN NULL WHEN n_base = 0 THEN {eps} ELSE n_base / tb END AS share_base,
                  CASE WHEN tn = 0 THEN NULL WHEN n_new = 0 THEN {eps} ELSE n_new / tn END AS share_new
           FROM t)
SELECT bin, CAST(n_base AS BIGINT) AS n_base, share_base, CAST(n_new AS BIGINT) AS n_new, share_new,
       (share_base - share_new) * ln(share_base / share_new) AS psi FROM s"""


def psi_summary(bins_sql: str) -> str:
    return (
        f"SELECT CAST(sum(n_base) AS BIGINT) AS n_base, CAST(sum(n_new) AS BIGINT) AS n_new, sum(psi) AS psi, "
        f"coalesce(sum(psi) > 0.1, false) AS drifted FROM ({bins_sql})"
    )


def psi_grouped(base_values: str, new_values: str, num_bins: int = 10, eps: float = 1e-4) -> str:
    """Per group g of the new values (g, x): n_base, n_new, psi, drifted against all base values (x)."""
    inner = f"e.i BETWEEN 1 AND {num_bins - 1}"
    return f"""
WITH b AS (SELECT CAST(x AS DOUBLE) AS x FROM ({base_values}) WHERE x IS NOT NULL AND NOT isnan(x)),
     n AS (SELECT g, CAST(x AS DOUBLE) AS x FROM ({new_values}) WHERE x IS NOT NULL AND NOT isnan(x)),
     bs AS (SELECT min(x) AS blo, max(x) AS bhi, count(*) AS tb FROM b),
     ns AS (SELECT g, min(x) AS nlo, max(x) AS nhi, count(*) AS tn FROM n GROUP BY g),
     r AS (SELECT g, tb, tn, least(blo, nlo) AS lo, greatest(bhi, nhi) AS hi FROM ns, bs),
     e AS (SELECT g, i, lo + (hi - lo) * i / {num_bins} AS edge FROM r, range(1, {num_bins}) t(i)),
     bb AS (SELECT r.g, 1 + (SELECT count(*) FROM e WHERE e.g = r.g AND {inner} AND e.edge < b.x) AS bin FROM b, r),
     nb AS (SELECT n.g, 1 + (SELECT count(*) FROM e WHERE e.g = n.g AND {inner} AND e.edge < n.x) AS bin FROM n),
     hb AS (SELECT g, bin, count(*) AS c FROM bb GROUP BY g, bin),
     hn AS (SELECT g, bin, count(*) AS c FROM nb GROUP BY g, bin),
     t AS (SELECT r.g, k AS bin, r.tb, r.tn, coalesce(hb.c, 0) AS n_base, coalesce(hn.c, 0) AS n_new
           FROM r CROSS JOIN range(1, {num_bins + 1}) t(k)
           LEFT JOIN hb ON hb.g = r.g AND hb.bin = k LEFT JOIN hn ON hn.g = r.g AND hn.bin = k),
     s AS (SELECT g, tb, tn,
                  CASE WHEN tb = 0 THEN NULL WHEN n_base = 0 THEN {eps} ELSE n_base / tb END AS pb,
                  CASE WHEN tn = 0 THEN NULL WHEN n_new = 0 THEN {eps} ELSE n_new / tn END AS pn FROM t)
SELECT g, CAST(any_value(tb) AS BIGINT) AS n_base, CAST(any_value(tn) AS BIGINT) AS n_new,
       sum((pb - pn) * ln(pb / pn)) AS psi, coalesce(sum((pb - pn) * ln(pb / pn)) > 0.1, false) AS drifted
FROM s GROUP BY g"""


def psi_by_group(base_values: str, new_values: str, num_bins: int = 10, eps: float = 1e-4) -> str:
    """Per group g found in both samples (g, x): n_base, n_new, psi."""
    return f"""
WITH v AS (SELECT g, true AS b, CAST(x AS DOUBLE) AS x FROM ({base_values}) UNION ALL SELECT g, false, CAST(x AS DOUBLE) FROM ({new_values})),
     r AS (SELECT g, min(x) AS lo, max(x) AS hi, count_if(b) AS tb, count_if(NOT b) AS tn FROM v WHERE x IS NOT NULL AND NOT isnan(x) GROUP BY g),
     k AS (SELECT v.g, b, 1 + len(list_filter(range(1, {num_bins}), lambda i: lo + (hi - lo) * i / {num_bins} < x)) AS bin
           FROM v JOIN r ON r.g = v.g WHERE x IS NOT NULL AND NOT isnan(x)),
     h AS (SELECT g, bin, count_if(b) AS nb, count_if(NOT b) AS nn FROM k GROUP BY g, bin),
     s AS (SELECT r.g, tb, tn, coalesce(nullif(coalesce(nb, 0) / tb, 0), {eps}) AS pb, coalesce(nullif(coalesce(nn, 0) / tn, 0), {eps}) AS pn
           FROM r CROSS JOIN range(1, {num_bins + 1}) t(i) LEFT JOIN h ON h.g = r.g AND h.bin = i WHERE tb > 0 AND tn > 0)
SELECT g, CAST(any_value(tb) AS BIGINT) AS n_base, CAST(any_value(tn) AS BIGINT) AS n_new, sum((pb - pn) * ln(pb / pn)) AS psi FROM s GROUP BY g"""


def distinct_requests() -> str:
    return "SELECT request_id, any_value(COLUMNS(* EXCLUDE (request_id))) FROM score_requests GROUP BY request_id"


def request_reason(body: str = "body") -> str:
    keys = f"json_keys({body})"
    return (
        f"CASE WHEN {body} IS NULL OR regexp_full_match({body}, '\\s*') THEN 'empty' "
        f"WHEN NOT json_valid({body}) OR json_type({body}) <> 'OBJECT' THEN 'not_json' "
        f"WHEN NOT (list_contains({keys}, 'MonthlyCharges') AND list_contains({keys}, 'tenure')) THEN 'missing_field' "
        f"ELSE 'ok' END"
    )


def valid_request_fields() -> str:
    """Valid distinct messages with the body's fields as columns (customerID from the body)."""
    fields = []
    for f in presets.BODY_SCHEMA.fields:
        path = f"'$.\"{f.name}\"'"
        if f.dataType.simpleString() == "string":
            fields.append(f"CASE WHEN json_valid(body) THEN json_extract_string(body, {path}) END AS \"{f.name}\"")
        else:
            t = {"int": "INTEGER", "double": "DOUBLE"}[f.dataType.simpleString()]
            fields.append(f"CASE WHEN json_valid(body) THEN TRY_CAST(json_extract(body, {path}) AS {t}) END AS \"{f.name}\"")
    return (
        f"SELECT request_id, received_at, sent_at, {', '.join(fields)} FROM ({distinct_requests()}) "
        f"WHERE {request_reason()} = 'ok'"
    )
