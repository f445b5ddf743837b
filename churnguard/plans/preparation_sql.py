"""DuckDB reference SQL for the preparation jobs (see duckdb_fragments)."""

from __future__ import annotations

from churnguard import presets
from churnguard.plans.duckdb_fragments import nan_null, parse_decimal, parse_int

TC = '"TotalCharges"'
STRINGS = presets.ENCODED_STRINGS
EXTRACT_COLUMNS = [f.name for f in presets.EXTRACT_SCHEMA.fields]


def _distinct_values(table: str, columns: list[str], non_null: bool = False) -> str:
    parts = [
        f"SELECT DISTINCT '{c}' AS col, \"{c}\" AS value FROM {table}" + (f" WHERE \"{c}\" IS NOT NULL" if non_null else "")
        for c in columns
    ]
    return " UNION ALL ".join(parts)


def dense_dictionary(table: str, columns: list[str]) -> str:
    """(col, value, code): dense rank from 1 in byte order, null first."""
    return (
        "SELECT col, value, CAST(dense_rank() OVER (PARTITION BY col ORDER BY value NULLS FIRST) AS INTEGER) AS code "
        f"FROM ({_distinct_values(table, columns)})"
    )


def position_dictionary(table: str, columns: list[str]) -> str:
    """(col, value, position, size) over distinct non-null values in byte order."""
    return (
        "SELECT col, value, CAST(row_number() OVER (PARTITION BY col ORDER BY value) - 1 AS INTEGER) AS position, "
        "CAST(count(*) OVER (PARTITION BY col) AS INTEGER) AS size "
        f"FROM ({_distinct_values(table, columns, non_null=True)})"
    )


def _encoded(source: str, dictionary: str, columns: list[str], out: list[str], unseen_overflow: bool = True) -> str:
    """Select `out` columns of `source`, with each column in `columns` replaced by its dictionary code."""
    joins, sel = [], []
    for c in out:
        if c in columns:
            i = columns.index(c)
            joins.append(f"LEFT JOIN d d{i} ON d{i}.col = '{c}' AND d{i}.value IS NOT DISTINCT FROM s.\"{c}\"")
            over = f"(SELECT max(code) + 1 FROM d WHERE col = '{c}')" if unseen_overflow else "NULL"
            sel.append(f"coalesce(d{i}.code, {over}) AS \"{c}\"")
        else:
            sel.append(f"s.\"{c}\"")
    return f"WITH d AS ({dictionary}), s AS ({source}) SELECT {', '.join(sel)} FROM s " + " ".join(joins)


COERCE_NUMERIC_SQL = f"SELECT record_id, {TC}, {parse_decimal(TC)} AS total_charges FROM churn_base"

COERCE_INT_SQL = f"SELECT record_id, {TC}, {parse_int(TC)} AS total_charges_int FROM churn_base"

IMPUTE_MEAN_SQL = f"""
WITH c AS (SELECT record_id, {parse_int(TC)} AS v FROM churn_base),
     m AS (SELECT CAST(trunc(avg(v)) AS INTEGER) AS m FROM c)
SELECT record_id, coalesce(v, m) AS total_charges, m AS fill_value FROM c, m"""


def _table_wide() -> str:
    sel = []
    for c in EXTRACT_COLUMNS:
        if c == presets.KEY:
            sel.append("record_id")
        elif c in ("SeniorCitizen", "tenure"):
            sel.append(f"coalesce(CAST(\"{c}\" AS DOUBLE), m) AS \"{c}\"")
        elif c == presets.MONTHLY_CHARGES:
            sel.append(f"coalesce({nan_null(chr(34) + c + chr(34))}, m) AS \"{c}\"")
        elif c == presets.TOTAL_CHARGES:
            sel.append(f"coalesce(tc, m) AS \"{c}\"")
        else:
            sel.append(f"coalesce(\"{c}\", CAST(m AS VARCHAR)) AS \"{c}\"")
    return (
        f"WITH p AS (SELECT *, {parse_decimal(TC)} AS tc FROM churn_base), mm AS (SELECT avg(tc) AS m FROM p) "
        f"SELECT {', '.join(sel)} FROM p, mm"
    )


IMPUTE_TABLE_WIDE_SQL = _table_wide()

COLUMN_MEANS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count(v) AS n, avg(v) AS mean FROM (SELECT {expr} AS v FROM churn_base)"
    for c, expr in [
        ("SeniorCitizen", 'CAST("SeniorCitizen" AS DOUBLE)'),
        ("tenure", 'CAST("tenure" AS DOUBLE)'),
        ("MonthlyCharges", nan_null('"MonthlyCharges"')),
        ("TotalCharges", parse_decimal(TC)),
    ]
)

CATEGORY_DOMAIN_SQL = f'SELECT col AS "column", value, position, size FROM ({position_dictionary("churn_base", STRINGS)})'

CATEGORY_DICTIONARY_SQL = f'SELECT col AS "column", value, code FROM ({dense_dictionary("churn_base", STRINGS)})'

ENCODE_DENSE_RANK_SQL = _encoded(
    "SELECT * FROM churn_candidate", dense_dictionary("churn_base", STRINGS), STRINGS, [presets.KEY] + STRINGS
)

ENCODE_CATEGORY_CODES_SQL = _encoded(
    "SELECT * FROM churn_base",
    "SELECT col, value, position AS code FROM (" + position_dictionary("churn_base", STRINGS) + ") UNION ALL "
    + " UNION ALL ".join(f"SELECT '{c}', NULL, -1" for c in STRINGS),
    STRINGS,
    [presets.KEY] + STRINGS,
)

_PREPARED_COLUMNS = [c for c in EXTRACT_COLUMNS if c != presets.CUSTOMER]

def prepared_extract(table: str) -> str:
    """The live preparation of one extract, with its own codes and fill value."""
    return _encoded(
        f"SELECT * REPLACE ({nan_null(chr(34) + 'MonthlyCharges' + chr(34))} AS \"MonthlyCharges\", "
        f"coalesce({parse_int(TC)}, (SELECT CAST(trunc(avg({parse_int(TC)})) AS INTEGER) FROM {table})) AS {TC}) FROM {table}",
        dense_dictionary(table, STRINGS),
        STRINGS,
        _PREPARED_COLUMNS,
    )


PREPROCESS_EXTRACT_SQL = prepared_extract("churn_base")


def _float_form() -> str:
    m = f"(SELECT avg({parse_decimal(TC)}) FROM churn_base)"
    source = (
        f"SELECT * REPLACE (coalesce(CAST(\"SeniorCitizen\" AS DOUBLE), {m}) AS \"SeniorCitizen\", "
        f"coalesce(CAST(tenure AS DOUBLE), {m}) AS tenure, "
        f"coalesce({nan_null(chr(34) + 'MonthlyCharges' + chr(34))}, {m}) AS \"MonthlyCharges\", "
        f"coalesce({parse_decimal(TC)}, {m}) AS {TC}) FROM churn_base"
    )
    codes = (
        "SELECT col, value, position AS code FROM (" + position_dictionary("churn_base", STRINGS) + ") UNION ALL "
        + " UNION ALL ".join(f"SELECT '{c}', NULL, -1" for c in STRINGS)
    )
    return _encoded(source, codes, STRINGS, _PREPARED_COLUMNS)


PREPROCESS_FLOAT_SQL = _float_form()

FEATURES_AND_LABEL_SQL = (
    "SELECT record_id, [" + ", ".join(f'CAST("{f}" AS DOUBLE)' for f in presets.FEATURES) + "] AS features, "
    f"CAST(\"Churn\" AS INTEGER) AS label FROM ({PREPROCESS_EXTRACT_SQL})"
)

TOTAL_CHARGES_QUARANTINE_SQL = f"""
SELECT record_id, "customerID", {TC},
       CASE WHEN {TC} IS NULL THEN 'null'
            WHEN regexp_full_match({TC}, '\\s*') THEN 'blank'
            WHEN {parse_decimal(TC)} IS NOT NULL THEN 'out_of_range'
            ELSE 'unparsable' END AS reason
FROM churn_base WHERE {parse_int(TC)} IS NULL"""
