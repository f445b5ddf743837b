"""Scoring raw rows with a registered linear model and its preparation state.

A registered model is one row of the versions table (weights by feature name,
intercept, Platt coefficients, label values, TotalCharges fill value) plus its
category dictionary in the codes table. `load_models` turns these into one row
per model version holding everything scoring needs: a weight per feature, and
per text feature a value->code map, the null code and the overflow code. That
state is small and is broadcast, so encoding, margin, probability and label are
a single projection over the rows, with no shuffle.

A feature can have far more values than can be broadcast (a free-text field, an
address). Its dictionary stays a table; rows look up their codes there first,
see churnguard.operators.lookup.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnguard import presets
from churnguard.functions.parsing import nan_to_null_sql, parse_int_sql
from churnguard.functions.sql import q, text
from churnguard.operators.lookup import look_up
from churnguard.workspace import materialize

# The largest dictionary of one feature (entries over all loaded versions, and
# bytes of a value) that is broadcast as a map.
MAX_MAP_CODES = 20_000
MAX_MAP_VALUE_BYTES = 256


def _w(f: str) -> str:
    return f"_w_{f}"


def _m(f: str) -> str:
    return f"_map_{f}"


def _n(f: str) -> str:
    return f"_null_{f}"


def _o(f: str) -> str:
    return f"_over_{f}"


def _c(f: str) -> str:
    return f"_codes_{f}"


STATE_META = [
    "model_name", "version", "run_id", "registered_at", "label_values", "intercept",
    "platt_a", "platt_b", "fill_total_charges",
]


@dataclass(frozen=True)
class Models:
    """Registered model versions ready for scoring.

    `states` is a local table with one row per version. `large` holds, for each
    feature with too many values for a map, a table of (value, entry), where the
    entry maps the run id of every version that lists the value to its code.
    """

    states: DataFrame
    large: dict[str, DataFrame] = field(default_factory=dict)

    def only(self, versions: DataFrame) -> Models:
        """The models whose `version` is in the given table."""
        return Models(self.states.join(F.broadcast(versions), "version", "left_semi"), self.large)


def load_models(
    versions: DataFrame,
    codes: DataFrame,
    features: Sequence[str] = presets.FEATURES,
    string_features: Sequence[str] = presets.STRING_FEATURES,
    most: int = MAX_MAP_CODES,
) -> Models:
    """Load the given versions (model_name and version unique) with their dictionaries.

    Further columns of `versions` stay with the states. A feature that the model does
    not list gets a null weight and does not contribute to the margin. A value listed
    more than once takes its smallest code; the overflow code is 1 + the highest code
    listed for the feature.
    """
    key = ["model_name", "version"]
    extra = [c for c in versions.columns if c.startswith("_")]
    weights = versions.selectExpr(
        *STATE_META, *extra,
        *[
            f"CASE WHEN array_position(feature_names, {text(f)}) > 0 "
            f"THEN element_at(weights, CAST(array_position(feature_names, {text(f)}) AS INT)) END AS {q(_w(f))}"
            for f in features
        ],
    )
    listed = codes.where(F.col("feature").isin(list(string_features))).join(F.broadcast(versions.select(*key, "run_id")), key)
    sizes = listed.groupBy("feature").agg(F.count(F.lit(1)).alias("n"), F.max(F.octet_length("value")).alias("bytes"))
    too_large = [r["feature"] for r in sizes.where(f"n > {most} OR bytes > {MAX_MAP_VALUE_BYTES}").collect()]

    in_map = F.expr("value IS NULL") | ~F.col("feature").isin(too_large)
    entries = listed.groupBy(*key, "feature", F.when(in_map, F.col("value")).alias("value"), in_map.alias("in_map")).agg(
        F.expr("min(code)").alias("code"), F.expr("max(code)").alias("top")
    )
    fields = []
    for f in string_features:
        is_f = f"feature = {text(f)}"
        fields += [
            f"{text(_m(f))}, map_from_entries(collect_list(CASE WHEN {is_f} AND value IS NOT NULL THEN struct(value, code) END))",
            f"{text(_n(f))}, min(CASE WHEN {is_f} AND value IS NULL AND in_map THEN code END)",
            f"{text(_o(f))}, coalesce(max(CASE WHEN {is_f} THEN top END), 0) + 1",
        ]
    maps = entries.groupBy(*key).agg(F.expr("named_struct(" + ", ".join(fields) + ")").alias("_s")).selectExpr(*key, "_s.*")
    state = weights.join(maps, key, "left")
    states = state.sparkSession.createDataFrame(state.collect(), state.schema)

    def table_of(f: str) -> DataFrame:
        own = listed.where((F.col("feature") == f) & F.col("value").isNotNull()).groupBy("value", "run_id").agg(F.min("code").alias("code"))
        return materialize(own.groupBy("value").agg(F.map_from_entries(F.collect_list(F.struct("run_id", "code"))).alias("entry")))

    return Models(states, {f: table_of(f) for f in too_large})


def with_large_codes(raw: DataFrame, models: Models) -> DataFrame:
    """Add the codes of features whose dictionaries are tables, for all versions at once."""
    for i, (f, dictionary) in enumerate(models.large.items()):
        raw = look_up(materialize(raw) if i else raw, f, dictionary, _c(f))
    return raw


def latest_version(versions: DataFrame, model_name: str = presets.MODEL_NAME) -> DataFrame:
    """The row of the highest version of a model name (one row, or none)."""
    named = versions.where(F.col("model_name") == F.lit(model_name))
    top = named.agg(F.max("version").alias("_top"))
    return named.join(F.broadcast(top), F.col("version") == F.col("_top")).drop("_top")


def select_version(versions: DataFrame, model_name: str = presets.MODEL_NAME, version: int | None = None) -> DataFrame:
    """The versions row for a name and version; None selects the latest."""
    if version is None:
        return latest_version(versions, model_name)
    return versions.where((F.col("model_name") == F.lit(model_name)) & (F.col("version") == F.lit(version)))


def effective_intervals(versions: DataFrame, model_name: str = presets.MODEL_NAME) -> DataFrame:
    """For each version of a name, the time interval in which it is the one in effect.

    The version in effect at time t is the highest version registered at or
    before t, so version v is in effect from its registration until the earliest
    registration of any higher version.
    """
    named = versions.where(F.col("model_name") == F.lit(model_name))
    later = Window.orderBy(F.col("version").desc()).rowsBetween(Window.unboundedPreceding, -1)
    return named.withColumn("_valid_from", F.col("registered_at")).withColumn(
        "_valid_to", F.min("registered_at").over(later)
    )


def attach_model_in_effect(df: DataFrame, models: Models, at: str) -> DataFrame:
    """Join each row to the model version in effect at its timestamp column `at`.

    `models` are loaded from effective_intervals rows; they have one state
    per version, which is broadcast. Rows before the first registration get no model.
    """
    cond = F.expr(f"{q(at)} >= _valid_from AND (_valid_to IS NULL OR {q(at)} < _valid_to)")
    return with_large_codes(df, models).join(F.broadcast(models.states), cond, "left")


def encoded_sql(
    raw: DataFrame,
    features: Sequence[str] = presets.FEATURES,
    string_features: Sequence[str] = presets.STRING_FEATURES,
    total_charges: str = presets.TOTAL_CHARGES,
    state: str = "",
) -> dict[str, str]:
    """SQL for each feature's encoded value, given state columns on the row, or in the struct `state`.

    Text features become their code in the state's map (null takes the null
    code; an unlisted value takes the overflow code). A large feature's codes are
    already on the row, by run id. TotalCharges is parsed to
    int and a null becomes the model's fill value. Other numeric features pass
    through with NaN as null.
    """
    types = dict(raw.dtypes)
    out = {}
    for f in features:
        c = q(f)
        if f in string_features:
            over = state + q(_o(f))
            looked_up = f"try_element_at({q(_c(f))}, {state}run_id), " if _c(f) in types else ""
            out[f] = (
                f"(CASE WHEN {c} IS NULL THEN coalesce({state}{q(_n(f))}, {over}) "
                f"ELSE coalesce({looked_up}try_element_at({state}{q(_m(f))}, {c}), {over}) END)"
            )
        elif f == total_charges:
            number = c if types.get(f) == "int" else parse_int_sql(c)
            out[f] = f"coalesce({number}, {state}fill_total_charges)"
        elif types.get(f) in ("double", "float"):
            out[f] = nan_to_null_sql(c)
        else:
            out[f] = c
    return out


def margin_sql(features: Sequence[str] = presets.FEATURES, values: dict[str, str] | None = None, state: str = "") -> str:
    """intercept + sum of weight * value over the features the model lists."""
    terms = [f"{state}intercept"]
    for f in features:
        v = values[f] if values else q(f)
        w = state + q(_w(f))
        terms.append(f"(CASE WHEN {w} IS NOT NULL THEN {w} * CAST({v} AS DOUBLE) ELSE 0D END)")
    return "(" + " + ".join(terms) + ")"


P_POSITIVE_SQL = "1D / (1D + exp(platt_a * margin + platt_b))"
SCORE_SQL = f"1D - ({P_POSITIVE_SQL})"
PREDICTION_SQL = "CASE WHEN margin > 0 THEN element_at(label_values, 2) WHEN margin <= 0 THEN element_at(label_values, 1) END"


def _scored(rows: DataFrame, keep: Sequence[str], margin: str) -> DataFrame:
    """Margin first, then probability (Platt), first-class score and label."""
    kept = [q(k) for k in keep]
    m = rows.selectExpr(*kept, "version AS model_version", f"{margin} AS margin", "platt_a", "platt_b", "label_values")
    return m.selectExpr(
        *kept, "model_version", "margin",
        f"{P_POSITIVE_SQL} AS p_positive", f"{SCORE_SQL} AS score", f"{PREDICTION_SQL} AS prediction",
    )


def score_raw(
    raw: DataFrame,
    models: Models | None,
    keep: Sequence[str] = (presets.KEY,),
    features: Sequence[str] = presets.FEATURES,
) -> DataFrame:
    """Score raw rows: keep columns, model_version, margin, p_positive, score, prediction.

    Every row is scored by every one of the models, usually one; without models the
    rows already carry their model (attach_model_in_effect).
    """
    rows = raw if models is None else with_large_codes(raw, models)
    encoded = encoded_sql(rows, features)
    if models is not None:
        rows = rows.crossJoin(F.broadcast(models.states))
    return _scored(rows, keep, margin_sql(features, encoded))


def encode_raw(raw: DataFrame, models: Models, keep: Sequence[str] = (presets.KEY,), features: Sequence[str] = presets.FEATURES) -> DataFrame:
    """Encode raw rows with one model version's dictionary and fill value."""
    rows = with_large_codes(raw, models)
    enc = encoded_sql(rows, features)
    return rows.crossJoin(F.broadcast(models.states)).selectExpr(*[q(k) for k in keep], *[f"{enc[f]} AS {q(f)}" for f in features])


def score_encoded(encoded: DataFrame, models: Models, keep: Sequence[str] = (presets.KEY,), features: Sequence[str] = presets.FEATURES) -> DataFrame:
    """Score rows whose features are already encoded (each table's own codes)."""
    rows = encoded.crossJoin(F.broadcast(models.states.select(*STATE_META, *[_w(f) for f in features])))
    return _scored(rows, keep, margin_sql(features))


def accuracy_by_version(raw: DataFrame, models: Models, label: str = presets.LABEL, features: Sequence[str] = presets.FEATURES) -> DataFrame:
    """Accuracy of all the models on the same labelled rows: model_name, version, n, accuracy.

    The rows are read once: each gets an array with its predictions, one per
    version. Every version has a row, with n = 0 and a null accuracy when it
    predicts for none of the rows.
    """
    rows = with_large_codes(raw.where(F.col(label).isNotNull()), models)
    if dict(rows.dtypes)[presets.TOTAL_CHARGES] == "string":  # parsed once, not for every version
        rows = rows.withColumn(presets.TOTAL_CHARGES, F.expr(parse_int_sql(q(presets.TOTAL_CHARGES))))
    margin = margin_sql(features, encoded_sql(rows, features, state="m."), state="m.")
    packed = models.states.agg(F.collect_list(F.struct("*")).alias("_models"))
    margins = rows.crossJoin(F.broadcast(packed)).selectExpr(
        f"{q(label)} AS _label", f"transform(_models, m -> struct({margin} AS margin, m.label_values AS label_values)) AS _margins"
    )
    said = PREDICTION_SQL.replace("margin", "m.margin").replace("label_values", "m.label_values")
    hits = margins.selectExpr(f"posexplode(transform(_margins, m -> ({said}) = _label)) AS (_i, _hit)")
    counts = hits.groupBy("_i").agg(F.count("_hit").alias("n"), F.avg(F.col("_hit").cast("double")).alias("accuracy"))
    named = packed.selectExpr("posexplode(_models) AS (_i, _m)").selectExpr("_i", "_m.model_name", "_m.version")
    return named.join(counts, "_i", "left").select("model_name", "version", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "accuracy")
