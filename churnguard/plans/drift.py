"""PSI jobs: feature drift between the training extract and a newer extract, and
the model's score drift that decides whether to retrain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnguard import presets
from churnguard.functions.binning import assign_bin_sql, equal_width_edges_sql
from churnguard.functions.parsing import parse_decimal
from churnguard.operators import drift, scoring
from churnguard.operators.perturb import simulate_drift
from churnguard.plans.common import latest_state, prepared, scratch, table, test_side
from churnguard.workspace import materialize

PSI_FEATURES = ["SeniorCitizen", "tenure", "MonthlyCharges", "TotalCharges"]


def _charges(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    base = table(spark, folder, "churn_base")
    new = table(spark, folder, "churn_candidate")
    return base, new


def psi_table(spark: SparkSession, folder: str) -> DataFrame:
    """Per-bin PSI table of MonthlyCharges, churn_base against churn_candidate."""
    base, new = _charges(spark, folder)
    return drift.psi_bins(base, new, presets.MONTHLY_CHARGES)


def psi_score(spark: SparkSession, folder: str) -> DataFrame:
    """PSI of MonthlyCharges, churn_base against churn_candidate, with the verdict."""
    base, new = _charges(spark, folder)
    return drift.psi_report(base, new, presets.MONTHLY_CHARGES)


def psi_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Column totals of the MonthlyCharges PSI table."""
    return drift.psi_totals(psi_table(spark, folder))


def pooled_range(spark: SparkSession, folder: str) -> DataFrame:
    """Smallest and largest MonthlyCharges over both extracts."""
    base, new = _charges(spark, folder)
    both = base.select(presets.MONTHLY_CHARGES).unionByName(new.select(presets.MONTHLY_CHARGES))
    x = presets.MONTHLY_CHARGES
    return both.where(f"{x} IS NOT NULL AND NOT isnan({x})").selectExpr(f"min({x}) AS lo", f"max({x}) AS hi")


def equal_width_edges_job(spark: SparkSession, folder: str, num_bins: int = 10, eps: float = 1e-4) -> DataFrame:
    """The 11 PSI bin edges over the pooled MonthlyCharges range."""
    r = pooled_range(spark, folder)
    edges = equal_width_edges_sql("lo", "hi", num_bins, eps)
    entries = ", ".join(f"named_struct('i', {i}, 'edge', {e})" for i, e in enumerate(edges))
    return r.selectExpr(f"inline(array({entries}))")


def _sides(spark: SparkSession, folder: str) -> DataFrame:
    base, new = _charges(spark, folder)
    return drift.tagged_samples(base, new, presets.MONTHLY_CHARGES, presets.KEY)


def assign_bins(spark: SparkSession, folder: str, num_bins: int = 10, eps: float = 1e-4) -> DataFrame:
    """Every row of both extracts with its right-closed MonthlyCharges bin."""
    rows = _sides(spark, folder)
    r = pooled_range(spark, folder)
    edges = equal_width_edges_sql("lo", "hi", num_bins, eps)
    r = r.selectExpr(*[f"{edges[i]} AS _e{i}" for i in range(1, num_bins)])
    binned = assign_bin_sql(presets.MONTHLY_CHARGES, [f"_e{i}" for i in range(1, num_bins)])
    return rows.crossJoin(F.broadcast(r)).selectExpr("side", presets.KEY, presets.MONTHLY_CHARGES, f"{binned} AS bin")


def bin_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per side and bin, all 20 (side, bin) pairs present."""
    t = psi_table(spark, folder)
    return t.selectExpr(
        "inline(array(named_struct('side', 'base', 'bin', bin, 'n', n_base), named_struct('side', 'new', 'bin', bin, 'n', n_new)))"
    )


def bin_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Each bin's share of its side before the zero floor."""
    h = bin_histogram(spark, folder)
    return h.selectExpr("side", "bin", "n", "try_divide(CAST(n AS DOUBLE), CAST(sum(n) OVER (PARTITION BY side) AS DOUBLE)) AS share")


def feature_psi_report(spark: SparkSession, folder: str) -> DataFrame:
    """PSI and verdict of each numeric feature, churn_base against churn_candidate."""
    base, new = _charges(spark, folder)
    return feature_psi(base, new, PSI_FEATURES)


def feature_psi(base: DataFrame, new: DataFrame, features: list[str]) -> DataFrame:
    """One PSI row per feature, each over its own pooled range.

    Both samples are unpivoted to long (feature, value) form, so one grouped
    PSI covers all features with a single pass over each sample. A feature
    without any value keeps its row, with null psi.
    """
    def long(df: DataFrame) -> DataFrame:
        types = dict(df.dtypes)
        cols = [
            (parse_decimal(f) if types[f] == "string" else F.col(f)).cast("double").alias(f)
            for f in features
        ]
        return df.select(*cols).unpivot([], features, "feature", "_v")

    found = drift.psi_report(long(base), long(new), "_v", by=["feature"], base_by=["feature"])
    listed = base.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    return listed.join(found, "feature", "left").select(
        "feature", *[F.coalesce(n, F.lit(0).cast("bigint")).alias(n) for n in ("n_base", "n_new")], "psi",
        drift.drift_gate("psi").alias("drifted"),
    )


def drift_extract_psi(spark: SparkSession, folder: str) -> DataFrame:
    """Make a drifted copy of churn_base and report the PSI it causes per numeric feature."""
    base = table(spark, folder, "churn_base")
    drifted = materialize(simulate_drift(base))
    return feature_psi(base, drifted, ["tenure", "MonthlyCharges", "TotalCharges"])


# ---------------------------------------------------------------- model score drift


def _own_prepared_test_scores(df: DataFrame, state: scoring.Models) -> DataFrame:
    encoded, _, _ = prepared(df)
    return scoring.score_encoded(test_side(encoded), state)


def check_model_drift_frames(base: DataFrame, new: DataFrame, state: scoring.Models, work: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Score drift as the retrain workflow checks it: each extract prepared with its
    own codes and fill, both test sides scored with the model, PSI of the scores.

    Returns (summary row, per-bin table). With `work`, the prepared new extract,
    its test side and the per-bin table are written there.
    """
    encoded_new, _, _ = prepared(new)
    if work is not None:
        encoded_new.write.parquet(f"{work}/prepared_new")
        encoded_new = new.sparkSession.read.parquet(f"{work}/prepared_new")
    new_test = test_side(encoded_new)
    if work is not None:
        new_test.write.parquet(f"{work}/test_new")
        new_test = new.sparkSession.read.parquet(f"{work}/test_new")
    encoded_base, _, _ = prepared(base)
    base_test = test_side(materialize(encoded_base))
    sb = scoring.score_encoded(base_test, state)
    sn = scoring.score_encoded(new_test, state)
    bins = drift.psi_bins(sb, sn, "score", materialize_samples=True)
    if work is not None:
        bins.write.parquet(f"{work}/psi_table")
        bins = new.sparkSession.read.parquet(f"{work}/psi_table")
    summary = drift.psi_summary(bins).crossJoin(F.broadcast(state.states.selectExpr("version AS model_version")))
    return summary.select("model_version", "n_base", "n_new", "psi", "drifted"), bins


def check_model_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Daily drift check: PSI of the latest model's scores on both extracts' test sides."""
    work = scratch(spark, "check_model_drift")
    base = table(spark, folder, "churn_base")
    new = table(spark, folder, "churn_candidate")
    staged = f"{work}/staged_new"
    new.write.parquet(staged)
    new = spark.read.schema(new.schema).parquet(staged)
    summary, _ = check_model_drift_frames(base, new, latest_state(spark, folder), work)
    return summary


def check_model_drift_stable(spark: SparkSession, folder: str) -> DataFrame:
    """Score drift with the model's own dictionary and fill value applied to both extracts."""
    state = latest_state(spark, folder)
    base = test_side(table(spark, folder, "churn_base"))
    new = test_side(table(spark, folder, "churn_candidate"))
    sb = scoring.score_raw(base, state)
    sn = scoring.score_raw(new, state)
    summary = drift.psi_report(sb, sn, "score", materialize_samples=True)
    return summary.crossJoin(F.broadcast(state.states.selectExpr("version AS model_version"))).select(
        "model_version", "n_base", "n_new", "psi", "drifted"
    )


# ---------------------------------------------------------------- attribution


def margin_shift(base: DataFrame, new: DataFrame, state: scoring.Models) -> DataFrame:
    """How much each feature moved a model's mean margin from one extract to another.

    Both extracts are encoded with the model's own state (one version). A row
    with a null among the model's features has no score and is left out. The
    contributions add up to the difference of the mean margins.
    """
    row = state.states.first()
    spark = base.sparkSession
    schema = "feature string, weight double, mean_base double, mean_new double, contribution double"
    listed = [f for f in presets.FEATURES if row is not None and row[f"_w_{f}"] is not None]
    if not listed:
        return spark.createDataFrame([], schema)

    def means(raw: DataFrame, name: str) -> DataFrame:
        used = scoring.encode_raw(raw, state).dropna(subset=listed)
        values = used.agg(*[F.avg(F.col(f).cast("double")).alias(f) for f in listed])
        return values.unpivot([], listed, "feature", name)

    weights = spark.createDataFrame([(f, row[f"_w_{f}"]) for f in listed], "feature string, weight double")
    return weights.join(means(base, "mean_base"), "feature").join(means(new, "mean_new"), "feature").withColumn(
        "contribution", F.expr("weight * (mean_new - mean_base)")
    )


def drift_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """What moved the latest model's mean margin between churn_base and churn_candidate."""
    base, new = _charges(spark, folder)
    return margin_shift(base, new, latest_state(spark, folder))
