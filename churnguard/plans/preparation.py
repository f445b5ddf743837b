"""Jobs that clean, impute and encode the training extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnguard import presets
from churnguard.functions.parsing import parse_decimal, parse_decimal_sql, parse_int, parse_int_sql
from churnguard.functions.sql import q
from churnguard.operators import prepare
from churnguard.plans.common import prepared, table, write_and_read

NUMERIC = ["SeniorCitizen", "tenure", "MonthlyCharges", "TotalCharges"]


def preprocess_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Clean and encode churn_base into an all-numeric table and store it as the
    newest version of the encoded extract."""
    encoded, _, _ = prepared(table(spark, folder, "churn_base"))
    return write_and_read(spark, encoded, "encoded_extract")


def preprocess_float(spark: SparkSession, folder: str) -> DataFrame:
    """The alternative preparation: TotalCharges as double, numeric gaps filled
    with its mean, text coded from 0 with null as -1."""
    return prepare.prepare_extract_float(
        table(spark, folder, "churn_base"),
        total_charges=presets.TOTAL_CHARGES,
        identifier=presets.CUSTOMER,
        text_columns=presets.ENCODED_STRINGS,
        numeric_columns=presets.PLAIN_NUMERIC,
    )


def coerce_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """TotalCharges text next to its value as double (bad text becomes null)."""
    df = table(spark, folder, "churn_base")
    return df.select(presets.KEY, presets.TOTAL_CHARGES, parse_decimal(presets.TOTAL_CHARGES).alias("total_charges"))


def coerce_int(spark: SparkSession, folder: str) -> DataFrame:
    """TotalCharges text next to its value truncated to int (bad or out of range becomes null)."""
    df = table(spark, folder, "churn_base")
    return df.select(presets.KEY, presets.TOTAL_CHARGES, parse_int(presets.TOTAL_CHARGES).alias("total_charges_int"))


def impute_mean(spark: SparkSession, folder: str) -> DataFrame:
    """TotalCharges as int with nulls filled by the truncated whole-table mean."""
    df = prepare.coerce_numeric(table(spark, folder, "churn_base"), [presets.TOTAL_CHARGES], to="int")
    filled = prepare.impute_mean(df.select(presets.KEY, presets.TOTAL_CHARGES), [presets.TOTAL_CHARGES], "_fill")
    return filled.select(
        presets.KEY,
        F.col(presets.TOTAL_CHARGES).alias("total_charges"),
        F.col(presets.TOTAL_CHARGES + "_fill").alias("fill_value"),
    )


def impute_table_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Every gap of every column filled with the mean of TotalCharges."""
    df = prepare.coerce_numeric(table(spark, folder, "churn_base"), [presets.TOTAL_CHARGES], to="double")
    df = prepare.nan_as_null(df, [presets.MONTHLY_CHARGES])
    cols = [c for c in df.columns if c != presets.KEY]
    return prepare.fill_with_mean_of(df, presets.TOTAL_CHARGES, cols)


def column_means(spark: SparkSession, folder: str) -> DataFrame:
    """Count and mean of each numeric column, TotalCharges parsed first."""
    df = prepare.coerce_numeric(table(spark, folder, "churn_base"), [presets.TOTAL_CHARGES], to="double")
    return prepare.column_means(df, NUMERIC)


def category_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct non-null values of the text features and the label, with positions."""
    return prepare.category_domain(table(spark, folder, "churn_base"), presets.ENCODED_STRINGS)


def category_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """The live encoding's dictionary: dense rank from 1, null first."""
    return prepare.fit_dictionary(table(spark, folder, "churn_base"), presets.ENCODED_STRINGS)


def encode_dense_rank(spark: SparkSession, folder: str) -> DataFrame:
    """churn_candidate's text columns coded with the dictionary fitted on churn_base."""
    dictionary, size = prepare.fit_dictionary_sized(table(spark, folder, "churn_base"), presets.ENCODED_STRINGS)
    cand = table(spark, folder, "churn_candidate").select(presets.KEY, *presets.ENCODED_STRINGS)
    return prepare.encode(cand, dictionary, presets.ENCODED_STRINGS, size=size)


def encode_category_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Text columns coded from 0 in byte order, null as -1."""
    df = table(spark, folder, "churn_base").select(presets.KEY, *presets.ENCODED_STRINGS)
    return prepare.encode_codes(df, presets.ENCODED_STRINGS)


def features_and_label(spark: SparkSession, folder: str) -> DataFrame:
    """The encoded extract as a feature array (nulls kept) and the encoded label."""
    encoded, _, _ = prepared(table(spark, folder, "churn_base"))
    return encoded.select(
        presets.KEY,
        F.array(*[F.col(f).cast("double") for f in presets.FEATURES]).alias("features"),
        F.col(presets.LABEL).cast("int").alias("label"),
    )


def total_charges_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose TotalCharges cannot become an int, with the reason."""
    df = table(spark, folder, "churn_base")
    raw = q(presets.TOTAL_CHARGES)
    reason = (
        f"CASE WHEN {raw} IS NULL THEN 'null' "
        f"WHEN regexp_replace({raw}, '\\\\s', '') = '' THEN 'blank' "
        f"WHEN {parse_decimal_sql(raw)} IS NOT NULL THEN 'out_of_range' "
        f"ELSE 'unparsable' END"
    )
    return df.where(f"{parse_int_sql(raw)} IS NULL").selectExpr(presets.KEY, presets.CUSTOMER, presets.TOTAL_CHARGES, f"{reason} AS reason")
