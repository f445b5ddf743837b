"""Column names and declared schemas of the churn data this library works on.

Operators take column names as arguments; the names of the customer extract,
the request log and the model registry live here only, so that a job can pass
them in one place.
"""

from __future__ import annotations

from pyspark.sql import types as T

KEY = "record_id"
CUSTOMER = "customerID"
LABEL = "Churn"
TOTAL_CHARGES = "TotalCharges"
MONTHLY_CHARGES = "MonthlyCharges"
TENURE = "tenure"

# The 19 model features, in the column order of the extract.
FEATURES = [
    "gender", "SeniorCitizen", "Partner", "Dependents", "tenure", "PhoneService",
    "MultipleLines", "InternetService", "OnlineSecurity", "OnlineBackup",
    "DeviceProtection", "TechSupport", "StreamingTV", "StreamingMovies", "Contract",
    "PaperlessBilling", "PaymentMethod", "MonthlyCharges", "TotalCharges",
]

# The 15 text features, encoded as category codes.
STRING_FEATURES = [
    "gender", "Partner", "Dependents", "PhoneService", "MultipleLines",
    "InternetService", "OnlineSecurity", "OnlineBackup", "DeviceProtection",
    "TechSupport", "StreamingTV", "StreamingMovies", "Contract",
    "PaperlessBilling", "PaymentMethod",
]

# Numeric features that pass through preparation unchanged.
PLAIN_NUMERIC = ["SeniorCitizen", "tenure", "MonthlyCharges"]

# Every text column that the encoders code: the features and the label.
ENCODED_STRINGS = STRING_FEATURES + [LABEL]

# The label value that counts as the positive class.
POSITIVE = "Yes"

EXTRACT_SCHEMA = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("customerID", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("SeniorCitizen", T.IntegerType()),
    T.StructField("Partner", T.StringType()),
    T.StructField("Dependents", T.StringType()),
    T.StructField("tenure", T.IntegerType()),
    T.StructField("PhoneService", T.StringType()),
    T.StructField("MultipleLines", T.StringType()),
    T.StructField("InternetService", T.StringType()),
    T.StructField("OnlineSecurity", T.StringType()),
    T.StructField("OnlineBackup", T.StringType()),
    T.StructField("DeviceProtection", T.StringType()),
    T.StructField("TechSupport", T.StringType()),
    T.StructField("StreamingTV", T.StringType()),
    T.StructField("StreamingMovies", T.StringType()),
    T.StructField("Contract", T.StringType()),
    T.StructField("PaperlessBilling", T.StringType()),
    T.StructField("PaymentMethod", T.StringType()),
    T.StructField("MonthlyCharges", T.DoubleType()),
    T.StructField("TotalCharges", T.StringType()),
    T.StructField("Churn", T.StringType()),
])

REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("sent_at", T.TimestampNTZType()),
    T.StructField("client", T.StringType()),
    T.StructField("customerID", T.StringType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("body", T.StringType()),
])

# The declared schema of a scoring message body: a customer record without the label.
BODY_SCHEMA = T.StructType(
    [T.StructField("customerID", T.StringType())]
    + [f for f in EXTRACT_SCHEMA.fields if f.name in FEATURES]
)

# Fields a message must carry (a JSON null counts as present).
REQUIRED_BODY_FIELDS = ["MonthlyCharges", "tenure"]

MODEL_VERSIONS_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("version", T.IntegerType()),
    T.StructField("registered_at", T.TimestampNTZType()),
    T.StructField("label_values", T.ArrayType(T.StringType())),
    T.StructField("feature_names", T.ArrayType(T.StringType())),
    T.StructField("weights", T.ArrayType(T.DoubleType())),
    T.StructField("intercept", T.DoubleType()),
    T.StructField("platt_a", T.DoubleType()),
    T.StructField("platt_b", T.DoubleType()),
    T.StructField("fill_total_charges", T.IntegerType()),
    T.StructField("max_iter", T.IntegerType()),
    T.StructField("c_param", T.DoubleType()),
    T.StructField("train_rows", T.LongType()),
])

MODEL_CODES_SCHEMA = T.StructType([
    T.StructField("model_name", T.StringType()),
    T.StructField("version", T.IntegerType()),
    T.StructField("feature", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("code", T.IntegerType()),
])

OUTCOMES_SCHEMA = T.StructType([
    T.StructField("outcome_id", T.LongType()),
    T.StructField("customerID", T.StringType()),
    T.StructField("churned_at", T.TimestampNTZType()),
])

MODEL_NAME = "churn_model"
