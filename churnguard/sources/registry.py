"""A model registry kept in tables.

A registry has three append-only Parquet tables under its root: `versions` (one
row per registered model version, the versions-table schema), `codes` (each
run's category dictionary) and `runs` (the run record: parameters and
metrics, one row per entry). It may also start from existing versions and codes
tables given by the caller.

Registration writes the dictionary first, then the version row, then the run
record. A version of this registry becomes visible only when its run record is
written, so a run that fails part way leaves nothing a reader can resolve: its
dictionary carries its own run id, and its version number is given out again.
One writer at a time is assumed.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnguard import presets

RUN_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("version", T.IntegerType()),
    T.StructField("kind", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.DoubleType()),
])

#: Stored dictionaries name the run that wrote them.
OWN_CODES_SCHEMA = T.StructType([T.StructField("run_id", T.StringType()), *presets.MODEL_CODES_SCHEMA.fields])


def _read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


class ModelRegistry:
    def __init__(self, spark: SparkSession, root: str, base_versions: DataFrame | None = None, base_codes: DataFrame | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base_versions = base_versions
        self.base_codes = base_codes

    def _own(self, name: str, schema: T.StructType) -> DataFrame:
        return _read_or_empty(self.spark, f"{self.root}/{name}", schema)

    def runs(self) -> DataFrame:
        return self._own("runs", RUN_SCHEMA)

    def versions(self) -> DataFrame:
        """Every visible version: the base ones, and own ones whose run record exists."""
        own = self._own("versions", presets.MODEL_VERSIONS_SCHEMA).join(self.runs(), "run_id", "left_semi")
        if self.base_versions is None:
            return own
        return self.base_versions.select(*presets.MODEL_VERSIONS_SCHEMA.fieldNames()).unionByName(own)

    def codes(self) -> DataFrame:
        """The category dictionaries of the visible versions."""
        own = self._own("codes", OWN_CODES_SCHEMA).join(self.runs(), "run_id", "left_semi").drop("run_id")
        if self.base_codes is None:
            return own
        return self.base_codes.select(*presets.MODEL_CODES_SCHEMA.fieldNames()).unionByName(own)

    def next_version(self, model_name: str) -> int:
        top = self.versions().where(F.col("model_name") == model_name).agg(F.max("version").alias("v")).first()["v"]
        return (top or 0) + 1

    def load_run(self, run_id: str) -> tuple[Row, DataFrame]:
        """The version row that a run registered and its dictionary (column, value, code).

        An unknown run id raises LookupError.
        """
        row = self.versions().where(F.col("run_id") == F.lit(run_id)).first()
        if row is None:
            raise LookupError(f"no registered model has the run id {run_id!r}")
        own = (F.col("model_name") == F.lit(row["model_name"])) & (F.col("version") == F.lit(row["version"]))
        return row, self.codes().where(own).select(F.col("feature").alias("column"), "value", "code")

    def log_metric(self, run_id: str, model_name: str, version: int, key: str, value: float | None) -> None:
        """Add one measured value to a visible run's record; a value measured before under that key stays."""
        measured = (F.col("run_id") == F.lit(run_id)) & (F.col("kind") == "metric") & (F.col("key") == F.lit(key))
        if not self.runs().where(measured).isEmpty():
            return
        record = [(run_id, model_name, version, "metric", key, value)]
        self.spark.createDataFrame(record, RUN_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.root}/runs")

    def register(
        self,
        model_name: str,
        features: Sequence[str],
        weights: Sequence[float],
        intercept: float,
        platt: tuple[float, float] | None,
        label_values: Sequence[str],
        fill_total_charges: int | None,
        dictionary: DataFrame,
        params: dict[str, float],
        metrics: dict[str, float],
        max_iter: int,
        c_param: float,
        train_rows: int,
    ) -> tuple[int, str]:
        """Store a fitted model with its preparation state as the next version.

        `dictionary` is (column, value, code) over the text features. Returns
        (version, run_id). The model is stored whatever its metrics.
        """
        version = self.next_version(model_name)
        run_id = uuid.uuid4().hex
        codes = dictionary.select(
            F.lit(run_id).alias("run_id"),
            F.lit(model_name).alias("model_name"),
            F.lit(version).cast("int").alias("version"),
            F.col("column").alias("feature"),
            "value",
            F.col("code").cast("int").alias("code"),
        )
        codes.write.mode("append").parquet(f"{self.root}/codes")
        row = (
            run_id, model_name, version, dt.datetime.now(), list(label_values), list(features),
            [float(w) for w in weights], float(intercept),
            None if platt is None else float(platt[0]), None if platt is None else float(platt[1]),
            fill_total_charges, int(max_iter), float(c_param), int(train_rows),
        )
        self.spark.createDataFrame([row], presets.MODEL_VERSIONS_SCHEMA).coalesce(1).write.mode("append").parquet(
            f"{self.root}/versions"
        )
        records = [(run_id, model_name, version, "param", k, float(v)) for k, v in params.items()]
        records += [(run_id, model_name, version, "metric", k, None if v is None else float(v)) for k, v in metrics.items()]
        self.spark.createDataFrame(records, RUN_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.root}/runs")
        return version, run_id
