"""Where jobs keep the tables they write.

Every job writes its intermediate and result tables below one shared folder: the
cluster's checkpoint folder (`spark.checkpoint.dir`), which every executor can
reach. Each run gets a fresh sub-folder, so runs never overwrite each other.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

ROOT_NAME = "churnguard"


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs need a shared folder for the tables they write"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point DataFrame.checkpoint() at the shared folder if the context has none yet."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_root(spark))


def new_run_id() -> str:
    return time.strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:12]


def run_folder(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A new folder for one run of a job: <shared>/churnguard/<job>/<run id>."""
    return f"{shared_root(spark)}/{ROOT_NAME}/{job}/{run_id or new_run_id()}"


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller has written itself in this process."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def materialize(df: DataFrame) -> DataFrame:
    """Write df once as Parquet in the shared folder and read it back, cutting its lineage.

    Used where a frame built from several stages is read more than once, so
    that the stages run once and a lost executor re-reads the files instead of
    recomputing them. (A reliable checkpoint would compute the plan twice.)
    """
    spark = df.sparkSession
    path = f"{shared_root(spark)}/{ROOT_NAME}/materialized/{new_run_id()}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
