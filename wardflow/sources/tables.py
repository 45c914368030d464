"""Reading the landed tables and locating the shared working folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Outputs and lineage cuts go there, never to a machine-local folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for outputs")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return os.path.join(shared_dir(spark), "wardflow", job, uuid.uuid4().hex)


def job_dir(spark: SparkSession, job: str) -> str:
    """A stable folder for ``job`` under the shared folder (reruns replace its outputs)."""
    return os.path.join(shared_dir(spark), "wardflow", job)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written under the shared folder and read back.

    Spark then knows its size in bytes and picks each join's strategy from that.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
