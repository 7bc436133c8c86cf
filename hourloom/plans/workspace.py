"""Where jobs write the tables and outputs they keep between steps.

Jobs that persist anything (report outputs, streaming checkpoints, keyed
tables, lineage cuts) write under the folder the cluster names in
``spark.checkpoint.dir``, which every executor can reach.  A job never
invents a machine-local folder: without that setting, and without an
explicit folder from the caller, it refuses to run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from the session."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: give the session a shared folder, "
            "or pass an explicit output folder to the job"
        )
    return value.rstrip("/")


def run_dir(spark: SparkSession, job: str, base: str | None = None) -> str:
    """A fresh folder for one run of ``job`` under ``base`` or the shared folder."""
    root = (base or shared_dir(spark)).rstrip("/")
    return f"{root}/hourloom/{job}/{uuid.uuid4().hex}"


def use_shared_checkpoints(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write under the session's shared folder.

    The folder comes from ``spark.checkpoint.dir``; when only the session
    setting names it, the Spark context is pointed at it too.
    """
    folder = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to a fresh shared folder and read back.

    Cuts the lineage and survives lost executors: later steps read the
    files instead of computing ``df`` again.
    """
    path = run_dir(df.sparkSession, job)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
