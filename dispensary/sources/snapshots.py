"""Writing results and snapshots.

Plain Parquet has no transactions, so every job writes into a folder of its
own and never overwrites an input. Intermediate results that several outputs
share are written once and read back, which also cuts the lineage so a lost
executor recomputes from the written files rather than from the raw scan.
The shared folder is the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

MARKER = "_COMPLETE"


def work_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for intermediate and job outputs.

    That is ``spark.checkpoint.dir``, or else the folder given to
    ``SparkContext.setCheckpointDir``.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        current = spark.sparkContext._jsc.sc().getCheckpointDir()
        folder = current.get() if current.isDefined() else None
    if not folder:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return folder.rstrip("/")


def hadoop_path(spark: SparkSession, path: str):
    """The Hadoop file system of a path, and the path as it takes it."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = hadoop_path(spark, path)
    return bool(fs.exists(p))


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Write the marker that tells readers that a folder's results are whole."""
    fs, marker = hadoop_path(spark, f"{folder}/{MARKER}")
    fs.create(marker, False).close()


def new_run_folder(spark: SparkSession, job: str, base: str | None = None) -> str:
    """A fresh, never-used folder for one run of ``job``."""
    root = (base or work_folder(spark)).rstrip("/")
    return f"{root}/{job}-{uuid.uuid4().hex}"


def write_snapshot(
    df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None
) -> str:
    """Write a DataFrame as Parquet; refuses to overwrite unless asked."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write once and read back: later uses share one computation and a short lineage."""
    spark = df.sparkSession
    write_snapshot(df, path)
    return spark.read.schema(df.schema).parquet(path)
