"""Reading corpus tables, and folders and files that every worker can reach."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from incident_analytics.config import checkpoint_root


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The Parquet dataset ``<root>/<table>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")


def ensure_checkpoints(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable: keep the session's checkpoint
    folder, or set one under the shared root where none is set."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` as a URI; without a scheme it lies in the cluster's default
    file system, as for Spark's own readers and writers."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(place).toString()


def run_folder(spark: SparkSession, kind: str) -> str:
    """A new shared folder for the files of one run, as a URI."""
    return qualified(spark, f"{checkpoint_root(spark)}/{kind}/{uuid.uuid4().hex}")


def stored(df: DataFrame, folder: str) -> DataFrame:
    """``df`` written to the new ``folder`` and read back: later steps start
    from the table, also after executors are lost."""
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def open_store(uri: str):
    """(file system, path) of a URI, for reading and writing binary files in
    tasks; works for shared folders and for object stores alike."""
    from pyarrow import fs

    if uri.startswith("file:/") and not uri.startswith("file:///"):
        uri = "file://" + uri[len("file:"):]
    return fs.FileSystem.from_uri(uri)
