"""Session settings and shared locations.

Jobs never build their own session; they take the caller's.  ``build_session``
is a convenience for command-line use and tests.  Locations that must survive
executor loss (checkpoints, streaming state, written results) come from the
session's ``spark.checkpoint.dir``, which a cluster points at shared storage.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

# Largest dimension table (rows) that joins may broadcast or inline into
# expressions.  Above it the code takes a shuffle-based path instead.
BROADCAST_ROW_LIMIT = 100_000

# Largest lookup set (values) inlined into an expression as a literal array.
INLINE_SET_LIMIT = 20_000


def build_session(master: str = "local[*]", app_name: str = "incident-analytics",
                  shuffle_partitions: int = 8, checkpoint_dir: str | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Build or reuse a session with adaptive execution and the UI off.

    ``checkpoint_dir`` is only a fallback: a checkpoint folder the cluster
    already names (``spark.checkpoint.dir``) is kept, and the given folder is
    used only where none is set, as in tests on one machine.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.sources.partitionOverwriteMode", "static")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, streaming state and written results.

    This is ``spark.checkpoint.dir``, which a cluster points at storage every
    executor can reach, or else the folder set on the context with
    ``setCheckpointDir``.  When neither is set, the session's table warehouse
    (``spark.sql.warehouse.dir``, the home of managed tables) is used instead;
    never a machine-local temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        # A folder set on the context at run time (under it, a per-context
        # subfolder that Spark created).
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir") + "/_incident_analytics"
    return root.rstrip("/")


def fresh_location(spark: SparkSession, kind: str) -> str:
    """A new, unused folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{kind}/{uuid.uuid4().hex}"


def output_location(spark: SparkSession, kind: str, root: str) -> str:
    """The folder for what a job makes of one data root; a rerun gets the same
    folder, so it replaces the earlier output."""
    return f"{checkpoint_root(spark)}/{kind}/{hashlib.sha256(root.encode()).hexdigest()[:16]}"
