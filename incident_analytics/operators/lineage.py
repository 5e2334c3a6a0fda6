"""Materialising intermediate results that several later steps read."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage.

    With a checkpoint folder set (``spark.checkpoint.dir``, shared storage
    on a cluster) the result is written there, so a lost executor never
    forces recomputation of the upstream plan.  The rows are cached while the
    checkpoint is written, otherwise Spark would compute them twice (once to
    count, once to write).  Without a checkpoint folder the result is cached.
    """
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    if df.sparkSession.sparkContext.getCheckpointDir() is None:
        cached.count()
        return cached
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out
