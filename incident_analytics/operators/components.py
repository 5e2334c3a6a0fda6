"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incident_analytics.config import checkpoint_root
from incident_analytics.operators.joins import join_frequent
from incident_analytics.operators.lineage import materialize


def _point_to_least(edges: DataFrame) -> DataFrame:
    """Each edge (u, v) with the least v of its u, as ``least``."""
    least = edges.groupBy("u").agg(F.min("v").alias("least"), F.count(F.lit(1)).alias("n"))
    return join_frequent(edges, least, ["u"], "n").drop("n")


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node, root``: every node of an edge with the least node it reaches.

    Large-star and small-star steps alternate: neighbours are linked to the
    least of them until only stars remain, in a number of rounds that grows
    with the logarithm of the graph.  Each round is one grouped minimum and
    one join per step; the links of nodes with very many of them aren't shuffled
    for it, so they never meet in one task.  Rounds are checkpointed.
    Self-links, repeated edges and null ends are allowed; an edge with a null
    end links nothing.
    """
    spark = edges.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
    links = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct()
    links, before = materialize(links), None
    while True:
        size = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if size == before:
            break
        before = size
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = materialize(_point_to_least(both).where("v > u").select(
            F.col("v").alias("u"), F.least("u", "least").alias("v")).distinct())
        small = _point_to_least(large)
        links = materialize(small.select("u", F.col("least").alias("v")).union(
            small.where("v != least").select(F.col("v").alias("u"), F.col("least").alias("v"))
        ).distinct())
    return links.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
        links.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())
