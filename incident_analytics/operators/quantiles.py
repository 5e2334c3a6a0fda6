"""Per-group quantiles, exact and approximate.

Spark's exact ``percentile``/``median`` aggregates keep every distinct value
of a group in one task's memory, and a window ordered within a group sends
the whole group to one task.  Neither survives a group holding a third of
the data.  ``exact_median_by`` instead finds the middle order statistics by
narrowing a value range per group with bounded histograms, each round a
partial-plus-final aggregation, until few enough candidates remain to rank
them directly.  ``approx_quantiles_by`` uses Spark's mergeable
``percentile_approx`` sketch.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from incident_analytics.config import BROADCAST_ROW_LIMIT
from incident_analytics.operators.joins import has_at_most
from incident_analytics.operators.lineage import materialize as _materialize

HISTOGRAM_BUCKETS = 1024
FINAL_CANDIDATES = 100_000
MAX_ROUNDS = 40


def approx_quantiles_by(df: DataFrame, keys: Sequence[str], value: str | Column,
                        probs: Sequence[float], names: Sequence[str],
                        accuracy: int = 10_000, count_name: str = "n") -> DataFrame:
    """Approximate quantiles per group plus the exact row count.

    Each returned value is one of the group's values whose rank is within
    ``n / accuracy`` of ``p * n``.  The sketch merges across partitions, so
    memory per group stays bounded however large the group is.
    """
    value_col = F.col(value) if isinstance(value, str) else value
    q = F.percentile_approx(value_col, list(probs), accuracy)
    agg = df.groupBy(*keys).agg(q.alias("_q"), F.count(F.lit(1)).alias(count_name))
    return agg.select(*keys, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)],
                      count_name)


def _on_keys(left: DataFrame, keys: Sequence[str]) -> Column:
    """Null-safe equality of ``left``'s keys with the state's ``_s_<key>`` columns."""
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(F.col(f"_s_{k}")) for k in keys])


def exact_median_by(df: DataFrame, keys: Sequence[str], value: str,
                    median: str = "median", count_name: str = "n",
                    buckets: int = HISTOGRAM_BUCKETS,
                    final_candidates: int = FINAL_CANDIDATES) -> DataFrame:
    """Exact median of ``value`` per group (mean of the two middle values for
    an even count), with ``count_name`` counting all rows of the group.

    NULL values are ignored by the median; NULL keys form groups.
    """
    keys = list(keys)
    skeys = [f"_s_{k}" for k in keys]
    # Every later step (group statistics, narrowing rounds, final ranking)
    # reads this projection (keys and value), so it is computed once and
    # kept instead of re-running the upstream plan for each step.
    vals = df.select(*keys, F.col(value).cast("double").alias("_v")) \
        .persist(StorageLevel.MEMORY_AND_DISK)
    stats = vals.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_all"), F.count("_v").alias("_n"),
        F.min("_v").alias("_lo"), F.max("_v").alias("_hi"))
    stats = _materialize(stats.select(*[F.col(k).alias(sk) for k, sk in zip(keys, skeys)],
                                      "_all", "_n", "_lo", "_hi"))
    # One target rank per middle position (1-based): one for odd n, two for even.
    state = stats.where(F.col("_n") > 0).select(
        *skeys,
        F.explode(F.array_distinct(F.array(
            F.floor((F.col("_n") + 1) / 2).cast("long"),
            (F.floor(F.col("_n") / 2) + 1).cast("long")))).alias("_k"),
        "_lo", "_hi", F.lit(0).cast("long").alias("_below"), F.col("_n").alias("_cand"))
    present = vals.where(F.col("_v").isNotNull())

    def is_open(s: DataFrame) -> Column:
        return (s["_hi"] > s["_lo"]) & (s["_cand"] > final_candidates)

    def candidates(targets: DataFrame) -> DataFrame:
        probe = F.broadcast(targets) if has_at_most(targets, BROADCAST_ROW_LIMIT) else targets
        return (present.join(probe, _on_keys(present, keys), "inner")
                .where((F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi"))))

    for _ in range(MAX_ROUNDS):
        open_state = state.where(is_open(state))
        if open_state.limit(1).count() == 0:
            break
        bucket = F.least(
            F.floor((F.col("_v") - F.col("_lo")) / (F.col("_hi") - F.col("_lo")) * buckets),
            F.lit(buckets - 1)).cast("int")
        hist = (candidates(open_state).withColumn("_b", bucket)
                .groupBy(*skeys, "_k", "_below", "_b")
                .agg(F.count(F.lit(1)).alias("_c"), F.min("_v").alias("_bmin"),
                     F.max("_v").alias("_bmax")))
        w = (Window.partitionBy(*skeys, "_k").orderBy("_b")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        hist = hist.withColumn("_cum", F.sum("_c").over(w))
        before = F.col("_below") + F.col("_cum") - F.col("_c")
        chosen = (hist.where((before < F.col("_k"))
                             & (F.col("_k") <= F.col("_below") + F.col("_cum")))
                  .select(*skeys, "_k", F.col("_bmin").alias("_lo"), F.col("_bmax").alias("_hi"),
                          before.alias("_below"), F.col("_c").alias("_cand")))
        state = _materialize(state.where(~is_open(state)).unionByName(chosen))

    # Ranges holding one distinct value are answered; the rest are ranked.
    settled = state.where(F.col("_hi") == F.col("_lo")).select(*skeys, "_k", F.col("_lo").alias("_x"))
    pending = state.where(F.col("_hi") > F.col("_lo"))
    wr = Window.partitionBy(*skeys, "_k").orderBy("_v")
    ranked = (candidates(pending).withColumn("_r", F.row_number().over(wr))
              .where(F.col("_r") == F.col("_k") - F.col("_below"))
              .select(*skeys, "_k", F.col("_v").alias("_x")))
    medians = (settled.unionByName(ranked).groupBy(*skeys).agg(F.avg("_x").alias(median))
               .select(*[F.col(sk).alias(f"_m{i}") for i, sk in enumerate(skeys)], median))
    on = reduce(lambda a, b: a & b,
                [F.col(sk).eqNullSafe(F.col(f"_m{i}")) for i, sk in enumerate(skeys)])
    out = (stats.join(medians, on, "left")
           .select(*[F.col(sk).alias(k) for k, sk in zip(keys, skeys)], median,
                   F.col("_all").alias(count_name)))
    out = _materialize(out)
    vals.unpersist()
    return out
