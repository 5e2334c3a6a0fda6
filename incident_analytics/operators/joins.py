"""Joins against dimension tables and token lists, and splitting off the rows
whose keys repeat.

A broadcast join avoids shuffling the large side, but every executor must hold
the small side in memory.  So Spark decides by the size in bytes whether a table
is broadcast (``spark.sql.autoBroadcastJoinThreshold``), and what this module
broadcasts or inlines itself has a fixed limit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from incident_analytics.config import INLINE_SET_LIMIT
from incident_analytics.operators.lineage import materialize

#: Places that repeated keys can mark (see ``split_by_repeats``).
REPEAT_MARKS = 1 << 20
#: Keys whose rows aren't shuffled by ``join_frequent``.
FREQUENT_KEYS = 10_000


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has no more than ``max_rows`` rows (bounded scan)."""
    return df.limit(max_rows + 1).count() <= max_rows


def join_on_key(left: DataFrame, right: DataFrame, key: str | Sequence[str],
                how: str = "inner") -> DataFrame:
    """Equi-join on shared column name(s), emitting each key column once.

    Repeated keys multiply, as in SQL.  The strategy is left to Catalyst and
    adaptive execution, which turns the join into a broadcast at run time
    when one side proves small.
    """
    return left.join(right, on=key, how=how)


def join_dimension(fact: DataFrame, dim: DataFrame, condition: Column | str | Sequence[str],
                   how: str = "inner") -> DataFrame:
    """Join a fact table to a dimension table.  No job runs beforehand: Spark
    knows the files' size and broadcasts a small dimension; a large one is
    shuffled, and adaptive execution can re-plan that join or split its skew."""
    return fact.join(dim, on=condition, how=how)


def split_by_repeats(df: DataFrame, *keys: str | Column) -> tuple[DataFrame, DataFrame]:
    """(rows whose key surely occurs once, all other rows).

    Only keys are shuffled to count them.  Keys that occur more than once mark
    one of ``REPEAT_MARKS`` hash places, and rows at marked places are the other
    rows; so what is broadcast has a fixed limit, whatever the number of keys.
    A few rows with single keys share a marked place.
    """
    place = F.pmod(F.xxhash64(*keys), F.lit(REPEAT_MARKS)).alias("_place")
    marks = F.broadcast(df.groupBy(*[F.col(k) if isinstance(k, str) else k.alias(f"_key{i}") for i, k in enumerate(keys)])
                        .agg(F.count(F.lit(1)).alias("_rows"), F.first(place).alias("_place"))
                        .where("_rows > 1").select("_place").distinct())
    placed = df.select("*", place)
    return (placed.join(marks, "_place", "left_anti").drop("_place"),
            placed.join(marks, "_place", "left_semi").drop("_place"))


def join_frequent(rows: DataFrame, table: DataFrame, keys: list[str], frequency: str) -> DataFrame:
    """``rows`` joined to ``table``, which has one short row per key.

    However many rows share a key, they don't meet in one task: the
    ``FREQUENT_KEYS`` keys of greatest ``frequency`` are broadcast, and only the
    rows of the other keys are shuffled.  ``rows`` is read twice.
    """
    frequent = table.orderBy(F.desc(frequency), *keys).limit(FREQUENT_KEYS)
    others = rows.join(F.broadcast(frequent.select(*keys)), keys, "left_anti")
    return rows.join(F.broadcast(frequent), keys).unionByName(others.join(table, keys))


def flag_any_token(df: DataFrame, tokens: Column, lookup: DataFrame, value_col: str,
                   out_col: str, max_inline: int = INLINE_SET_LIMIT) -> DataFrame:
    """Add ``out_col`` = 1 when any element of the array ``tokens`` equals a
    value of ``lookup[value_col]``, else 0 (also for a NULL or empty array).

    Elements are compared whole, so ``0100`` never matches ``10100``, and a
    row counts once however many of its tokens match.

    A lookup set of at most ``max_inline`` distinct values is fetched (the
    fetch itself stops after ``max_inline + 1`` values) and inlined as a
    hashed set that each token is probed against: one pass over ``df``, no
    shuffle, no Python.  A larger set is first cut down to the values that
    occur among the tokens at all, which usually fits.  Otherwise the
    distributed path runs: the distinct token lists are exploded and
    semi-joined to the lookup on equality (adaptive execution splits a hot
    token's partition), and the matching lists are joined back to the rows,
    so no side is ever collected unchecked.
    """
    values = lookup.select(F.col(value_col).alias("_v")).where(F.col("_v").isNotNull()).distinct()
    fetched = values.limit(max_inline + 1).collect()
    if len(fetched) > max_inline and df.isStreaming:
        raise ValueError(
            f"a stream can only be matched against at most {max_inline} lookup values; "
            "raise max_inline or match each micro-batch with foreachBatch")
    if len(fetched) > max_inline:
        # Too many lookup values to inline.  Only those that occur as tokens
        # matter: intersect with the tokens' vocabulary (deduplicated
        # map-side, so hot tokens cost nothing extra) and try again.
        vocabulary = df.select(F.explode(tokens).alias("_v")).distinct()
        used = values.join(vocabulary, "_v", "left_semi")
        fetched = used.limit(max_inline + 1).collect()
    if len(fetched) <= max_inline:
        codes = sorted(r["_v"] for r in fetched)
        if not codes:
            return df.withColumn(out_col, F.lit(0))
        # The literal list becomes a hashed INSET built once per task, so each
        # token costs one lookup however many codes there are.
        hit = F.exists(tokens, lambda t: t.isin(codes))
        return df.withColumn(out_col, F.coalesce(hit, F.lit(False)).cast("int"))
    # Distributed path.  The flag depends only on the token list, so it is
    # computed once per distinct list (far fewer than rows; deduplicated
    # map-side) and joined back on the list itself: no row ids, and the same
    # result whenever a partition is recomputed.
    keyed = df.withColumn("_tokens", tokens)
    lists = keyed.select("_tokens").where(F.col("_tokens").isNotNull()).distinct()
    hits = materialize(
        lists.select("_tokens", F.explode(F.array_distinct("_tokens")).alias("_v"))
        .join(values, "_v", "left_semi")
        .select("_tokens").distinct()
        .withColumn("_hit", F.lit(1)))
    return (join_dimension(keyed, hits, "_tokens", how="left")
            .withColumn(out_col, F.coalesce(F.col("_hit"), F.lit(0)))
            .drop("_tokens", "_hit"))


def semi_join_tokens(df: DataFrame, tokens: Column, lookup: DataFrame, value_col: str,
                     max_inline: int = INLINE_SET_LIMIT) -> DataFrame:
    """Keep the rows of ``df`` whose token array shares a value with ``lookup``.

    Each kept row appears once, however many tokens match.
    """
    flagged = flag_any_token(df, tokens, lookup, value_col, "_any_match", max_inline)
    return flagged.where(F.col("_any_match") == 1).drop("_any_match")
