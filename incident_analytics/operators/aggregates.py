"""Grouped counts, rates and means.

All are exact and run as a partial aggregation on each input partition
followed by a final one after the shuffle, so a hot key (one area holding
a large share of rows) is combined map-side before it travels.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from incident_analytics.functions.numbers import safe_ratio
from incident_analytics.operators.joins import split_by_repeats


def count_by(df: DataFrame, *keys: str | Column, name: str = "n") -> DataFrame:
    """Rows per group; NULL keys form their own group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def rate_by(df: DataFrame, keys: Sequence[str | Column], flag: str | Column,
            total: str = "total", matched: str = "matched", rate: str = "rate") -> DataFrame:
    """Per group: all rows, the sum of a 0/1 flag, and their ratio."""
    flag_col = F.col(flag) if isinstance(flag, str) else flag
    return (df.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias(total), F.sum(flag_col).cast("long").alias(matched))
            .withColumn(rate, safe_ratio(F.col(matched), F.col(total))))


def mean_and_count_by(df: DataFrame, keys: Sequence[str | Column], value: str | Column,
                      mean: str = "mean", n: str = "n") -> DataFrame:
    """Per group: the mean of non-NULL values and the count of all rows."""
    value_col = F.col(value) if isinstance(value, str) else value
    return df.groupBy(*keys).agg(F.avg(value_col).alias(mean), F.count(F.lit(1)).alias(n))


def distinct_with_copies(df: DataFrame, key: str | Column) -> DataFrame:
    """The distinct rows of ``df`` with their number in ``_copies``.  Equal rows
    have equal keys, so rows with a key of their own aren't shuffled."""
    single, others = split_by_repeats(df, key)
    return single.withColumn("_copies", F.lit(1).cast("long")).unionByName(
        others.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies")))


def row_counts(df: DataFrame) -> DataFrame:
    """One row: ``total_rows`` and ``distinct_rows`` (NULLs compare equal).

    Rows are told apart by a hash first, so only rows whose hash repeats are
    shuffled and compared whole.
    """
    return (distinct_with_copies(df, F.xxhash64(*df.columns))
            .agg(F.coalesce(F.sum("_copies"), F.lit(0)).cast("long").alias("total_rows"),
                 F.count(F.lit(1)).alias("distinct_rows")))
