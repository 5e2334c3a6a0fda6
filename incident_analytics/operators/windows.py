"""Ranking and per-group top-k with window functions.

Windows here run on already aggregated tables (one row per group), so a
window partition holds a handful of rows, never a raw hot key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_within(df: DataFrame, partition_by: Sequence[str | Column],
                order_by: Sequence[Column], name: str = "rank") -> DataFrame:
    """Number rows 1, 2, 3, ... within each partition: no gaps, no shared ranks."""
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn(name, F.row_number().over(w))


def top_k_per_group(df: DataFrame, partition_by: Sequence[str | Column],
                    order_by: Sequence[Column], k: int, name: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows of each partition, numbered from 1.

    With a literal ``k`` Spark plans a ``WindowGroupLimit`` that drops rows
    beyond ``k`` before the shuffle, on each input partition.
    """
    return rank_within(df, partition_by, order_by, name).where(F.col(name) <= F.lit(int(k)))


def previous_step_value(df: DataFrame, partition_by: Sequence[str], step_col: str,
                        value_col: str, name: str, step: int = 1) -> DataFrame:
    """Value of the row whose ``step_col`` is exactly ``step`` lower in the same
    partition (for example last year's count), NULL when that row is absent."""
    w = Window.partitionBy(*partition_by).orderBy(F.col(step_col))
    prev_step = F.lag(step_col).over(w)
    prev_value = F.lag(value_col).over(w)
    return df.withColumn(
        name, F.when(prev_step == F.col(step_col) - step, prev_value))
