"""Row filters written so Spark can push them down.

Plain comparisons, ``IS NOT NULL`` and literal substring tests reach the
Parquet reader as pushed filters; wrapping them in ``coalesce`` or a UDF
would stop that, so these return predicates in their plain form.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incident_analytics.functions.geo import MAX_VALID_LON, MIN_VALID_LAT, point_filter
from incident_analytics.functions.text import contains_any


def filter_contains(df: DataFrame, col: str, phrase: str) -> DataFrame:
    """Rows whose text contains ``phrase``: literal, case-sensitive; NULL dropped."""
    return df.where(F.col(col).contains(phrase))


def filter_keywords(df: DataFrame, col: str, keywords: Sequence[str]) -> DataFrame:
    """Rows whose text contains any keyword, ignoring case; NULL dropped."""
    return df.where(contains_any(col, keywords))


def filter_range(df: DataFrame, col: str, lo=None, hi=None) -> DataFrame:
    """Rows with ``lo <= col <= hi`` (either bound optional); NULL dropped."""
    cond = F.col(col).isNotNull()
    if lo is not None:
        cond = cond & (F.col(col) >= F.lit(lo))
    if hi is not None:
        cond = cond & (F.col(col) <= F.lit(hi))
    return df.where(cond)


def filter_valid_coords(df: DataFrame, *points: tuple[str, str],
                        min_lat: float = MIN_VALID_LAT, max_lon: float = MAX_VALID_LON) -> DataFrame:
    """Rows where every (lat, lon) pair lies north of ``min_lat`` and west of
    ``max_lon``, strictly; NULL or (0, 0) coordinates are dropped."""
    cond = F.lit(True)
    for lat, lon in points:
        cond = cond & point_filter(lat, lon, min_lat, max_lon)
    return df.where(cond)


def distinct_values(df: DataFrame, *cols: str) -> DataFrame:
    """Distinct combinations of the given columns (deduplicated map-side first)."""
    return df.select(*cols).distinct()


def top_k(df: DataFrame, order_by, k: int) -> DataFrame:
    """The first ``k`` rows of a sort; Spark keeps only ``k`` rows per task."""
    return df.orderBy(*order_by).limit(int(k))
