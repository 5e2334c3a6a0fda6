"""Labels and flags: age groups, ordered buckets, open/closed status."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from incident_analytics.functions._col import ColumnOrName, as_col

# Victim age groups: below 18, 18-24, 25-64, 65 and over.
AGE_EDGES = (18, 25, 65)
AGE_LABELS = ("Children", "Youngsters", "Adults", "Elderly")

# Case status codes that mean the investigation is still open.
OPEN_STATUSES = ("UNK", "IC")


def bucketize(c: ColumnOrName, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Label a number by ordered ranges: ``labels[i]`` below ``edges[i]``.

    Values at or above the last edge get the last label; NULL stays NULL.
    """
    if len(labels) != len(edges) + 1:
        raise ValueError("need exactly one more label than edges")
    value = as_col(c)
    expr = F.when(value < edges[0], F.lit(labels[0]))
    for edge, label in zip(edges[1:], labels[1:-1]):
        expr = expr.when(value < edge, F.lit(label))
    return expr.when(value.isNotNull(), F.lit(labels[-1]))


def age_group(c: ColumnOrName) -> Column:
    """Victim age group; negative ages fall in the first group, NULL stays NULL."""
    return bucketize(c, AGE_EDGES, AGE_LABELS)


def flag_not_in(c: ColumnOrName, excluded: Sequence[str], null_value: int = 0) -> Column:
    """1 when the value is outside ``excluded``, else 0; NULL gives ``null_value``."""
    value = as_col(c)
    return (F.when(value.isNull(), F.lit(null_value))
            .when(~value.isin(*excluded), F.lit(1)).otherwise(F.lit(0)))


def is_closed(status: ColumnOrName, open_statuses: Sequence[str] = OPEN_STATUSES,
              null_is_closed: bool = False) -> Column:
    """1 for a closed case, 0 for an open one.

    Codes are compared exactly, so ``ic`` or ``IC `` are not open codes and
    count as closed.  A NULL status is open unless ``null_is_closed``.
    """
    return flag_not_in(status, open_statuses, null_value=1 if null_is_closed else 0)
