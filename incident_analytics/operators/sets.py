"""Stacking tables."""

from __future__ import annotations

from pyspark.sql import DataFrame


def union_all(*dfs: DataFrame, by_name: bool = False) -> DataFrame:
    """Stack tables keeping duplicates (UNION ALL).

    By position by default, taking column names from the first table; with
    ``by_name`` columns are matched by name.  No shuffle either way.
    """
    if not dfs:
        raise ValueError("nothing to stack")
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df) if by_name else out.union(df)
    return out
