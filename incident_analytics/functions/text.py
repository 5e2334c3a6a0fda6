"""Text helpers: MO code tokens, code-list lines, keyword matching."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from incident_analytics.functions._col import ColumnOrName, as_col


def tokenize(c: ColumnOrName) -> Column:
    """Maximal runs of non-white-space characters, in order, repeats kept.

    NULL gives NULL; empty or blank text gives an empty array.
    """
    return F.regexp_extract_all(as_col(c), F.lit(r"\S+"), 0)


def split_code_line(c: ColumnOrName) -> tuple[Column, Column]:
    """Split a code-list line at its first space into (code, description).

    The code is the text before the first space (the whole line if there is
    none); the description is everything after it, kept exactly, or NULL when
    the line has no space.  Tabs are not separators.
    """
    parts = F.split(as_col(c), " ", 2)
    return F.get(parts, 0), F.get(parts, 1)


def strip_text(c: ColumnOrName) -> Column:
    """Remove surrounding white space, tabs and line breaks included."""
    return F.regexp_replace(as_col(c), r"^\s+|\s+$", "")


def contains_any(c: ColumnOrName, keywords: Sequence[str], ignore_case: bool = True) -> Column:
    """True when the text contains any keyword as a substring; NULL gives False."""
    text = F.lower(as_col(c)) if ignore_case else as_col(c)
    cond = F.lit(False)
    for k in keywords:
        cond = cond | text.contains(k.lower() if ignore_case else k)
    return F.coalesce(cond, F.lit(False))


def matched_keywords(c: ColumnOrName, keywords: Sequence[str], ignore_case: bool = True) -> Column:
    """The keywords the text contains, in the given order; NULL text gives []."""
    text = F.lower(as_col(c)) if ignore_case else as_col(c)
    hits = [F.when(text.contains(k.lower() if ignore_case else k), F.lit(k)) for k in keywords]
    return F.array_compact(F.array(*hits)) if hits else F.array().cast("array<string>")
