"""Currency parsing, division and rounding that never fail on bad input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from incident_analytics.functions._col import ColumnOrName, as_col

# A plain decimal number after removing '$', ',' and surrounding blanks.
PLAIN_NUMBER_REGEX = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def parse_currency(c: ColumnOrName) -> Column:
    """``$36,000`` -> 36000.0; ``---``, ``$250,001+``, blank or NULL -> NULL."""
    text = F.regexp_replace(F.regexp_replace(as_col(c), r"[$,]", ""), r"^\s+|\s+$", "")
    return F.when(text.rlike(PLAIN_NUMBER_REGEX), text.try_cast("double"))


def safe_ratio(num: ColumnOrName, den: ColumnOrName) -> Column:
    """True division as double; NULL when either side is NULL or ``den`` is 0."""
    return F.try_divide(as_col(num).cast("double"), as_col(den).cast("double"))


def round_half_up(c: ColumnOrName, digits: int) -> Column:
    """Round half away from zero to ``digits`` places (0.125 -> 0.13)."""
    return F.round(as_col(c), digits)
