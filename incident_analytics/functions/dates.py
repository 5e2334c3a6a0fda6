"""Report and occurrence dates.

Dates arrive as text in the pattern ``MM/dd/yyyy hh:mm:ss a`` (two-digit
month and day, four-digit year, 12-hour clock, ``AM`` or ``PM``).  Parsing is
strict: the whole text must match the pattern, otherwise the result is NULL
and the job carries on.  The parts are cut by position and assembled with
``try_make_timestamp_ntz``, so the result is a wall-clock time independent of
the session time zone, and impossible dates such as February 30 give NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from incident_analytics.functions._col import ColumnOrName, as_col

REPORT_DATE_FORMAT = "MM/dd/yyyy hh:mm:ss a"
# The whole text, anchored: MM/dd/yyyy hh:mm:ss AM|PM.  Unlike ``$``, ``\z``
# doesn't allow a line break at the end.
REPORT_DATE_REGEX = r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-5][0-9]:[0-5][0-9] (AM|PM)\z"


def parse_report_timestamp(c: ColumnOrName) -> Column:
    """Strictly parse ``MM/dd/yyyy hh:mm:ss a`` text into ``timestamp_ntz``."""
    text = as_col(c)

    def part(start: int, length: int) -> Column:
        return F.substring(text, start, length).try_cast("int")

    hour12 = part(12, 2)
    is_pm = F.substring(text, 21, 2) == F.lit("PM")
    hour24 = F.when(hour12 == 12, F.lit(0)).otherwise(hour12) + F.when(is_pm, 12).otherwise(0)
    return F.when(
        text.rlike(REPORT_DATE_REGEX) & hour12.between(1, 12),
        F.try_make_timestamp_ntz(part(7, 4), part(1, 2), part(4, 2), hour24,
                                 part(15, 2), part(18, 2)),
    )


def parse_report_date(c: ColumnOrName) -> Column:
    """The calendar date of a strictly parsed ``MM/dd/yyyy hh:mm:ss a`` text."""
    return F.to_date(parse_report_timestamp(c))


def report_year(c: ColumnOrName) -> Column:
    """Calendar year of a strictly parsed report date; NULL when it fails."""
    return F.year(parse_report_timestamp(c))


# The third '/'-separated field of the first word (leading white space
# skipped), when it is all digits: the field must end at a '/', white space
# or the end of the text.
LOOSE_YEAR_REGEX = r"^\s*[^\s/]*/[^\s/]*/([0-9]+)(?:[/\s]|$)"


def loose_year(c: ColumnOrName) -> Column:
    """Year read leniently, as a row-at-a-time parser would.

    Trim the text, take what precedes the first white space, split it on
    ``/`` and read the third field as a whole number: ``6/14/2012 12:00:00 AM``
    gives 2012.  Anything without such a field gives NULL.  One anchored
    regular expression does all of it in a single pass over the text.
    """
    third = F.regexp_extract(as_col(c), LOOSE_YEAR_REGEX, 1)
    return F.when(third != "", third.try_cast("int"))
