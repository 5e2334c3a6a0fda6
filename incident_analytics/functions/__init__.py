"""Column expressions used by the analyses.

Every function takes and returns ``pyspark.sql.Column`` objects built from
built-in Spark functions, so they run inside whole-stage code generation and
never start a Python worker.
"""

from incident_analytics.functions.dates import (
    REPORT_DATE_FORMAT, loose_year, parse_report_date, parse_report_timestamp,
    report_year,
)
from incident_analytics.functions.geo import haversine_km, point_filter, valid_point
from incident_analytics.functions.labels import (
    AGE_EDGES, AGE_LABELS, OPEN_STATUSES, age_group, bucketize, flag_not_in,
    is_closed,
)
from incident_analytics.functions.numbers import (
    parse_currency, round_half_up, safe_ratio,
)
from incident_analytics.functions.text import (
    contains_any, matched_keywords, split_code_line, strip_text, tokenize,
)

__all__ = [
    "AGE_EDGES", "AGE_LABELS", "OPEN_STATUSES", "REPORT_DATE_FORMAT",
    "age_group", "bucketize", "contains_any", "flag_not_in", "haversine_km",
    "is_closed", "loose_year", "matched_keywords", "parse_currency",
    "parse_report_date", "parse_report_timestamp", "point_filter", "report_year",
    "round_half_up", "safe_ratio", "split_code_line", "strip_text", "tokenize",
    "valid_point",
]
