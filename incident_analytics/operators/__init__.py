"""Reusable DataFrame operators.

They are lazy apart from small, bounded size checks (``limit(n + 1).count()``
on a dimension table) that decide between a broadcast and a shuffle join.
"""

from incident_analytics.operators.aggregates import (
    count_by, distinct_with_copies, mean_and_count_by, rate_by, row_counts,
)
from incident_analytics.operators.filters import (
    distinct_values, filter_contains, filter_keywords, filter_range,
    filter_valid_coords, top_k,
)
from incident_analytics.operators.joins import (
    flag_any_token, has_at_most, join_dimension, join_on_key, semi_join_tokens,
    split_by_repeats,
)
from incident_analytics.operators.quantiles import approx_quantiles_by, exact_median_by
from incident_analytics.operators.sets import union_all
from incident_analytics.operators.windows import (
    previous_step_value, rank_within, top_k_per_group,
)

__all__ = [
    "approx_quantiles_by", "count_by", "distinct_values", "exact_median_by",
    "filter_contains", "filter_keywords", "filter_range",
    "filter_valid_coords", "flag_any_token", "top_k",
    "has_at_most", "join_dimension", "join_on_key", "mean_and_count_by",
    "previous_step_value", "rank_within", "rate_by", "row_counts",
    "semi_join_tokens", "top_k_per_group", "union_all",
]
