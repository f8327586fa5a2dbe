"""Table-generic building blocks; each takes column names and works on any table."""

from cartwise.operators.profile import (
    column_profile,
    duplicate_groups,
    null_profile,
    table_overview,
)
from cartwise.operators.ranking import range_splits, top_per_group, value_rank_counts
from cartwise.operators.rollup import day_gaps, entity_rollup, month_parts, period_growth
from cartwise.operators.shares import key_order, top_n, with_share, with_share_of_few
from cartwise.operators.stats import distribution, moments, with_moments, zscore
from cartwise.operators.upsert import latest_per_key

__all__ = [
    "column_profile",
    "duplicate_groups",
    "null_profile",
    "table_overview",
    "top_per_group",
    "range_splits",
    "value_rank_counts",
    "day_gaps",
    "entity_rollup",
    "month_parts",
    "period_growth",
    "key_order",
    "top_n",
    "with_share",
    "with_share_of_few",
    "distribution",
    "moments",
    "with_moments",
    "zscore",
    "latest_per_key",
]
